"""Tests for ranks and quantiles when a group spans many range partitions."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortloom.operators import quantiles
from cohortloom.operators.ordering import get_top_n_rows, with_rank
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame where half the group keys are null, with partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(2000).selectExpr(
        "id",
        "if(id % 2 = 0, NULL, id % 14) AS part",
        "if(id % 13 = 0 OR id % 14 = 1, NULL, pmod(hash(id), 300)) AS value",
    )


@pytest.mark.parametrize("by", [[], ["part"]])
def test_rank_matches_window_row_number(rows, by):
    order_by = [F.desc("value"), "id"]
    expected_df = rows.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    assert_rows(with_rank(rows, order_by, by=by), expected_df.collect())
    top_df = get_top_n_rows(rows, order_by, 3, by).select(*expected_df.columns)
    assert_rows(top_df, expected_df.filter("rank_no <= 3").collect())


def test_percentiles_are_exact(rows):
    percentiles = (0, 25, 50, 90, 100)
    grouped_counts = quantiles.compute_cumulative_counts(rows, ["part"]).groupBy("part")
    expected = [
        (
            group_key,
            *(
                np.percentile(values, percentiles)
                if values
                else [None] * len(percentiles)
            ),
        )
        for group_key, values in rows.groupBy("part")
        .agg(F.collect_list("value"))
        .collect()
    ]
    assert_rows(grouped_counts.agg(*map(quantiles.percentile, percentiles)), expected)
