"""Column profiling over all rows, producing the data for exploratory charts.

Each operator takes named tables and profiles every column it is given, so the caller chooses the
columns with ``select``. Results are keyed by ``table_name`` and ``column_name``. DataFrames
broadcast in this module have only one row per profiled column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cohortloom.functions.dates import month_of
from cohortloom.operators import quantiles
from cohortloom.operators.ordering import get_top_n_rows, with_rank
from cohortloom.runtime import materialize
from cohortloom.sources.schemas import MONEY, TIMESTAMP

Tables = Mapping[str, DataFrame]

_COLUMN_KEY = ["table_name", "column_name"]


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _aggregate_table(
    name: str, table: DataFrame, row_exprs: Iterable[str]
) -> DataFrame:
    """Evaluate lists of aggregates in one pass over a table; each list becomes a row."""
    structs = ", ".join(
        f"struct('{name}' AS table_name, {row_expr})" for row_expr in row_exprs
    )
    return table.selectExpr(f"inline(array({structs}))")


def _aggregate_per_column(tables: Tables, aggregates: str) -> DataFrame:
    """Evaluate ``aggregates`` for every column, substituting its name for ``{column}``."""
    template = "'{name}' AS column_name, count(*) AS nb_rows, " + aggregates
    return _union(
        _aggregate_table(
            name,
            table,
            (template.format(name=c, column=f"`{c}`") for c in table.columns),
        )
        for name, table in tables.items()
    )


def _unpivot_tables(tables: Tables, data_type: str) -> DataFrame:
    """Unpivot the tables to one row per cell, with ``value`` cast to ``data_type``."""
    return _union(
        table.unpivot(
            [F.lit(name).alias("table_name")],
            [F.col(c).cast(data_type).alias(c) for c in table.columns],
            "column_name",
            "value",
        )
        for name, table in tables.items()
    )


def _list_columns(tables: Tables) -> DataFrame:
    """Return one row per column, so that columns without values still appear in reports."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        f"('{name}', '{field.name}', {isinstance(field.dataType, DecimalType)})"
        for name, table in tables.items()
        for field in table.schema
    ]
    return spark.sql(
        f"VALUES {', '.join(rows)} AS catalog(table_name, column_name, is_money)"
    )


def _compute_frequencies(tables: Tables) -> DataFrame:
    values = (
        _unpivot_tables(tables, "string")
        .dropna()
        .withColumnRenamed("value", "value_text")
    )
    return values.groupBy(*_COLUMN_KEY, "value_text").agg(F.count("*").alias("nb_rows"))


def count_nulls(tables: Tables) -> DataFrame:
    """Count rows, non-null values and nulls per column."""
    return _aggregate_per_column(
        tables,
        "count({column}) AS nb_present, count(*) - count({column}) AS nb_missing",
    )


def count_distinct_values(tables: Tables) -> DataFrame:
    """Return each column's exact distinct count, also as a percentage of its rows."""
    counts = _aggregate_per_column(tables, "count(DISTINCT {column}) AS nb_distinct")
    return counts.selectExpr(
        "*", "try_divide(100 * nb_distinct, nb_rows) AS distinct_pct"
    )


def approximate_distinct_counts(tables: Tables) -> DataFrame:
    """Estimate distinct counts per column with a one-pass Theta sketch (~0.8% standard error)."""
    hash_expr = "if({column} IS NULL, NULL, xxhash64({column}))"
    return _aggregate_per_column(
        tables,
        f"theta_sketch_estimate(theta_sketch_agg({hash_expr}, 14)) AS approx_distinct",
    )


def check_key_uniqueness(
    tables: Tables, keys: Mapping[str, Sequence[Sequence[str]]]
) -> DataFrame:
    """Check whether each candidate key (a list of columns) uniquely identifies its table's rows."""

    def build_row_expr(key: Sequence[str]) -> str:
        return (
            f"'{'+'.join(key)}' AS key_columns, count(*) AS nb_rows,"
            f" count(DISTINCT {', '.join(key)}) AS nb_distinct"
        )

    counts = _union(
        _aggregate_table(name, tables[name], map(build_row_expr, keys[name]))
        for name in keys
    )
    return counts.selectExpr("*", "nb_rows = nb_distinct AS is_key")


def count_values(tables: Tables) -> DataFrame:
    """Return the full frequency table of each column, ranked by descending count."""
    return with_rank(
        _compute_frequencies(tables), [F.desc("nb_rows"), "value_text"], by=_COLUMN_KEY
    )


def get_top_values(tables: Tables, n: int) -> DataFrame:
    """Return each column's ``n`` most frequent values and their share of its non-null rows."""
    top_values = get_top_n_rows(
        _compute_frequencies(tables), [F.desc("nb_rows"), "value_text"], n, _COLUMN_KEY
    )
    non_null_counts = count_nulls(tables).select(*_COLUMN_KEY, "nb_present")
    cumulative_count = F.sum("nb_rows").over(
        Window.partitionBy(*_COLUMN_KEY).orderBy("rank_no")
    )
    return top_values.join(non_null_counts, _COLUMN_KEY).select(
        *_COLUMN_KEY,
        "rank_no",
        "value_text",
        "nb_rows",
        (F.col("nb_rows") / F.col("nb_present")).alias("share"),
        (cumulative_count / F.col("nb_present")).alias("cumulative_share"),
    )


def count_rows_per_key(key_tables: Tables) -> DataFrame:
    """Compute the distribution of rows per key. Each table must hold only its key column."""
    sizes = (
        _compute_frequencies(key_tables)
        .groupBy("table_name", "nb_rows")
        .agg(F.count("*").alias("nb_keys"))
    )
    # The window is small: a table of n rows has fewer than sqrt(2n) distinct group sizes.
    total_keys = F.sum("nb_keys").over(Window.partitionBy("table_name"))
    return sizes.withColumn("keys_pct", 100 * F.col("nb_keys") / total_keys)


def fit_lognormal(tables: Tables) -> DataFrame:
    """Fit a maximum-likelihood log-normal distribution (loc 0) to each column's group sizes."""
    fits = (
        _compute_frequencies(tables)
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.expr("count(*) AS nb_groups"),
            F.expr(
                "if(min(nb_rows) = max(nb_rows), 0, stddev_pop(ln(nb_rows))) AS shape"
            ),
            F.expr("exp(avg(ln(nb_rows))) AS scale"),
        )
    )
    return (
        _list_columns(tables)
        .join(fits, _COLUMN_KEY, "left")
        .selectExpr(
            *_COLUMN_KEY,
            "coalesce(nb_groups, 0) AS nb_groups",
            "shape",
            "0D AS loc",
            "scale",
        )
    )


def summarize(tables: Tables) -> DataFrame:
    """Compute counts, range, moments and exact quartiles of integer and money columns."""
    counts = quantiles.compute_cumulative_counts(
        _unpivot_tables(tables, MONEY.simpleString()), _COLUMN_KEY
    )
    means = counts.groupBy(*_COLUMN_KEY).agg(quantiles.mean().alias("centre"))
    m2, m3 = (f"(sum(nb * pow(double(value) - centre, {p})) / sum(nb))" for p in (2, 3))
    has_variance = "min(value) < max(value)"
    stats = (
        counts.join(F.broadcast(means), _COLUMN_KEY)
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.expr("sum(nb_rows - nb) AS nb_missing"),
            F.expr("count(value) AS nb_distinct"),
            F.expr("double(min(value)) AS min_value"),
            F.expr("double(max(value)) AS max_value"),
            F.expr("max(centre) AS mean"),
            F.expr(
                f"CASE WHEN {has_variance} THEN sqrt({m2} * sum(nb) / (sum(nb) - 1))"
                " WHEN sum(nb) > 1 THEN 0 END AS stddev"
            ),
            quantiles.percentile(25).alias("q1"),
            quantiles.percentile(50).alias("median"),
            quantiles.percentile(75).alias("q3"),
            F.expr(
                f"if({has_variance}, try_divide({m3}, pow({m2}, 1.5)), NULL) AS skewness"
            ),
        )
    )
    return (
        _list_columns(tables)
        .selectExpr(*_COLUMN_KEY, "if(is_money, 'money', 'integer') AS data_type")
        .join(stats, _COLUMN_KEY, "left")
        .fillna(0, ["nb_missing", "nb_distinct"])
    )


def compute_histograms(tables: Tables, nb_bins: int) -> DataFrame:
    """Compute equal-width histograms of integer and money columns, including empty bins.

    Bins span each column's minimum to its maximum. Binning uses decimal arithmetic, so a value on
    the edge between two bins always falls in the upper one.
    """
    counts = (
        _unpivot_tables(tables, MONEY.simpleString())
        .dropna()
        .groupBy(*_COLUMN_KEY, "value")
        .count()
    )
    counts = materialize(counts)
    ranges = counts.groupBy(*_COLUMN_KEY).agg(
        F.expr("min(value) AS low"), F.expr("max(value) - min(value) AS width")
    )
    bin_no = (
        f"if(width = 0, 0, least({nb_bins - 1}, ({nb_bins} * (value - low)) div width))"
    )
    bin_counts = (
        counts.join(F.broadcast(ranges), _COLUMN_KEY)
        .groupBy(*_COLUMN_KEY, "low", "width", F.expr(f"int({bin_no}) AS bin_no"))
        .agg(F.sum("count").alias("count"))
    )
    return (
        bin_counts.groupBy(*_COLUMN_KEY, "low", "width")
        .agg(F.expr("map_from_entries(collect_list(struct(bin_no, count))) AS counts"))
        .selectExpr(
            "*", f"explode(sequence(0, if(width = 0, 0, {nb_bins - 1}))) AS bin_no"
        )
        .selectExpr(
            *_COLUMN_KEY,
            "bin_no",
            f"double(low * {nb_bins} + width * bin_no) / {nb_bins} AS lower_edge",
            f"double(low * {nb_bins} + width * (bin_no + 1)) / {nb_bins} AS upper_edge",
            "coalesce(counts[bin_no], 0) AS nb_rows",
        )
    )


def count_rows_by_month(tables: Tables) -> DataFrame:
    """Return the row count, min and max per timestamp column and month. Nulls get a null month."""
    return (
        _unpivot_tables(tables, TIMESTAMP.simpleString())
        .groupBy(
            *_COLUMN_KEY,
            F.when(F.col("value").isNotNull(), month_of("value")).alias("month"),
        )
        .agg(
            F.count("*").alias("nb_rows"),
            F.min("value").alias("earliest"),
            F.max("value").alias("latest"),
        )
    )


def correlations(tables: Tables) -> DataFrame:
    """Compute pairwise Pearson correlations per table; null if either column is constant."""

    def build_row_expr(col_a: str, col_b: str) -> str:
        a = f"if({col_b} IS NULL, NULL, {col_a})"
        b = f"if({col_a} IS NULL, NULL, {col_b})"
        pearson = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        return (
            f"'{col_a}' AS column_a, '{col_b}' AS column_b, count({a}) AS nb_pairs,"
            f" if(min({a}) < max({a}) AND min({b}) < max({b}), {pearson}, NULL) AS correlation"
        )

    return _union(
        _aggregate_table(
            name,
            table.selectExpr(*(f"double({c}) AS {c}" for c in table.columns)),
            (build_row_expr(*pair) for pair in combinations(sorted(table.columns), 2)),
        )
        for name, table in tables.items()
    )


def summarize_by_category(
    breakdowns: Iterable[tuple[DataFrame, str, str]],
) -> DataFrame:
    """Compute the mean and exact median per category for each ``(table, measure, category)``."""
    values = _union(
        table.select(F.lit(measure), category, measure).toDF(
            "measure", "category", "value"
        )
        for table, measure, category in breakdowns
    )
    return (
        quantiles.compute_cumulative_counts(values, ["measure", "category"])
        .groupBy("measure", "category")
        .agg(
            F.sum("nb").alias("nb_values"),
            quantiles.mean().alias("mean"),
            quantiles.percentile(50).alias("median"),
        )
    )
