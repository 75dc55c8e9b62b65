"""Marketing jobs: write a customer list and a recommended action for each persona."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cohortloom.functions.dates import DEFAULT_SPLIT_DATE
from cohortloom.models.segmentation import (
    WITHOUT_LAYOUT,
    Segmentation,
    SegmentationModel,
)
from cohortloom.operators.personas import (
    ACTIONS,
    action_plan,
    audiences,
    assign_personas,
)
from cohortloom.operators.rfms import split_cohorts
from cohortloom.runtime import run_concurrently, materialize, scratch_scope
from cohortloom.sources.schemas import FEATURES, CUSTOMER_KEY
from cohortloom.sources.storage import write_json_lines, write_table


def write_audiences(
    rfms: DataFrame,
    output_folder: str,
    split_date: str = DEFAULT_SPLIT_DATE,
    model: SegmentationModel | None = None,
) -> DataFrame:
    """Overwrite ``audiences``, partitioned by persona, with all known customers in a stored table.

    Baseline customers keep their fitted cluster. Clusters are predicted for post-cutoff customers
    and for those added to the baseline by a late-arriving review after fitting. If ``model`` is
    omitted, density-based clusters are fitted on the baseline's scaled features.
    """
    baseline, current = split_cohorts(
        model.with_own_recency(rfms) if model else rfms, split_date
    )
    model = model or Segmentation(WITHOUT_LAYOUT).fit(baseline)
    unseen_customers = current.unionByName(
        baseline.join(model.baseline, CUSTOMER_KEY, "left_anti")
    )
    personas, assignments = run_concurrently(
        rfms.sparkSession,
        [
            lambda: materialize(assign_personas(model.label(baseline))),
            lambda: model.assign(
                model.place(unseen_customers.select(CUSTOMER_KEY, *FEATURES))
            ),
        ],
    )
    labels = model.label(baseline.select(CUSTOMER_KEY)).union(
        assignments.select(CUSTOMER_KEY, "cluster")
    )
    audience_members = audiences(rfms, split_date, labels, personas)
    return write_table(audience_members, f"{output_folder}/audiences", ["persona"])


def write_action_plan(
    rfms: DataFrame, output_folder: str, actions: Mapping[str, str] = ACTIONS
) -> DataFrame:
    """Overwrite and return ``action_plan`` for the audiences stored in ``output_folder``."""
    reader = rfms.sparkSession.read.schema(
        f"{CUSTOMER_KEY} string, cluster long, persona string"
    )
    with scratch_scope(rfms.sparkSession):
        plan = action_plan(reader.parquet(f"{output_folder}/audiences"), rfms, actions)
        return write_json_lines(plan, f"{output_folder}/action_plan")
