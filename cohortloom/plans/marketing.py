"""Queries that build marketing profiles, personas, audiences and action plans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortloom.jobs.marketing import write_action_plan, write_audiences
from cohortloom.models.segmentation import WITHOUT_LAYOUT, Segmentation, Settings
from cohortloom.operators.personas import ACTIONS, assign_personas, profile_groups
from cohortloom.plans.customers import customer_rfms, read_cohorts
from cohortloom.runtime import materialize, make_unique_path


def _label_baseline(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    baseline, _ = read_cohorts(spark, folder)
    return Segmentation(settings).fit(baseline).label(baseline)


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, share and typical unscaled features per density cluster, including noise."""
    return profile_groups(_label_baseline(spark, folder, WITHOUT_LAYOUT), "cluster")


def personas(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a marketing persona to each density cluster."""
    cluster_personas = assign_personas(_label_baseline(spark, folder, WITHOUT_LAYOUT))
    return cluster_personas.select("cluster", "nb_customers", "persona")


def layout_segment_personas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profile and persona of each segment found by the full, layout-based model."""
    return assign_personas(_label_baseline(spark, folder, Settings()))


def persona_audiences(spark: SparkSession, folder: str) -> DataFrame:
    """Write one audience list per persona, with every known customer in exactly one list."""
    rfms = materialize(customer_rfms(spark, folder))
    return write_audiences(rfms, make_unique_path(spark, "marketing"))


def persona_action_plan(
    spark: SparkSession, folder: str, actions: Mapping[str, str] = ACTIONS
) -> DataFrame:
    """Write and return the action plan: each persona's action, customer count and spend."""
    rfms = materialize(customer_rfms(spark, folder))
    output_folder = make_unique_path(spark, "marketing")
    write_audiences(rfms, output_folder)
    return write_action_plan(rfms, output_folder, actions)
