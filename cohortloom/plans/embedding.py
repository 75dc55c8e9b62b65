"""Queries for the k-nearest-neighbor graph and the 3D UMAP embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.models.scaling import SCALED_FEATURES
from cohortloom.models.segmentation import fit_and_scale, scale
from cohortloom.operators import fuzzy
from cohortloom.operators.layout import AXES, LayoutSettings, embed
from cohortloom.operators.neighbors import build_neighbor_lists, explode_neighbor_lists
from cohortloom.operators.projection import FrozenLayout
from cohortloom.operators.rfms import BASELINE, CURRENT
from cohortloom.plans.customers import read_cohorts
from cohortloom.plans.scaling import read_scaled_baseline
from cohortloom.sources.schemas import CUSTOMER_KEY


def _find_baseline_neighbors(
    spark: SparkSession, folder: str, exact: bool = True
) -> DataFrame:
    num_neighbors = LayoutSettings.n_neighbors - 1
    return build_neighbor_lists(
        read_scaled_baseline(spark, folder),
        CUSTOMER_KEY,
        SCALED_FEATURES,
        num_neighbors,
        exact,
    )


def embed_cohorts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the baseline embedding and the current cohort projected into it."""
    baseline, current = read_cohorts(spark, folder)
    scaler, scaled_baseline = fit_and_scale(baseline)
    embedding = embed(scaled_baseline, SCALED_FEATURES, LayoutSettings())
    scaled_current = scale(scaler, current.select(CUSTOMER_KEY, *SCALED_FEATURES))
    return embedding, FrozenLayout.of(
        embedding, SCALED_FEATURES, LayoutSettings()
    ).project(scaled_current)


def knn_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return each baseline customer's 49 exact nearest neighbors in the scaled feature space."""
    return explode_neighbor_lists(_find_baseline_neighbors(spark, folder))


def approx_knn_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate ``knn_graph`` in one pass over overlapping blocks, missing a few neighbors."""
    return explode_neighbor_lists(_find_baseline_neighbors(spark, folder, exact=False))


def fuzzy_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Return the symmetric similarity of each pair of customers connected in ``knn_graph``."""
    return fuzzy.build_fuzzy_graph(_find_baseline_neighbors(spark, folder))


def umap_embed(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the baseline cohort in three dimensions, keeping similar customers close together."""
    embedding = embed(
        read_scaled_baseline(spark, folder), SCALED_FEATURES, LayoutSettings()
    )
    return embedding.select(CUSTOMER_KEY, *AXES)


def umap_project(spark: SparkSession, folder: str) -> DataFrame:
    """Return both cohorts in the baseline embedding, with current customers near similar ones."""
    baseline, current = (
        embedding.select(CUSTOMER_KEY, F.lit(cohort).alias("cohort"), *AXES)
        for cohort, embedding in zip((BASELINE, CURRENT), embed_cohorts(spark, folder))
    )
    return baseline.unionByName(current)
