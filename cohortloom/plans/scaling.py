"""Queries that fit and apply feature scaling."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortloom.models.scaling import (
    SCALED_FEATURES,
    SKEWED_FEATURES,
    FeatureScaler,
    RobustScaler,
    YeoJohnson,
)
from cohortloom.models.segmentation import fit_and_scale
from cohortloom.operators.quantiles import approximate_quartiles
from cohortloom.plans.customers import BASELINE_CUTOFF_SQL, read_cohorts
from cohortloom.runtime import make_unique_path
from cohortloom.sources.schemas import FEATURES, CUSTOMER_KEY
from cohortloom.sources.storage import write_json_document


def read_scaled_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline customers with scaled features, materialized for reuse."""
    return fit_and_scale(read_cohorts(spark, folder)[0])[1]


def yeo_johnson_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the Yeo-Johnson exponent that makes each skewed baseline feature closest to normal."""
    transforms = YeoJohnson().fit(read_cohorts(spark, folder)[0]).maps
    report = {
        "feature": SKEWED_FEATURES,
        "nb_values": [
            transforms[name].nb_values if transforms else 0 for name in SKEWED_FEATURES
        ],
        "exponent": [
            transforms[name].exponent if transforms else None
            for name in SKEWED_FEATURES
        ],
    }
    schema = "feature string, nb_values long, exponent double"
    return spark.createDataFrame(pa.table(report), schema)


def yeo_johnson_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Apply Yeo-Johnson to baseline frequency and monetary, scaled to mean 0 and variance 1."""
    skewed_features = read_cohorts(spark, folder)[0].select(
        CUSTOMER_KEY, *SKEWED_FEATURES
    )
    return YeoJohnson().fit(skewed_features).transform(skewed_features)


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Center the raw baseline features on the median and divide by the interquartile range."""
    raw_features = read_cohorts(spark, folder)[0].select(CUSTOMER_KEY, *SCALED_FEATURES)
    return RobustScaler().fit(raw_features).transform(raw_features)


ROBUST_FEATURES_SQL = ", ".join(f"""
    ({name} - median({name}::DOUBLE) OVER ()) / coalesce(nullif(
        quantile_cont({name}::DOUBLE, 0.75) OVER () - quantile_cont({name}::DOUBLE, 0.25) OVER (), 0
    ), 1) AS {name}
    """ for name in SCALED_FEATURES)
ROBUST_SCALE_SQL = f"""
SELECT customer_unique_id, {ROBUST_FEATURES_SQL}
FROM ({BASELINE_CUTOFF_SQL}) WHERE cohort = 'baseline'
"""


def preprocess_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model input and save the fitted scaler as ``scaler.json`` in a new folder."""
    raw_features = read_cohorts(spark, folder)[0].select(CUSTOMER_KEY, *SCALED_FEATURES)
    scaler = FeatureScaler().fit(raw_features)
    write_json_document(
        spark, f"{make_unique_path(spark, 'scaling')}/scaler.json", scaler.to_document()
    )
    return scaler.transform(raw_features)


def preprocess_current(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the baseline scaler to the current cohort so both cohorts share a feature space."""
    baseline, current = read_cohorts(spark, folder)
    return (
        FeatureScaler()
        .fit(baseline)
        .transform(current.select(CUSTOMER_KEY, *SCALED_FEATURES))
    )


def approx_scaler_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the baseline quartiles with a single-pass sketch, within 0.05% rank error."""
    return approximate_quartiles(read_cohorts(spark, folder)[0], FEATURES)
