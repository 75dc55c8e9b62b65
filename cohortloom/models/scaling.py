"""Feature scaling: a Yeo-Johnson transform to reduce skew, then median/IQR scaling.

Fitting uses distinct value counts and stores a few parameters per feature. Transforming is a
single projection. Fitted parameters are bit-identical regardless of partitioning, which is
required for a reproducible layout.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from fractions import Fraction
from functools import cached_property, partial
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortloom.functions.geometry import double
from cohortloom.functions.power import (
    log_derivative,
    yeo_johnson_transform,
    signed_log,
    select_anchor,
)
from cohortloom.operators import quantiles
from cohortloom.operators.ordering import with_running_totals
from cohortloom.runtime import run_concurrently, materialize_with_metrics
from cohortloom.sources.schemas import require_columns

SKEWED_FEATURES = ("frequency", "monetary")
NORMAL_FEATURES = ("recency", "review_score")
SCALED_FEATURES = (*SKEWED_FEATURES, *NORMAL_FEATURES)

# Candidate exponents are integers in units of 0.001. The search starts on this coarse grid.
_COARSE_EXPONENT_GRID = sorted(
    sign * 2**k for sign in (-1, 1) for k in (*range(4, 18), *range(22, 53, 6))
)
_EVALUATIONS_PER_PASS = 2_500_000


@dataclass(frozen=True)
class PowerTransform:
    """Fitted parameters for one feature: input range, exponent and transformed-value moments."""

    nb_values: int
    low: float
    high: float
    exponent: float = 1.0
    mean: float = 0.0
    deviation: float = 1.0

    def mapped(self, value: Column) -> Column:
        """Apply the power transform, rescaled so that the fitted range has a width of about 1."""
        if self.low == self.high:
            return value - self.low
        low, high = (
            math.copysign(math.log1p(abs(bound)), bound)
            for bound in (self.low, self.high)
        )
        exponent = F.lit(self.exponent)
        transformed = yeo_johnson_transform(
            signed_log(value),
            exponent,
            select_anchor(F.lit(low), F.lit(high), exponent),
        )
        return transformed * (1 / (high - low) + abs(self.exponent))

    def standardized(self, value: Column) -> Column:
        """Apply the power transform and standardize to zero mean and unit variance."""
        return (self.mapped(value) - self.mean) / self.deviation


def _by_feature(exprs: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("feature") == name, expr) for name, expr in exprs.items())
    )


def _select_max_likelihood(
    counts: DataFrame,
    transforms: Mapping[str, PowerTransform],
    grids: Mapping[str, Sequence[int]],
) -> dict[str, int]:
    """Find the maximum-likelihood candidate in each feature's grid in a single pass."""

    def build_search_params(transform: PowerTransform, grid: Sequence[int]) -> Column:
        grid_sql = f"sequence({grid[0]}, {grid[-1]}, {grid[1] - grid[0]})"
        if not isinstance(grid, range):
            grid_sql = f"array{tuple(grid)}"
        return F.expr(
            f"struct({double(transform.low)} AS low, {double(transform.high)} AS high, {grid_sql} AS grid)"
        )

    log_value = F.col("value")
    exponent = F.col("candidate") / 1000
    anchor = F.col("anchor")
    variance = (
        "sum(nb * mapped * mapped) / sum(nb) - pow(sum(nb * mapped) / sum(nb), 2)"
    )
    best_candidates = (
        counts.withColumn(
            "trial",
            _by_feature(
                {n: build_search_params(transforms[n], grids[n]) for n in grids}
            ),
        )
        .select("feature", "nb", "value", "trial.*")
        .withColumns(
            {name: signed_log(F.col(name)) for name in ("value", "low", "high")}
        )
        .withColumn("candidate", F.explode("grid"))
        .withColumn("anchor", select_anchor(F.col("low"), F.col("high"), exponent))
        .withColumn("mapped", yeo_johnson_transform(log_value, exponent, anchor))
        .withColumn("stretch", exponent * log_value - log_derivative(anchor, exponent))
        .groupBy("feature", "candidate")
        .agg(F.expr(f"sum(nb * stretch) / sum(nb) - ln({variance}) / 2 AS likelihood"))
        .groupBy("feature")
        .agg(F.max_by("candidate", "likelihood"))
    )
    return dict(best_candidates.collect())


def _fit_exponents(
    counts: DataFrame,
    transforms: Mapping[str, PowerTransform],
    nb_distinct: Mapping[str, int],
) -> dict[str, PowerTransform]:
    """Fit each feature's exponent by coarse-to-fine grid search.

    The log-likelihood is concave, so its maximum lies between the best candidate's neighbours.
    """
    fitted = {}
    grids: dict[str, Sequence[int]] = dict.fromkeys(transforms, _COARSE_EXPONENT_GRID)
    while grids:
        for name, best in _select_max_likelihood(counts, transforms, grids).items():
            grid = grids.pop(name)
            best_idx = grid.index(best)
            lower = grid[max(best_idx - 1, 0)]
            upper = grid[min(best_idx + 1, len(grid) - 1)]
            if upper - lower <= 2:
                fitted[name] = replace(transforms[name], exponent=best / 1000)
            else:
                nb_candidates = min(
                    max(_EVALUATIONS_PER_PASS // nb_distinct[name], 32), 50_000
                )
                step = math.ceil((upper - lower) / nb_candidates)
                grids[name] = range(lower, upper + step, step)
    return fitted


def _fit_moments(
    counts: DataFrame, transforms: Mapping[str, PowerTransform]
) -> dict[str, PowerTransform]:
    """Compute the mean and standard deviation of each transformed feature.

    Sums use decimal arithmetic so the result does not depend on row order.
    """
    transformed = _by_feature(
        {
            name: transform.mapped(F.col("value"))
            for name, transform in transforms.items()
        }
    )
    sums = (
        counts.filter(F.col("feature").isin(*transforms))
        .withColumn("mapped", transformed)
        .groupBy("feature")
        .agg(
            F.expr("sum(CAST(nb * mapped AS DECIMAL(38, 24)))"),
            F.expr("sum(CAST(nb * mapped * mapped AS DECIMAL(38, 24)))"),
        )
    )
    fitted = {}
    for name, total, sum_squares in sums.collect():
        mean = Fraction(total) / transforms[name].nb_values
        stddev = math.sqrt(Fraction(sum_squares) / transforms[name].nb_values - mean**2)
        fitted[name] = replace(transforms[name], mean=float(mean), deviation=stddev)
    return fitted


def _replace_with_scaled(
    df: DataFrame, columns: Sequence[str], scaled: Mapping[str, Column]
) -> DataFrame:
    """Replace ``columns`` with scaled values. Return no rows if the training data was empty."""
    require_columns(df, columns, "The table to scale")
    if scaled:
        return df.withColumns(dict(scaled))
    return df.withColumns(dict.fromkeys(columns, F.lit(0.0))).filter("false")


class YeoJohnsonModel(Model):
    """Replaces each fitted column with its power transform, scaled to mean 0 and variance 1."""

    def __init__(
        self, columns: Sequence[str], transforms: Mapping[str, PowerTransform]
    ) -> None:
        super().__init__()
        self.columns = tuple(columns)
        self.maps = dict(transforms)

    @cached_property
    def _scaled(self) -> dict[str, Column]:
        return {
            c: transform.standardized(F.col(c).cast("double"))
            for c, transform in self.maps.items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _replace_with_scaled(dataset, self.columns, self._scaled)


class YeoJohnson(Estimator):
    """Estimates each column's maximum-likelihood Yeo-Johnson exponent to three decimal places."""

    def __init__(self, columns: Sequence[str] = SKEWED_FEATURES) -> None:
        super().__init__()
        self.columns = tuple(columns)

    def _fit(self, dataset: DataFrame) -> YeoJohnsonModel:
        return _fit_power(*_count_values(dataset, self.columns), self.columns)


def _count_values(
    dataset: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Row]]:
    """Materialize the row count ``nb`` for each ``feature`` and ``value``.

    Also return each feature's distinct count, total count, minimum and maximum.
    """
    values = quantiles.unpivot_features(dataset, columns).dropna()
    metric_exprs = {}
    for name in columns:
        value, nb = (
            F.expr(f"if(feature = '{name}', {c}, NULL)") for c in ("value", "nb")
        )
        metric_exprs[name] = F.struct(
            F.count(value), F.sum(nb), F.min(value), F.max(value)
        )
    counts = values.groupBy("feature", "value").agg(F.count("*").alias("nb"))
    # Repartition for parallelism: the data is small, but each row is evaluated at many exponents.
    counts = counts.repartition(
        dataset.sparkSession.sparkContext.defaultParallelism, "value"
    )
    return materialize_with_metrics(counts, **metric_exprs)


def _fit_power(
    counts: DataFrame, measured: Mapping[str, Row], columns: Sequence[str]
) -> YeoJohnsonModel:
    nb_distinct = {name: measured[name][0] for name in columns}
    transforms = {
        name: PowerTransform(*measured[name][1:])
        for name in columns
        if nb_distinct[name]
    }
    non_constant = {
        name: transform
        for name, transform in transforms.items()
        if nb_distinct[name] > 1
    }
    if non_constant:
        transforms |= _fit_moments(
            counts, _fit_exponents(counts, non_constant, nb_distinct)
        )
    return YeoJohnsonModel(columns, transforms)


class RobustScalerModel(Model):
    """Replaces each fitted column with ``(value - median) / spread``."""

    def __init__(
        self, columns: Sequence[str], scales: Mapping[str, Mapping[str, float]]
    ) -> None:
        super().__init__()
        self.columns = tuple(columns)
        self.scales = dict(scales)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = {
            c: (F.col(c) - stats["median"]) / stats["spread"]
            for c, stats in self.scales.items()
        }
        return _replace_with_scaled(dataset, self.columns, scaled)


class RobustScaler(Estimator):
    """Computes each column's exact median and interquartile range. An IQR of 0 is treated as 1.

    MLlib's ``RobustScaler`` would zero out such a column, losing the ``frequency`` feature.
    """

    def __init__(self, columns: Sequence[str] = SCALED_FEATURES) -> None:
        super().__init__()
        self.columns = tuple(columns)

    def _fit(self, dataset: DataFrame) -> RobustScalerModel:
        values = quantiles.unpivot_features(dataset, self.columns)
        return _fit_robust(
            quantiles.compute_cumulative_counts(values, ["feature"]).dropna(),
            self.columns,
        )


def _fit_robust(distribution: DataFrame, columns: Sequence[str]) -> RobustScalerModel:
    quartiles = distribution.groupBy("feature").agg(
        *map(quantiles.percentile, (25, 50, 75))
    )
    scales = {
        name: {"median": median, "spread": (upper - lower) or 1.0}
        for name, lower, median, upper in quartiles.collect()
    }
    return RobustScalerModel(columns, scales)


class FeatureScalerModel(Model):
    """A scaler fitted on the baseline cohort and applied to later cohorts without refitting."""

    def __init__(
        self, power_model: YeoJohnsonModel, robust_model: RobustScalerModel
    ) -> None:
        super().__init__()
        self.power = power_model
        self.robust = robust_model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.robust.transform(self.power.transform(dataset))

    def to_document(self) -> dict[str, Any]:
        """Serialize the fitted parameters to a dict that round-trips losslessly through JSON."""
        return {
            "skewed": self.power.columns,
            "columns": self.robust.columns,
            "power_maps": {
                name: asdict(transform) for name, transform in self.power.maps.items()
            },
            "scales": self.robust.scales,
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> FeatureScalerModel:
        """Deserialize a model from the output of ``to_document``."""
        transforms = {
            name: PowerTransform(**params)
            for name, params in document["power_maps"].items()
        }
        return cls(
            YeoJohnsonModel(document["skewed"], transforms),
            RobustScalerModel(document["columns"], document["scales"]),
        )


class FeatureScaler(Estimator):
    """Fits a Yeo-Johnson transform on the skewed features, then a robust scaler on all features."""

    def __init__(
        self,
        skewed: Sequence[str] = SKEWED_FEATURES,
        normal: Sequence[str] = NORMAL_FEATURES,
    ) -> None:
        super().__init__()
        self.skewed = tuple(skewed)
        self.columns = (*skewed, *normal)

    def _fit(self, dataset: DataFrame) -> FeatureScalerModel:
        require_columns(dataset, self.columns, "The table to scale")
        counts, metrics = _count_values(dataset, self.columns)
        power_model, cumulative_counts = run_concurrently(
            dataset.sparkSession,
            [
                partial(_fit_power, counts, metrics, self.skewed),
                partial(
                    with_running_totals,
                    counts,
                    ["value"],
                    {"nb": F.col("nb")},
                    ["feature"],
                ),
            ],
        )
        # The power transform preserves order, so ranks computed on the raw values remain valid.
        value = F.col("value")
        value_exprs = dict.fromkeys(self.columns, value)
        value_exprs |= {
            name: transform.standardized(value)
            for name, transform in power_model.maps.items()
        }
        cumulative_counts = cumulative_counts.withColumn(
            "value", _by_feature(value_exprs)
        )
        return FeatureScalerModel(
            power_model, _fit_robust(cumulative_counts, self.columns)
        )
