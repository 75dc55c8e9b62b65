"""Tests for the Yeo-Johnson transform (against a 150-digit reference) and robust scaling."""

import json

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.models.scaling import (
    FeatureScaler,
    FeatureScalerModel,
    RobustScaler,
    YeoJohnson,
)
from tests import brute_force
from tests.clouds import collect_matrix

rng = np.random.default_rng(1)
COLUMNS = {
    "one_time_buyers": [1.0] * 97 + [2.0] * 3,
    "nearly_all_high": [50.0] * 97 + [20.0] * 3,
    "spend": np.round(rng.lognormal(5, 1, 100), 2).tolist(),
    "with_refunds": np.round(rng.lognormal(2, 1, 100) - 6, 2).tolist(),
    "only_refunds": np.round(-rng.lognormal(2, 1, 100), 2).tolist(),
    "with_zeros": [0.0] * 60 + [float(n) for n in range(40)],
}


def table(spark, **columns):
    nb_rows = len(next(iter(columns.values())))
    return spark.createDataFrame(pa.table({"id": range(nb_rows), **columns}))


@pytest.fixture(scope="module")
def fitted(spark):
    return YeoJohnson(list(COLUMNS)).fit(table(spark, **COLUMNS))


@pytest.mark.parametrize("name", COLUMNS)
def test_exponent_and_values_match_high_precision_reference(spark, fitted, name):
    values = COLUMNS[name]
    exponent = fitted.maps[name].exponent
    assert brute_force.is_optimal_exponent(values, exponent)
    transformed = collect_matrix(fitted.transform(table(spark, **COLUMNS)), [name])[
        :, 0
    ]
    assert transformed == pytest.approx(
        brute_force.yeo_johnson(values, values, exponent), abs=1e-10
    )


def test_extreme_exponent_is_numerically_stable(spark, fitted):
    transformed = collect_matrix(
        fitted.transform(table(spark, **COLUMNS)), ["one_time_buyers"]
    )
    assert fitted.maps["one_time_buyers"].exponent == pytest.approx(-82.2, abs=0.05)
    assert np.ptp(transformed) == pytest.approx(5.8621, abs=1e-4)


def test_values_outside_the_fitted_range_are_not_clipped(spark, fitted):
    unseen_values = [-3.0, 0.0, 0.01, 900.0, 1e6]
    transformed_df = fitted.transform(
        table(spark, **dict.fromkeys(COLUMNS, unseen_values))
    )
    for name in ("spend", "with_refunds", "only_refunds"):
        expected = brute_force.yeo_johnson(
            unseen_values, COLUMNS[name], fitted.maps[name].exponent
        )
        assert collect_matrix(transformed_df, [name])[:, 0] == pytest.approx(
            expected, rel=1e-11
        )


def test_constant_column_is_only_centered(spark):
    model = YeoJohnson(["v"]).fit(table(spark, v=[3.0] * 4))
    assert model.maps["v"].exponent == 1
    assert collect_matrix(
        model.transform(table(spark, v=[3.0, 5.0])), ["v"]
    ).ravel().tolist() == [0, 2]


def test_robust_scaler_interpolates_quartiles_and_treats_zero_iqr_as_one(spark):
    df = table(spark, spread=[1, 2, 3, 4, 5, 10], flat=[1, 1, 1, 1, 1, 9])
    scaled_df = RobustScaler(["spread", "flat"]).fit(df).transform(df)
    assert collect_matrix(scaled_df, ["spread", "flat"])[-1] == pytest.approx([2.6, 8])


def test_model_is_partition_invariant_and_round_trips_through_json(spark):
    df = table(spark, **COLUMNS)
    scaler = FeatureScaler(["spend", "with_refunds"], ["with_zeros"])
    model = scaler.fit(df.coalesce(1))
    repartitioned_model = scaler.fit(df.repartition(7))
    assert model.to_document() == repartitioned_model.to_document()
    loaded_model = FeatureScalerModel.from_document(
        json.loads(json.dumps(model.to_document()))
    )
    assert loaded_model.transform(df).collect() == model.transform(df).collect()
