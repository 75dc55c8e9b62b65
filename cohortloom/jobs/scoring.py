"""Monthly scoring and segment backtesting jobs for a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.dates import validate_month
from cohortloom.models.segmentation import SegmentationModel
from cohortloom.operators.orders import compute_order_values
from cohortloom.operators.outcomes import (
    HORIZON_MONTHS,
    filter_orders_in_horizon,
    compute_segment_outcomes,
)
from cohortloom.operators.rfms import filter_complete_customers, aggregate_purchases
from cohortloom.runtime import materialize, scratch_scope
from cohortloom.sources.schemas import FEATURES, CUSTOMER_KEY
from cohortloom.sources.storage import write_json_lines, write_table
from cohortloom.sources.tables import read_shop


def _with_status(model: SegmentationModel, rfms: DataFrame) -> DataFrame:
    """Return each customer's ``raw`` features and change ``status`` since the model was fitted."""
    raw = F.struct(*FEATURES)
    fitted = model.features.select(CUSTOMER_KEY, raw.alias("fitted"))
    status = F.expr(
        "if(fitted IS NULL, 'new', if(fitted = raw, 'unchanged', 'changed'))"
    )
    customers = model.with_own_recency(filter_complete_customers(rfms)).select(
        CUSTOMER_KEY, raw.alias("raw")
    )
    return customers.join(fitted, CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY, status.alias("status"), "raw"
    )


def _write_month(
    model: SegmentationModel, labelled: DataFrame, output_folder: str, month: str
) -> DataFrame:
    labels = labelled.select(
        CUSTOMER_KEY, "status", "raw.*", *model.settings.layout_axes, "cluster"
    )
    stored = write_table(
        labels, f"{output_folder}/monthly_labels/split_date={validate_month(month)}"
    )
    return stored.select(F.lit(month).alias("split_date"), "*")


def write_fitted_month(
    spark: SparkSession, model_folder: str, output_folder: str
) -> DataFrame:
    """Initialize ``monthly_labels`` with the training month, marking every customer 'fitted'."""
    model = SegmentationModel.load(spark, model_folder)
    month = model.require_origin().split_date
    raw = model.features.select(CUSTOMER_KEY, F.struct(*FEATURES).alias("raw"))
    labelled = model.baseline.join(raw, CUSTOMER_KEY).withColumn(
        "status", F.lit("fitted")
    )
    return _write_month(model, labelled, output_folder, month)


def score_month(
    model_folder: str, rfms: DataFrame, output_folder: str, month: str
) -> DataFrame:
    """Assign each reviewer in a refreshed RFMS table to a segment of the saved model.

    Recency is recomputed from the model's reference time, so elapsed time alone never changes a
    segment; it is negative for later purchases. Customers with 'unchanged' features keep their
    coordinates and segment, while 'changed' and 'new' ones are embedded and assigned. The model is
    not modified, and only this month's ``monthly_labels`` partition is overwritten and returned.
    """
    validate_month(month)
    model = SegmentationModel.load(rfms.sparkSession, model_folder)
    model.require_origin()
    with scratch_scope(rfms.sparkSession):
        customers = materialize(_with_status(model, rfms))
        unchanged = customers.filter("status = 'unchanged'").join(
            model.baseline, CUSTOMER_KEY
        )
        new_or_changed = customers.filter("status != 'unchanged'").select("*", "raw.*")
        assigned = model.assign(model.place(new_or_changed))
        labelled = unchanged.unionByName(assigned, allowMissingColumns=True)
        return _write_month(model, labelled, output_folder, month)


def run_backtest(
    spark: SparkSession,
    model_folder: str,
    input_folder: str,
    output_folder: str,
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Write each segment's post-cutoff outcomes to ``backtests/<cutoff>`` and return them."""
    model = SegmentationModel.load(spark, model_folder)
    split_date = model.require_origin().split_date
    shop = read_shop(spark, input_folder)
    horizon_orders = filter_orders_in_horizon(shop.orders, split_date, horizon_months)
    purchases = aggregate_purchases(
        horizon_orders,
        compute_order_values(shop.items, shop.payments, shop.reviews),
        shop.customers,
    )
    with scratch_scope(spark):
        outcomes = compute_segment_outcomes(model.baseline, purchases)
        return write_json_lines(outcomes, f"{output_folder}/backtests/{split_date}")
