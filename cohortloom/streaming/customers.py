"""Maintain per-customer RFMS and segment assignment tables from a stream of orders.

The state consists of the aggregates persisted by ``RfmsStore``. These are sums and maxima, so the
result is independent of arrival order and late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.jobs.incremental import RfmsStore
from cohortloom.models.segmentation import SegmentationModel
from cohortloom.operators import rfms
from cohortloom.operators.orders import compute_order_values
from cohortloom.runtime import is_small, materialize, materialize_with_count
from cohortloom.sources.keyed_table import VERSION, KeyedTable
from cohortloom.sources.schemas import FEATURES, CUSTOMER_KEY, PURCHASED_AT
from cohortloom.sources.tables import Shop
from cohortloom.streaming.feeds import start


def _make_rfms_upserter(
    shop: Shop, output_folder: str
) -> Callable[[int, DataFrame], DataFrame]:
    """Build a function that merges a micro-batch of orders and returns the updated customers."""
    store = RfmsStore(shop.customers.sparkSession, output_folder)
    order_values = materialize(
        compute_order_values(shop.items, shop.payments, shop.reviews)
    )

    def upsert_rfms(batch_id: int, batch_df: DataFrame) -> DataFrame:
        orders, nb_orders = materialize_with_count(
            batch_df.select("order_id", "customer_id", PURCHASED_AT)
        )

        def prefilter(static_df: DataFrame, join_key: str) -> DataFrame:
            """For small batches, filter a static table by broadcast semi-join to avoid shuffling it."""
            if not is_small(nb_orders):
                return static_df
            return static_df.join(
                F.broadcast(orders.select(join_key)), join_key, "left_semi"
            )

        purchases = rfms.aggregate_purchases(
            orders,
            prefilter(order_values, "order_id"),
            prefilter(shop.customers, "customer_id"),
        )
        return store.add_purchases(batch_id, purchases)

    return upsert_rfms


def start_rfms(
    shop: Shop, output_folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the RFMS table from streaming ``orders`` and static shop tables."""
    return start(
        shop.orders, _make_rfms_upserter(shop, output_folder), output_folder, interval
    )


def read_rfms(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the RFMS table that either streaming query maintains in ``output_folder``."""
    return RfmsStore(spark, output_folder).read().drop(VERSION)


def _get_assignments_table(spark: SparkSession, output_folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_folder}/assignments", [CUSTOMER_KEY])


def start_assignment(
    shop: Shop, model_folder: str, output_folder: str, interval: str | None = None
) -> StreamingQuery:
    """Like ``start_rfms``, but also assign a segment to each updated customer in the current cohort.

    The segments, cohort cutoff and recency reference time all come from the saved model, so a
    customer's label changes only when they place another order.
    """
    spark = shop.customers.sparkSession
    model = SegmentationModel.load(spark, model_folder)
    origin = model.require_origin()
    model.prepare()
    upsert_rfms = _make_rfms_upserter(shop, output_folder)
    table = _get_assignments_table(spark, output_folder)
    reference_time = origin.moment()
    is_current = rfms.cohort(origin.split_date) == rfms.CURRENT

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        customers = rfms.with_recency(
            upsert_rfms(batch_id, batch_df), reference_time
        ).filter(is_current)
        unscaled = F.struct("frequency", "monetary").alias("unscaled")
        assignments = model.assign(
            model.place(customers.select(CUSTOMER_KEY, *FEATURES, unscaled))
        )
        table.upsert(
            batch_id, assignments.select(CUSTOMER_KEY, "unscaled.*", "cluster")
        )

    return start(shop.orders, write_batch, output_folder, interval)


def read_assignments(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the segment assignments that ``start_assignment`` maintains in ``output_folder``."""
    return _get_assignments_table(spark, output_folder).read().drop(VERSION)
