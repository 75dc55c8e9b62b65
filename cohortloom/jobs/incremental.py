"""Maintain a stored RFMS table with incremental upserts instead of full rebuilds."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.amounts import order_score_tenths
from cohortloom.functions.dates import month_start
from cohortloom.operators import rfms
from cohortloom.operators.orders import (
    latest_purchase_timestamp,
    sum_entries_by_key,
    compute_order_values,
    build_review_entries,
    with_customers,
)
from cohortloom.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
    scratch_scope,
)
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.sources.schemas import CUSTOMER_KEY, LOCATION_COLUMNS, PURCHASED_AT
from cohortloom.sources.tables import Shop

log = logging.getLogger(__name__)


class RfmsStore:
    """Per-customer RFMS rows stored in ``folder``, with the aggregates used to update them.

    Each new order changes recency for all customers, so it is computed on read instead of stored.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._orders = KeyedTable(spark, f"{folder}/orders", ["order_id"])
        self._tallies = KeyedTable(spark, f"{folder}/tallies", rfms.PURCHASE_COUNTS_KEY)
        self._persons = KeyedTable(spark, f"{folder}/persons", [CUSTOMER_KEY])

    def read(self) -> DataFrame:
        """Return the RFMS table, including the ``version`` that last updated each customer."""
        customers = self._persons.read()
        return rfms.with_recency(customers, latest_purchase_timestamp(customers))

    def add_purchases(self, version: int, purchases: DataFrame) -> DataFrame:
        """Merge purchases into the state before ``version`` and return the updated customers.

        The ``persons`` table is written last, so that write commits the version.
        """
        new_counts, nb_new_rows = materialize_with_count(
            rfms.count_purchases(purchases)
        )
        affected_keys = broadcast_if_small(
            new_counts.select(CUSTOMER_KEY).distinct(), nb_new_rows
        )
        previous_counts = self._tallies.look_up(affected_keys, version, like=new_counts)
        merged_counts = self._tallies.upsert(
            version, rfms.merge_purchase_counts(previous_counts, new_counts)
        )
        return self._persons.upsert(version, rfms.persons(merged_counts))

    def merge_delivery(self, version: int, delivery: Shop) -> None:
        """Merge new orders (with their customers, items and payments) and reviews for any order.

        Deliveries must be merged in increasing version order; already merged ones are skipped.
        A review that arrives before its order is buffered until the order arrives.
        """
        if self._persons.has_version(version):
            log.info("Delivery %d is already merged", version)
            return
        last_started = self._orders.last_version()
        last_committed = self._persons.last_version()
        if last_committed is not None and version < last_committed:
            raise ValueError(
                f"Delivery {version} comes too late: {last_committed} is already merged"
            )
        if last_started not in (last_committed, version):
            raise ValueError(
                f"Delivery {last_started} was cut short and must be merged again first"
            )
        with scratch_scope(self.spark):
            deltas = self._revise_orders(version, delivery)
            self.add_purchases(version, deltas)

    def _revise_orders(self, version: int, delivery: Shop) -> DataFrame:
        """Upsert each affected order's customer and review totals; return the customer deltas."""
        state_cols = ["order_id", "placed", CUSTOMER_KEY, "score_sum", "nb_scores"]
        order_values = compute_order_values(delivery.items, delivery.payments)
        updates, nb_updates = materialize_with_count(
            with_customers(delivery.orders.withColumn("placed", F.lit(True)), delivery)
            .join(order_values, "order_id", "left")
            .join(
                sum_entries_by_key(build_review_entries(delivery.reviews)),
                "order_id",
                "full",
            )
            .select(*state_cols, "monetary", PURCHASED_AT, *LOCATION_COLUMNS)
        )
        affected_keys = broadcast_if_small(updates.select("order_id"), nb_updates)
        previous_state = self._orders.look_up(
            affected_keys, version, like=updates.select(*state_cols)
        )
        merged_orders = materialize(
            updates.join(
                previous_state.select("order_id", F.struct("*").alias("was")),
                "order_id",
                "left",
            )
            .withColumns(
                {c: F.coalesce(f"was.{c}", c) for c in ("placed", CUSTOMER_KEY)}
            )
            .withColumns(
                {
                    c: F.zeroifnull(f"was.{c}") + F.zeroifnull(c)
                    for c in ("score_sum", "nb_scores")
                }
            )
        )
        self._orders.upsert(version, merged_orders.select(*state_cols))

        is_new = F.col("was.placed").isNull()
        score = order_score_tenths(F.col("score_sum"), F.col("nb_scores"))
        old_score = order_score_tenths(F.col("was.score_sum"), F.col("was.nb_scores"))
        applied_score = F.when(~is_new, old_score)
        return merged_orders.filter("placed").select(
            CUSTOMER_KEY,
            *(
                F.when(is_new, F.col(c)).alias(c)
                for c in ("monetary", PURCHASED_AT, *LOCATION_COLUMNS)
            ),
            is_new.cast("int").alias("nb_orders"),
            (F.zeroifnull(score) - F.zeroifnull(applied_score)).alias("score_tenths"),
            (
                score.isNotNull().cast("int") - applied_score.isNotNull().cast("int")
            ).alias("nb_scored"),
        )


def split_deliveries_by_date(
    shop: Shop, boundaries: Sequence[str]
) -> Iterator[tuple[int, Shop]]:
    """Split a shop's history into numbered deliveries at the start of each boundary month.

    Orders are split by purchase timestamp and reviews by answer timestamp; undated reviews go in
    the last delivery. Other tables are unfiltered, since a merge only uses rows joined to its orders.
    """

    def get_version(timestamp_col: str) -> Column:
        boundary_flags = (
            F.coalesce(F.col(timestamp_col) >= month_start(m), F.lit(True))
            for m in boundaries
        )
        return sum((flag.cast("int") for flag in boundary_flags), F.lit(1))

    for version in range(1, len(boundaries) + 2):
        orders = shop.orders.filter(get_version(PURCHASED_AT) == version)
        reviews = shop.reviews.filter(get_version("review_answer_timestamp") == version)
        yield version, shop._replace(orders=orders, reviews=reviews)
