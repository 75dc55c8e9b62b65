"""Tests for queries on the six-order dataset against hand-calculated results."""

import pytest

from cohortloom.plans import audit, customers, orders, profiling
from cohortloom.sources.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS
from tests.compare import assert_rows
from tests.shops import at

ADDRESS_FIELDS = {
    "zip": ("01037", "20000", "30100", "80010", "40020"),
    "city": ("sao paulo", "rio de janeiro", "belo horizonte", "curitiba", "salvador"),
    "state": ("SP", "RJ", "MG", "PR", "BA"),
}
ADDRESSES = list(zip(*ADDRESS_FIELDS.values()))

EXPECTED_RESULTS = {
    orders.order_review_score: [
        ("o1", 4.2, 4),
        ("o2", 4.3, 3),
        ("o3", 1.2, 4),
        ("o4", 1.0, 1),
    ],
    orders.order_item_totals: [
        ("o1", 3, 109.29),
        ("o2", 1, 50.0),
        ("o3", 3, 24.5),
        ("o6", 1, 6.5),
    ],
    orders.order_payment_totals: [
        ("o1", 109.29, 2),
        ("o2", 52.0, 1),
        ("o4", 0.0, 1),
        ("o6", 6.0, 1),
    ],
    orders.order_facts: [
        ("o1", "A", at("2017-10-01 10:00:00"), 100, 109.29, 4.2, *ADDRESSES[0]),
        ("o2", "A", at("2018-01-09 23:00:00"), 0, 52.0, 4.3, *ADDRESSES[1]),
        ("o3", "B", at("2017-12-01 00:00:00"), 40, 24.5, 1.2, *ADDRESSES[2]),
        ("o4", "C", at("2017-12-01 00:00:01"), 40, 0.0, 1.0, *ADDRESSES[3]),
        ("o5", "D", at("2018-01-10 01:00:00"), 0, None, None, *ADDRESSES[4]),
        ("o6", None, at("2017-11-15 12:00:00"), 55, 6.0, None, None, None, None),
    ],
    orders.basket_features: [
        ("o1", 3, 1, 109.29, 36.43),
        ("o2", 1, 1, 50.0, 50.0),
        ("o3", 3, 1, 24.5, 24.5 / 3),
        ("o6", 1, 1, 6.5, 6.5),
    ],
    orders.orders_by_location: [
        (level, name, 1, 1)
        for level in ADDRESS_FIELDS
        for name in ADDRESS_FIELDS[level]
    ],
    orders.orders_ranked: [
        ("o1", 3, 109.29, 1, 1),
        ("o2", 1, 50.0, 2, 3),
        ("o3", 3, 24.5, 3, 2),
        ("o6", 1, 6.5, 4, 4),
    ],
    orders.top_orders: [
        (1, "o1", 3, 109.29),
        (2, "o2", 1, 50.0),
        (3, "o3", 3, 24.5),
        (4, "o6", 1, 6.5),
    ],
    orders.bottom_payments: [
        (1, "o4", 0.0),
        (2, "o6", 6.0),
        (3, "o2", 52.0),
        (4, "o1", 109.29),
    ],
    customers.customer_rfm: [
        ("A", 0, 2, 161.29, at("2018-01-09 23:00:00"), "01037", "rio de janeiro", "RJ"),
        ("B", 40, 1, 24.5, at("2017-12-01 00:00:00"), *ADDRESSES[2]),
        ("C", 40, 1, 0.0, at("2017-12-01 00:00:01"), *ADDRESSES[3]),
        ("D", 0, 1, None, at("2018-01-10 01:00:00"), *ADDRESSES[4]),
    ],
    customers.customers_ranked: [
        ("A", "active", 2, 1),
        ("B", "active", 1, 2),
        ("C", "active", 1, 3),
        ("D", "silent", 1, 1),
        (None, "silent", 0, 2),
    ],
    audit.missing_items_by_status: [
        ("delivered", 3, 3, 0),
        ("canceled", 2, 1, 1),
        ("created", 1, 0, 1),
    ],
    audit.orders_without_payments: [(ORDERS, "o3"), (ORDERS, "o5"), (ITEMS, "o3")],
    audit.orphan_keys: [(ORDERS, "c9", 1)],
    audit.zero_payment_orders: [("o4", 1, False, "canceled")],
    audit.common_orders: [("o1", 109.29, 109.29), ("o2", 50.0, 52.0), ("o6", 6.5, 6.0)],
    audit.reconcile_summary: [(3, 2, 1, 165.79, 167.29, 165.0, 167.0)],
    audit.reconcile_mismatches: [("o2", 50.0, 52.0, 2.0)],
    audit.source_audit_job: [
        ("no_customer", 6, 1),
        ("no_items", 6, 2),
        ("no_payment", 6, 2),
        ("no_review", 6, 2),
        ("never_approved", 6, 6),
        ("never_shipped", 6, 6),
        ("items_unpaid", 4, 1),
        ("paid_zero", 4, 1),
        ("split_payment", 4, 1),
        ("several_reviews", 4, 3),
        ("totals_disagree", 3, 1),
    ],
    profiling.rows_per_key: [
        (ITEMS, 1, 2, 50.0),
        (ITEMS, 2, 1, 25.0),
        (ITEMS, 3, 1, 25.0),
        (PAYMENTS, 1, 3, 75.0),
        (PAYMENTS, 2, 1, 25.0),
        (REVIEWS, 1, 1, 25.0),
        (REVIEWS, 3, 1, 25.0),
        (REVIEWS, 4, 2, 50.0),
        (CUSTOMERS, 1, 3, 75.0),
        (CUSTOMERS, 2, 1, 25.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_expected_result(spark, worked_folder, query):
    assert_rows(query(spark, worked_folder), EXPECTED_RESULTS[query])
