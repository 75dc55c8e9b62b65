"""Tests that every query expressible in SQL matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortloom.plans import (
    audit,
    customers,
    feature_tables,
    monitoring,
    orders,
    profiling,
    scaling,
)
from tests.compare import assert_matches_sql, assert_result_schema, connect

QUERY_SQL_PAIRS = [
    (orders.order_review_score, orders.ORDER_REVIEW_SCORE_SQL),
    (orders.order_item_totals, orders.ORDER_ITEM_TOTALS_SQL),
    (orders.order_payment_totals, orders.ORDER_PAYMENT_TOTALS_SQL),
    (orders.order_facts, orders.ORDER_FACTS_SQL),
    (orders.preview_order_facts, orders.PREVIEW_ORDER_FACTS_SQL),
    (orders.order_score_counts, orders.ORDER_SCORE_COUNTS_SQL),
    (orders.basket_features, orders.BASKET_FEATURES_SQL),
    (orders.orders_by_location, orders.ORDERS_BY_LOCATION_SQL),
    (orders.orders_in_status, orders.ORDERS_IN_STATUS_SQL),
    (orders.order_lookup, orders.ORDER_LOOKUP_SQL),
    (orders.payment_sequence, orders.PAYMENT_SEQUENCE_SQL),
    (orders.payments_at_position, orders.PAYMENTS_AT_POSITION_SQL),
    (orders.orders_ranked, orders.ORDERS_RANKED_SQL),
    (orders.top_orders, orders.TOP_ORDERS_SQL),
    (orders.bottom_payments, orders.BOTTOM_PAYMENTS_SQL),
    (customers.customer_rfms, customers.CUSTOMER_RFMS_SQL),
    (customers.customer_rfm, customers.CUSTOMER_RFM_SQL),
    (customers.customers_ranked, customers.CUSTOMERS_RANKED_SQL),
    (customers.reviewer_profile, customers.REVIEWER_PROFILE_SQL),
    (customers.baseline_cutoff, customers.BASELINE_CUTOFF_SQL),
    (audit.missing_items_by_status, audit.MISSING_ITEMS_BY_STATUS_SQL),
    (audit.orders_without_items, audit.ORDERS_WITHOUT_ITEMS_SQL),
    (audit.orders_without_payments, audit.ORDERS_WITHOUT_PAYMENTS_SQL),
    (audit.orphan_keys, audit.ORPHAN_KEYS_SQL),
    (audit.zero_payment_orders, audit.ZERO_PAYMENT_ORDERS_SQL),
    (audit.orders_missing_milestones, audit.ORDERS_MISSING_MILESTONES_SQL),
    (audit.common_orders, audit.COMMON_ORDERS_SQL),
    (audit.reconcile_summary, audit.RECONCILE_SUMMARY_SQL),
    (audit.reconcile_mismatches, audit.RECONCILE_MISMATCHES_SQL),
    (audit.source_audit_job, audit.SOURCE_AUDIT_REPORT_SQL),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL),
    (profiling.order_facts_completeness, profiling.ORDER_FACTS_COMPLETENESS_SQL),
    (profiling.distinct_counts, profiling.DISTINCT_COUNTS_SQL),
    (profiling.key_uniqueness, profiling.KEY_UNIQUENESS_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.profile_top_values, profiling.PROFILE_TOP_VALUES_SQL),
    (profiling.rows_per_key, profiling.ROWS_PER_KEY_SQL),
    (profiling.lognormal_fit, profiling.LOGNORMAL_FIT_SQL),
    (profiling.profile_columns, profiling.PROFILE_COLUMNS_SQL),
    (profiling.profile_histograms, profiling.PROFILE_HISTOGRAMS_SQL),
    (profiling.profile_timestamps, profiling.PROFILE_TIMESTAMPS_SQL),
    (profiling.profile_correlations, profiling.PROFILE_CORRELATIONS_SQL),
    (profiling.profile_by_category, profiling.PROFILE_BY_CATEGORY_SQL),
    (feature_tables.reviewer_export_job, feature_tables.REVIEWER_EXPORT_SQL),
    (feature_tables.rfms_monthly_snapshots, feature_tables.RFMS_MONTHLY_SNAPSHOTS_SQL),
    (
        feature_tables.rfms_incremental_upsert,
        feature_tables.RFMS_WITH_LAST_DELIVERY_SQL,
    ),
    (scaling.robust_scale, scaling.ROBUST_SCALE_SQL),
    (monitoring.feature_drift, monitoring.FEATURE_DRIFT_SQL),
    (monitoring.refresh_recommendation, monitoring.REFRESH_RECOMMENDATION_SQL),
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently and yield futures keyed by query and dataset."""

    def run_comparison(query, statement, folder):
        result_df = query(spark.newSession(), folder)
        assert_result_schema(query, result_df)
        assert_matches_sql(result_df, connect(folder), statement)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["data"]): pool.submit(
                run_comparison,
                case["query"],
                case["statement"],
                request.getfixturevalue(case["data"]),
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("data", ["sample_folder", "messy_folder", "empty_folder"])
@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[q.__name__ for q, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(comparisons, data, query, statement):
    comparisons[query, data].result()
