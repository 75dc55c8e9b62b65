"""Tests for queries with no SQL equivalent, using generated tables and brute-force references."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortloom.models.scaling import SKEWED_FEATURES
from cohortloom.operators.layout import AXES
from cohortloom.operators.personas import ACTIONS
from cohortloom.plans import (
    customers,
    embedding,
    feature_tables,
    marketing,
    monitoring,
    orders,
    profiling,
    scaling,
    scoring,
)
from cohortloom.sources.schemas import (
    CSV_ARCHIVE,
    FEATURES,
    CUSTOMER_KEY,
    PURCHASED_AT,
    SCHEMAS,
)
from cohortloom.sources.tables import table_path
from tests import brute_force, shops
from tests.clouds import collect_matrix
from tests.compare import assert_result_schema, assert_rows, connect
from tests.deliveries import get_accepted_rows


class ExpectedResults:
    """Reference results computed with only DuckDB and NumPy. Customers are sorted by ID."""

    def __init__(self, folder):
        self.folder = folder
        self.database = connect(folder)
        self.people = self.database.sql(
            f"{customers.BASELINE_CUTOFF_SQL} ORDER BY 1"
        ).df()
        self.baseline = self.people[self.people.cohort == "baseline"]
        self.current = self.people[self.people.cohort == "current"]
        self.ids = self.baseline[CUSTOMER_KEY].tolist()
        self.points = brute_force.scale(self.baseline, self.baseline)
        self.later = brute_force.scale(self.current, self.baseline)
        self.labels, self.core = brute_force.dbscan(self.points, 0.6)

    @cached_property
    def neighbors(self):
        return brute_force.neighbors(self.points, 49)

    @cached_property
    def assigned(self):
        return brute_force.assign(
            self.later, self.points[self.core], self.labels[self.core], 0.6
        )

    def of_deliveries(self, statement):
        """Run a SQL statement on the archived CSV records, parsed with Python's own CSV reader."""
        archive = pq.read_table(table_path(self.folder, CSV_ARCHIVE)).to_pylist()
        files = [(file["layout"], file["content"]) for file in archive]
        database = duckdb.connect()
        for name in SCHEMAS:
            database.register(
                name, shops.create_arrow_table(name, get_accepted_rows(files, name))
            )
        return database.sql(statement).fetchall()

    def rows(self, *columns, people=None):
        ids = self.ids if people is None else people[CUSTOMER_KEY]
        return zip(
            ids, *(np.asarray(column).tolist() for column in columns), strict=True
        )


CHECKS = {}


def register_check(query):
    def register(check_fn):
        CHECKS[query] = check_fn
        return check_fn

    return register


def collect_person_matrix(result, columns):
    return collect_matrix(result, columns, CUSTOMER_KEY)


@register_check(profiling.approx_distinct_counts)
def estimates_are_within_five_percent(result, expected, results):
    exact_counts = expected.database.sql(profiling.DISTINCT_COUNTS_SQL).fetchall()
    for actual_row, expected_row in zip(
        sorted(result.collect()), sorted(exact_counts), strict=True
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3] == pytest.approx(expected_row[3], rel=0.05, abs=2)


@register_check(scaling.yeo_johnson_fit)
def exponents_are_the_best(result, expected, results):
    assert [row[:2] for row in result.collect()] == [
        (name, len(expected.ids)) for name in SKEWED_FEATURES
    ]
    for name, _, exponent in result.collect():
        assert brute_force.is_optimal_exponent(
            expected.baseline[name].tolist(), exponent
        )


@register_check(scaling.yeo_johnson_transform)
def skew_is_removed(result, expected, results):
    raw = [expected.baseline[name].tolist() for name in SKEWED_FEATURES]
    transformed = (
        brute_force.yeo_johnson(v, v, brute_force.find_optimal_exponent(v)) for v in raw
    )
    assert_rows(result, expected.rows(*transformed))


@register_check(scaling.preprocess_features)
def baseline_is_scaled(result, expected, results):
    assert_rows(result, expected.rows(*expected.points.T))


@register_check(scaling.preprocess_current)
def later_persons_are_scaled_alike(result, expected, results):
    assert_rows(result, expected.rows(*expected.later.T, people=expected.current))


@register_check(scaling.approx_scaler_quantiles)
def quartiles_are_near_their_rank(result, expected, results):
    assert result.count() == 12
    for feature, quartile, count, estimate in result.collect():
        values = expected.baseline[feature].to_numpy()
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= (quartile / 4 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (quartile / 4 - 0.001) * count - 1


@register_check(embedding.knn_graph)
def neighbours_are_exact(result, expected, results):
    edges = [
        (src, rank, expected.ids[dst], dist)
        for src, *neighbor_lists in expected.rows(*expected.neighbors)
        for rank, (dst, dist) in enumerate(zip(*neighbor_lists), start=1)
    ]
    assert_rows(result, edges, tolerance=2e-9)


@register_check(embedding.approx_knn_graph)
def nearly_all_neighbours_are_right(result, expected, results):
    dist = collect_matrix(result, ["dist"], "src").reshape(len(expected.ids), 49)
    assert (dist <= expected.neighbors[1][:, -1:]).mean() >= 0.9


@register_check(embedding.fuzzy_graph)
def weights_are_exact(result, expected, results):
    weights = brute_force.fuzzy_weights(expected.points, 49).items()
    assert_rows(
        result, [(expected.ids[a], expected.ids[b], w) for (a, b), w in weights], 1e-7
    )


@register_check(embedding.umap_embed)
def layout_keeps_neighbours_at_a_usable_scale(result, expected, results):
    positions = collect_person_matrix(result, AXES)
    layout_neighbors, dist = brute_force.neighbors(positions, 49)
    assert (expected.neighbors[0][:, :10, None] == layout_neighbors[:, None]).any(
        axis=2
    ).mean() >= 0.85
    assert (dist[:, 3] <= 0.6).mean() >= 0.9
    assert (brute_force.pairwise_distances(positions, positions) <= 0.6).mean() < 0.1


@register_check(embedding.umap_project)
def later_persons_land_by_their_nearest(result, expected, results):
    baseline, current = (
        collect_person_matrix(result.where(f"cohort = '{c}'"), AXES)
        for c in ("baseline", "current")
    )
    assert (
        baseline == collect_person_matrix(results(embedding.umap_embed), AXES)
    ).all()
    nearest = brute_force.pairwise_distances(expected.later, expected.points).argmin(
        axis=1, keepdims=True
    )
    dist = brute_force.pairwise_distances(current, baseline)
    assert (
        (dist < np.take_along_axis(dist, nearest, axis=1)).sum(axis=1) < 50
    ).mean() >= 0.8


@register_check(monitoring.embedding_drift)
def layout_drift_agrees_with_the_layout(result, expected, results):
    projected_df = results(embedding.umap_project)
    baseline, current = (
        collect_person_matrix(projected_df.where(f"cohort = '{c}'"), AXES)
        for c in ("baseline", "current")
    )
    centroid_shift = np.linalg.norm(baseline.mean(axis=0) - current.mean(axis=0))
    rows = [
        (
            axis,
            len(a),
            len(b),
            a.mean(),
            b.mean(),
            brute_force.kolmogorov_smirnov(a, b),
            centroid_shift,
        )
        for axis, a, b in zip(AXES, baseline.T, current.T)
    ]
    assert_rows(result, rows)


@register_check(monitoring.approx_feature_drift)
def monthly_drift_is_within_its_bound(result, expected, results):
    assert_rows(
        result,
        expected.database.sql(monitoring.MONTHLY_DISTANCES_SQL).fetchall(),
        0.002,
    )


@register_check(monitoring.cluster_drift)
def each_period_is_clustered_alone(result, expected, results):
    months = expected.current.order_purchase_timestamp.dt.strftime("%Y-%m").to_numpy()
    rows = []
    for period in ["all", *set(months)]:
        in_period = (months == period) | (period == "all")
        assigned_labels = np.array([label for label, _ in expected.assigned])[in_period]
        clusterings = (
            assigned_labels,
            brute_force.dbscan(expected.later[in_period], 0.6)[0],
        )
        counts = *(len(set(labels) - {-1}) for labels in clusterings), *(
            sum(x == -1) for x in clusterings
        )
        rows.append(
            (
                period,
                in_period.sum(),
                brute_force.adjusted_rand_index(*clusterings),
                *counts,
            )
        )
    assert_rows(result, rows)


@register_check(monitoring.segment_migration)
def flows_compare_two_fits(result, expected, results):
    customers_df = expected.people[
        expected.people.order_purchase_timestamp <= "2018-03-01"
    ]
    label_by_customer = dict(expected.rows(expected.labels))
    previous_labels = [
        label_by_customer.get(customer_id) for customer_id in customers_df[CUSTOMER_KEY]
    ]
    transitions = list(
        zip(
            previous_labels,
            brute_force.dbscan(brute_force.scale(customers_df, customers_df), 0.6)[0],
        )
    )
    rows = [
        (*t, transitions.count(t), transitions.count(t) / previous_labels.count(t[0]))
        for t in set(transitions)
    ]
    assert_rows(result, rows)


@register_check(marketing.cluster_profile)
def clusters_are_profiled(result, expected, results):
    personas = brute_force.compute_personas(expected.baseline, expected.labels)
    assert_rows(result, [row[:-1] for row in personas])


@register_check(marketing.persona_audiences)
def everyone_is_in_the_list_of_their_cluster(result, expected, results):
    persona_by_cluster = {
        row[0]: row[-1]
        for row in brute_force.compute_personas(expected.baseline, expected.labels)
    }
    assignments = {
        customer_id: ("baseline", label)
        for customer_id, label in expected.rows(expected.labels)
    }
    for customer_id, (label, _) in zip(
        expected.current[CUSTOMER_KEY], expected.assigned
    ):
        assignments[customer_id] = ("current", label)
    all_customers = expected.database.sql(customers.CUSTOMER_RFMS_SQL).filter(
        f"{CUSTOMER_KEY} IS NOT NULL"
    )
    rows = []
    for customer_id, _, _, _, score, _, _, city, state in all_customers.fetchall():
        cohort, label = assignments.get(
            customer_id, ("silent" if score is None else "incomplete", None)
        )
        rows.append(
            (
                customer_id,
                cohort,
                label,
                persona_by_cluster.get(label, "Unassigned"),
                city,
                state,
            )
        )
    assert_rows(result, rows)


@register_check(marketing.personas)
def clusters_are_named(result, expected, results):
    personas = brute_force.compute_personas(expected.baseline, expected.labels)
    assert_rows(result, [(*row[:2], row[-1]) for row in personas])


@register_check(marketing.persona_action_plan)
def plan_adds_up_the_audiences(result, expected, results):
    rfms = expected.database.sql(customers.CUSTOMER_RFMS_SQL).df()
    customers_df = (
        results(marketing.persona_audiences).toPandas().merge(rfms, on=CUSTOMER_KEY)
    )
    rows = []
    for persona, action in ACTIONS.items():
        audience = customers_df[customers_df.persona == persona]
        size = len(audience)
        spend = audience.monetary.sum()
        metrics = size / len(customers_df), spend, spend / customers_df.monetary.sum()
        rows.append(
            (
                persona,
                audience.cluster[audience.cluster >= 0].nunique(),
                size,
                *metrics,
                action,
            )
        )
    assert len(set(ACTIONS.values())) == 6
    assert_rows(result, rows, tolerance=1e-6)


@register_check(feature_tables.rfms_job)
def each_person_is_in_two_of_the_tables(result, expected, results):
    rfms_rows = expected.of_deliveries(customers.CUSTOMER_RFMS_SQL)
    tables = [
        "rfms_silent_customers" if row[4] is None else "rfms_active_reviewers"
        for row in rfms_rows
    ]
    rows = [
        (name, *row)
        for row, table in zip(rfms_rows, tables)
        for name in ("rfms_data", table)
    ]
    assert_rows(result, rows)


@register_check(monitoring.refresh_advice_job)
def advice_turns_at_the_first_drifting_month(result, expected, results):
    rows, customers_df = [], expected.people
    actual_ks = {
        (row.split_date, row.purchase_month): row.max_ks for row in result.collect()
    }
    for cutoff in ("2017-09", "2017-12", "2018-03"):
        is_baseline = customers_df[PURCHASED_AT] <= cutoff
        baseline, months = customers_df[is_baseline], customers_df[PURCHASED_AT][
            ~is_baseline
        ].dt.strftime("%Y-%m")
        ages = {
            m: int((np.datetime64(m) - np.datetime64(cutoff)).astype(int)) + 1
            for m in months
        }
        lifetime = min(
            (ages[m] for m in ages if actual_ks[cutoff, m] > 0.1), default=None
        )
        for month, current in customers_df[~is_baseline].groupby(months):
            samples = [
                (baseline[name].to_numpy(), current[name].to_numpy())
                for name in FEATURES[1:]
            ]
            ks = max(brute_force.kolmogorov_smirnov(*pair) for pair in samples)
            advice = "refit" if lifetime and ages[month] >= lifetime else "keep"
            rows.append(
                (
                    cutoff,
                    month,
                    ages[month],
                    len(baseline),
                    len(current),
                    ks,
                    advice,
                    lifetime,
                )
            )
    assert {row[6] for row in rows} == {"keep", "refit"}
    assert_rows(result, rows, tolerance=0.003)


@register_check(scoring.apply_kept_model_job)
def later_month_is_scored_by_the_kept_model(result, expected, results):
    actual_df = result.toPandas().sort_values(CUSTOMER_KEY).set_index(CUSTOMER_KEY)
    fitted_df, scored_df = (
        actual_df[actual_df.split_date == month] for month in ("2017-12", "2018-01")
    )
    recency_origin_sql = f"SELECT max({PURCHASED_AT}) FROM shop_orders WHERE {PURCHASED_AT} <= '2017-12-01'"
    snapshots_sql = f"""
        SELECT split_date, {CUSTOMER_KEY}, floor(epoch(({recency_origin_sql}) - max({PURCHASED_AT})) / 86400)::BIGINT,
               s.frequency, s.monetary, s.review_score
        FROM ({feature_tables.RFMS_MONTHLY_SNAPSHOTS_SQL}) s
        JOIN ({orders.ORDER_FACTS_SQL}) USING ({CUSTOMER_KEY})
        WHERE split_date <= '2018-01' AND {PURCHASED_AT} <= (split_date || '-01')::TIMESTAMP
          AND s.monetary + s.review_score IS NOT NULL
        GROUP BY split_date, {CUSTOMER_KEY}, s.frequency, s.monetary, s.review_score"""
    features_df = result.select("split_date", CUSTOMER_KEY, *FEATURES)
    assert_rows(features_df, expected.database.sql(snapshots_sql).fetchall())

    fitted_positions = fitted_df[list(AXES)].to_numpy()
    labels, is_core = brute_force.dbscan(fitted_positions, 0.6)
    assert (fitted_df.cluster == labels).all() and set(fitted_df.status) == {"fitted"}
    previous_df = fitted_df.reindex(scored_df.index)
    is_unchanged = (previous_df[list(FEATURES)] == scored_df[list(FEATURES)]).all(
        axis=1
    )
    status = np.select(
        [previous_df.status.isna(), is_unchanged], ["new", "unchanged"], "changed"
    )
    assert (scored_df.status == status).all() and len(set(status)) == 3
    assert (scored_df == previous_df)[is_unchanged][[*AXES, "cluster"]].all(axis=None)
    new_or_changed_df = scored_df[~is_unchanged]
    matches = brute_force.assign(
        new_or_changed_df[list(AXES)].to_numpy(),
        fitted_positions[is_core],
        labels[is_core],
        0.6,
    )
    assert new_or_changed_df.cluster.tolist() == [label for label, _ in matches]


@register_check(scoring.segment_outcome_backtest)
def outcomes_follow_from_the_fitted_labels(result, expected, results):
    fitted_df = results(scoring.apply_kept_model_job).where("status = 'fitted'")
    labels = fitted_df.select(CUSTOMER_KEY, "cluster").toPandas()
    window_filter = f"{PURCHASED_AT} > '2017-12-01' AND {PURCHASED_AT} <= '2018-06-01'"
    window_orders = (
        expected.database.sql(orders.ORDER_FACTS_SQL)
        .filter(window_filter)
        .df()
        .merge(labels)
    )
    overall_rate = window_orders[CUSTOMER_KEY].nunique() / len(labels)
    rows = []
    for cluster, size in Counter(labels.cluster).items():
        cluster_orders = window_orders[window_orders.cluster == cluster]
        nb_returning = cluster_orders[CUSTOMER_KEY].nunique()
        scores = cluster_orders.review_score.dropna()
        rate_and_lift = nb_returning / size, nb_returning / size / overall_rate
        mean_score = scores.mean() if len(scores) else None
        rows.append(
            (
                cluster,
                size,
                nb_returning,
                len(cluster_orders),
                *rate_and_lift,
                cluster_orders.monetary.sum(),
                mean_score,
            )
        )
    assert_rows(result, rows, tolerance=1e-6)


@pytest.fixture(scope="module")
def expected(sample_folder):
    return ExpectedResults(sample_folder)


@pytest.fixture(scope="module")
def results(spark, sample_folder, request):
    """Yield a query result lookup. Queries for the selected tests run concurrently, once each."""
    with ThreadPoolExecutor(4) as pool:
        futures = {}

        def submit_query(query):
            if query not in futures:
                futures[query] = pool.submit(query, spark, sample_folder)
            return futures[query]

        for test in request.session.items:
            if test.module is request.module:
                submit_query(test.callspec.params["query"])
        yield lambda query: submit_query(query).result()


@pytest.mark.parametrize("query", CHECKS, ids=lambda query: query.__name__)
def test_query(query, expected, results):
    assert_result_schema(query, results(query))
    CHECKS[query](results(query), expected, results)
