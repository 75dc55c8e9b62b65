"""Brute-force, single-machine reference implementations used as test oracles.

Points are the rows of a matrix, ordered by key.
"""

import csv
import io
import itertools
import math
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal, localcontext

import numpy as np

from cohortloom.sources.schemas import INTEGER, MONEY, SCHEMAS, TIMESTAMP


def pairwise_distances(left, right):
    squared = sum(np.subtract.outer(a, b) ** 2 for a, b in zip(left.T, right.T))
    return np.round(np.sqrt(squared), 9)


def _power(value, exponent):
    if value < 0:
        return -_power(-value, 2 - exponent)
    return (
        (1 + value).ln() if exponent == 0 else ((1 + value) ** exponent - 1) / exponent
    )


def _transformed_moments(values, exponent):
    transformed = [
        (_power(Decimal(value), exponent), n) for value, n in Counter(values).items()
    ]
    mean = sum(value * n for value, n in transformed) / len(values)
    return mean, sum((value - mean) ** 2 * n for value, n in transformed) / len(values)


def is_optimal_exponent(values, exponent):
    """Check at 150-digit precision that the likelihood peaks within 0.0005 of the exponent."""
    with localcontext(prec=150):
        counts = Counter(map(Decimal, values))
        log_sum = sum(
            (1 + abs(value)).ln().copy_sign(value) * n for value, n in counts.items()
        )

        def is_increasing(x):
            step = Decimal("1e-20")
            var, next_var = (
                _transformed_moments(values, power)[1] for power in (x, x + step)
            )
            return step * log_sum > len(values) * (next_var / var).ln() / 2

        estimate = Decimal(str(exponent))
        tolerance = Decimal("0.0005")
        return is_increasing(estimate - tolerance) and not is_increasing(
            estimate + tolerance
        )


def find_optimal_exponent(values):
    """Find the exponent that minimizes the variance of non-negative values after log-centering."""
    logs = np.log1p(values) - np.log1p(values).mean()
    low = -100.0
    high = 10.0
    for _ in range(80):
        probes = low + (high - low) / 3, high - (high - low) / 3
        with np.errstate(over="ignore", invalid="ignore"):
            left_var, right_var = (
                np.var(np.expm1(power * logs) / power) for power in probes
            )
        low, high = (low, probes[1]) if left_var < right_var else (probes[0], high)
    return round(low, 3)


def yeo_johnson(values, fit_values, exponent):
    with localcontext(prec=150):
        exponent = Decimal(str(exponent))
        mean, variance = _transformed_moments(fit_values, exponent)
        stddev = variance.sqrt() or 1
        return np.array(
            [float((_power(Decimal(v), exponent) - mean) / stddev) for v in values]
        )


def robust(values, fit_values):
    q1, median, q3 = np.percentile(fit_values, [25, 50, 75])
    return (np.asarray(values) - median) / ((q3 - q1) or 1)


def scale(customers, baseline):
    """Scale the four features of a pandas DataFrame with parameters fitted on ``baseline``."""
    columns = []
    for name in ("frequency", "monetary", "recency", "review_score"):
        values, fit_values = customers[name].tolist(), baseline[name].tolist()
        if name in ("frequency", "monetary"):
            lmbda = find_optimal_exponent(fit_values)
            values, fit_values = [
                yeo_johnson(v, fit_values, lmbda) for v in (values, fit_values)
            ]
        columns.append(robust(values, fit_values))
    return np.column_stack(columns)


def neighbors(points, k):
    """Return the indices and distances of each point's k nearest neighbors."""
    dist = pairwise_distances(points, points)
    np.fill_diagonal(dist, np.inf)
    indices = np.argsort(dist, axis=1, kind="stable")[:, : min(k, len(points) - 1)]
    return indices, np.take_along_axis(dist, indices, axis=1)


def fuzzy_weights(points, k):
    directed = {}
    for src, (indices, dist) in enumerate(zip(*neighbors(points, k))):
        shifted_dist = np.maximum(dist - min(dist[dist > 0], default=0), 0)
        target = math.log2(len(dist) + 1)
        low = -60.0
        high = 60.0
        weights = (shifted_dist == 0) * 1.0
        if weights.sum() < target:
            for _ in range(70):
                mid = (low + high) / 2
                weights = np.exp(-shifted_dist / math.exp(mid))
                low, high = (low, mid) if weights.sum() > target else (mid, high)
        directed |= {
            (src, dst): w if w >= 1e-9 else 0.0 for dst, w in zip(indices, weights)
        }
    undirected = {
        tuple(sorted(e)): (w, directed.get(e[::-1], 0.0)) for e, w in directed.items()
    }
    return {edge: float(a + b - a * b) for edge, (a, b) in undirected.items()}


def dbscan(points, eps, min_samples=5):
    """Return the DBSCAN cluster labels and the core point mask."""
    adjacency = pairwise_distances(points, points) <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels, cluster_id = np.full(len(points), -1), 0
    for seed in np.flatnonzero(is_core):
        if labels[seed] == -1:
            frontier = np.arange(len(points)) == seed
            while frontier.any():
                labels[frontier] = cluster_id
                frontier = adjacency[frontier & is_core].any(axis=0) & (labels == -1)
            cluster_id += 1
    return labels, is_core


def assign(points, cores, core_labels, eps):
    """Return the label and distance of each point's nearest core point within ``eps``."""
    best = (
        min(zip(row.tolist(), core_labels.tolist()))
        for row in pairwise_distances(points, cores)
    )
    return [(label, dist) if dist <= eps else (-1, None) for dist, label in best]


def hdbscan(points, radii=(3.2, 1.6, 0.8, 0.4, 0.2, 0.1), min_size=15):
    levels = []
    for eps in radii:
        labels, is_core = dbscan(points, eps)
        clusters = (
            set(np.flatnonzero(is_core & (labels == label))) for label in set(labels)
        )
        levels.append([cluster for cluster in clusters if len(cluster) >= min_size])

    def select_clusters(root, level):
        stability, children = 0, [root]
        while len(children) == 1:
            stability += len(children[0]) * 2**level
            level += 1
            children = [c for c in (levels + [[]])[level] if c <= children[0]]
        subtrees = [select_clusters(child, level) for child in children]
        if stability >= sum(total for total, _ in subtrees):
            return stability, [root]
        return sum(total for total, _ in subtrees), [
            c for _, nodes in subtrees for c in nodes
        ]

    labels = np.full(len(points), -1)
    selected = [
        cluster for root in levels[0] for cluster in select_clusters(root, 0)[1]
    ]
    for cluster_id, cluster in enumerate(sorted(selected, key=min)):
        labels[list(cluster)] = cluster_id
    return labels


def kruskal(edges):
    """Return the minimum spanning forest of (weight, src, dst) edges and each node's root."""
    parent, forest = {}, []

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in sorted(edges):
        if find_root(edge[1]) != find_root(edge[2]):
            parent[find_root(edge[1])] = find_root(edge[2])
            forest.append(edge)
    return forest, {node: find_root(node) for node in list(parent)}


def dbcv(points, labels):
    """Return rows of (cluster, size, sparseness, separation, validity, overall score)."""
    dist = pairwise_distances(points, points)
    nb_dims = points.shape[1]
    members = {int(c): np.flatnonzero(labels == c) for c in sorted(set(labels) - {-1})}
    core_dist = np.zeros(len(points))
    for group in members.values():
        for point in group:
            nonzero = dist[point, group][dist[point, group] > 0]
            if len(nonzero):
                core_dist[point] = ((nonzero**-nb_dims).sum() / (len(group) - 1)) ** (
                    -1 / nb_dims
                )
    reach_dist = np.round(np.maximum(dist, np.maximum.outer(core_dist, core_dist)), 9)
    internal, sparseness = {}, {}
    for cluster, group in members.items():
        pairs = itertools.combinations(group.tolist(), 2)
        mst, _ = kruskal((reach_dist.item(a, b), a, b) for a, b in pairs)
        degree = Counter(node for _, a, b in mst for node in (a, b))
        internal_edges = [
            edge for edge in mst if degree[edge[1]] > 1 and degree[edge[2]] > 1
        ]
        internal[cluster] = [
            node for node in group if degree[node] > 1 or not internal_edges
        ]
        sparseness[cluster] = max(
            (weight for weight, _, _ in internal_edges or mst), default=0.0
        )
    if len(members) < 2:
        return [
            (c, len(group), sparseness[c], None, None, None)
            for c, group in members.items()
        ]
    rows = []
    for cluster, group in members.items():
        others = [
            node for other in internal if other != cluster for node in internal[other]
        ]
        sep = float(reach_dist[np.ix_(internal[cluster], others)].min())
        dsc = sparseness[cluster]
        validity = (sep - dsc) / (max(sep, dsc) or 1)
        rows.append((cluster, len(group), dsc, sep, validity))
    overall_score = sum(row[1] * row[4] for row in rows) / len(points)
    return [(*row, overall_score) for row in rows]


def silhouette(points, labels):
    """Return rows of (cluster, size, mean score, overall score)."""
    points, labels = points[labels != -1], labels[labels != -1]
    clusters = sorted(set(labels.tolist()))
    if len(clusters) < 2:
        return [(cluster, len(points), None, None) for cluster in clusters]
    scores = np.zeros(len(points))
    for row, (point, label) in enumerate(zip(points, labels)):
        sq_dist, nb_others = ((points - point) ** 2).sum(axis=1), (
            labels == label
        ).sum() - 1
        if nb_others:
            intra_dist = sq_dist[labels == label].sum() / nb_others
            inter_dist = min(
                sq_dist[labels == c].mean() for c in clusters if c != label
            )
            scores[row] = (inter_dist - intra_dist) / (max(intra_dist, inter_dist) or 1)
    by_cluster = {cluster: scores[labels == cluster] for cluster in clusters}
    return [
        (c, len(values), values.mean(), scores.mean())
        for c, values in by_cluster.items()
    ]


def adjusted_rand_index(labels_a, labels_b):
    joint_pairs, row_pairs, column_pairs = (
        sum(math.comb(n, 2) for n in Counter(labels).values())
        for labels in (zip(labels_a, labels_b), labels_a, labels_b)
    )
    expected_index = row_pairs * column_pairs / (math.comb(len(labels_a), 2) or 1)
    denominator = (row_pairs + column_pairs) / 2 - expected_index
    return (joint_pairs - expected_index) / denominator if denominator else 1.0


def kolmogorov_smirnov(first, second):
    first, second = np.asarray(first), np.asarray(second)
    return max(
        abs((first <= v).mean() - (second <= v).mean()) for v in np.r_[first, second]
    )


def compute_personas(customers, labels):
    """Return rows of cluster, size, share, each feature's mean and median, and persona."""
    features = customers[["recency", "frequency", "monetary", "review_score"]]
    p25, p50, p75, p90 = (features.quantile(p) for p in (0.25, 0.5, 0.75, 0.9))
    rows = []
    for cluster, members in features.groupby(labels):
        recency, frequency, monetary, score = members.median()
        is_top_quartile = frequency > p75.frequency and monetary > p75.monetary
        rules = [
            ("Unassigned", cluster == -1),
            ("Premium Loyalists", is_top_quartile and score >= 4),
            (
                "High-Value Buyers",
                frequency <= p50.frequency and monetary > p90.monetary,
            ),
            ("At-Risk Customers", recency > p90.recency),
            ("Bargain Hunters", frequency > p25.frequency and monetary < p50.monetary),
            ("Early-Churners", frequency <= p25.frequency),
        ]
        persona = next((name for name, matches in rules if matches), "Unassigned")
        stats = members.agg(["mean", "median"]).to_numpy().T.ravel()
        rows.append(
            (cluster, len(members), len(members) / len(customers), *stats, persona)
        )
    return rows


def _parse_field(text, field):
    if not text:
        if not field.nullable:
            raise ValueError(field.name)
        return None
    pattern, convert = {
        INTEGER: ("-?[0-9]{1,9}", int),
        MONEY: (r"-?[0-9]{1,16}(\.[0-9]{1,2})?", Decimal),
        TIMESTAMP: (
            "[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}",
            datetime.fromisoformat,
        ),
    }.get(field.dataType, ("(?s).*", str))
    if not re.fullmatch(pattern, text):
        raise ValueError(field.name)
    return convert(text)


def read_csv(table_name, content):
    """Parse content with Python's csv module and return the valid rows and rejected row count."""
    header, *records = [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\N{BOM}"), newline=""))
        if row
    ] or [[]]
    rows = []
    for record in records:
        try:
            cells = dict(zip(header, record, strict=True))
            rows.append(
                tuple(_parse_field(cells[f.name], f) for f in SCHEMAS[table_name])
            )
        except (KeyError, ValueError):
            continue
    return rows, len(records) - len(rows)
