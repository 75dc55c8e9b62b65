"""Metrics for evaluating and comparing clusterings, in time linear in the number of points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.geometry import axis_column_names, squared_norm_sql
from cohortloom.operators.neighbors import find_nearest_neighbors
from cohortloom.operators.spatial import BlockIndex
from cohortloom.runtime import broadcast_if_small, materialize, materialize_with_count
from cohortloom.sources.schemas import NOISE

LABELING = "_labeling"

# Up to this many clusters, compare each point with every centroid; above it, use a spatial index.
LISTED_CENTRES = 32


def with_labeling_key(labelled_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a struct join key of the ``by`` columns that identify a labeling. ``by`` may be empty."""
    return labelled_df.withColumn(LABELING, F.struct(F.lit(0).alias(LABELING), *by))


def with_overall_score(clusters: DataFrame, score: str, name: str) -> DataFrame:
    """Add each labeling's mean ``score``, weighted by ``nb_customers``, and unpack its key."""
    clusters = materialize(clusters)
    weighted_mean = F.expr(f"sum(nb_customers * {score}) / sum(nb_customers) AS {name}")
    return (
        clusters.join(clusters.groupBy(LABELING).agg(weighted_mean), LABELING)
        .select(f"{LABELING}.*", *clusters.columns[1:], name)
        .drop(LABELING)
    )


def count_clusters(label_col: str = "cluster") -> Column:
    """Return an aggregate expression that counts distinct cluster labels, excluding noise."""
    return F.count_distinct(F.nullif(F.col(label_col), F.lit(NOISE)))


def summarize_clusters(labelled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute customer, cluster and noise counts, largest cluster size and ratios per labeling."""
    return (
        labelled_df.groupBy(*by, "cluster")
        .count()
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(count), 0) AS nb_customers"),
            F.expr(f"count_if(cluster != {NOISE}) AS nb_clusters"),
            F.expr(f"coalesce(sum(if(cluster = {NOISE}, count, 0)), 0) AS nb_noise"),
            F.expr(
                f"coalesce(max(if(cluster = {NOISE}, 0, count)), 0) AS largest_cluster"
            ),
        )
        .withColumn("noise_ratio", F.try_divide("nb_noise", "nb_customers"))
        .withColumn("clustered_ratio", 1 - F.col("noise_ratio"))
    )


def silhouette(
    labelled_df: DataFrame, axes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-cluster and overall squared-distance silhouette scores for materialized points.

    The mean squared distance from a point to a cluster's members is the squared distance to its
    centroid plus its variance, so no pairwise distances are needed. Noise points are excluded.
    """
    key = [LABELING, "cluster"]
    centroid_cols = axis_column_names("_centre", axes)
    points = (
        with_labeling_key(labelled_df, by)
        .filter(F.col("cluster") != NOISE)
        .select(*key, *axes)
    )
    centroids, num_clusters = materialize_with_count(
        points.groupBy(*key).agg(
            F.count("*").alias("nb_customers"),
            sum(map(F.var_pop, axes)).alias("_variance"),
            *(F.avg(axis).alias(name) for axis, name in zip(axes, centroid_cols)),
        )
    )

    def mean_squared_distance_sql(prefix: str) -> str:
        axis_diffs = (
            f"`{axis}` - {prefix}{name}" for axis, name in zip(axes, centroid_cols)
        )
        return f"({squared_norm_sql(axis_diffs)} + {prefix}_variance)"

    cluster_cols = ["cluster", "_variance", *centroid_cols]
    unique_points = materialize(
        points.groupBy(*key, *axes).agg(F.count("*").alias("copies"))
    )
    if num_clusters <= LISTED_CENTRES:
        centroid_list = F.collect_list(F.struct(cluster_cols)).alias("neighbors")
        unique_points = unique_points.join(
            F.broadcast(centroids.groupBy(LABELING).agg(centroid_list)), LABELING
        )
    else:
        # Add the standard deviation as an extra axis so squared distances include the variance.
        augmented_coords = dict(
            zip(axes, map(F.col, centroid_cols)), _lift=F.sqrt("_variance")
        )
        index = BlockIndex.build(
            centroids.withColumns(augmented_coords), list(augmented_coords), [LABELING]
        )
        unique_points = find_nearest_neighbors(
            index, unique_points.withColumn("_lift", F.lit(0.0)), 3, cluster_cols
        )
    other_distances_sql = f"transform(neighbors, n -> if(n.cluster = cluster, NULL, {mean_squared_distance_sql('n.')}))"
    score_sql = "if(other IS NULL, NULL, zeroifnull(try_divide(other - own, greatest(own, other))))"
    cluster_scores = (
        unique_points.join(broadcast_if_small(centroids, num_clusters), key)
        .withColumn(
            "own",
            F.expr(
                f"try_divide({mean_squared_distance_sql('')}, 1 - 1 / nb_customers)"
            ),
        )
        .withColumn("other", F.expr(f"array_min({other_distances_sql})"))
        .groupBy(*key, "nb_customers")
        .agg(F.expr(f"sum(copies * {score_sql}) / nb_customers AS silhouette"))
    )
    return with_overall_score(cluster_scores, "silhouette", "overall_silhouette")


def adjusted_rand_index(
    labelled_df: DataFrame, first_col: str, second_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the adjusted Rand index ``ari`` of two label columns for each ``by`` group.

    Follows Hubert and Arabie (1985), treating noise as a regular label. Pair counts are computed
    with exact decimals from the cell, row, column and grand totals of the contingency table.
    """
    contingency_table = labelled_df.groupBy(*by, first_col, second_col).count()
    grouping_sets = [
        [*by, *label_cols]
        for label_cols in ([first_col, second_col], [first_col], [second_col], [])
    ]
    shared_pairs, first_pairs, second_pairs, total_pairs = (
        f"sum(if(margin = {grouping_id}, size * (size - 1), 0))"
        for grouping_id in range(4)
    )
    pair_confusion = (
        contingency_table.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.grouping_id().alias("margin"),
            F.sum("count").cast("decimal(18, 0)").alias("size"),
        )
        .groupBy(*by)
        .agg(
            F.expr(f"double({shared_pairs}) AS together"),
            F.expr(f"double({first_pairs} - {shared_pairs}) AS parted"),
            F.expr(f"double({second_pairs} - {shared_pairs}) AS merged"),
            F.expr(
                f"double({total_pairs} - {first_pairs} - {second_pairs} + {shared_pairs}) AS apart"
            ),
        )
    )
    return pair_confusion.selectExpr(
        *by,
        "coalesce(try_divide(2 * (together * apart - parted * merged),"
        " (together + parted) * (parted + apart) + (together + merged) * (merged + apart)), 1)"
        " AS ari",
    )
