"""Deterministic k-means clustering that is independent of the input partitioning."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

_INIT_SAMPLE_SIZE = 4_000
_INIT_ATTEMPTS = 40
_INIT_ITERATIONS = 50

# Stop iterating once at most this fraction of the rows would change cluster.
_CONVERGENCE_TOLERANCE = 0.002


def kmeans(points_df: DataFrame, key_col: str, vector_col: str, k: int) -> DataFrame:
    """Add each point's ``cluster`` and its squared ``distance`` to the cluster centroid.

    ``points_df`` should be staged, with vector values between -1 and 1. The result has ``k``
    non-empty clusters, or one per distinct vector if there are fewer, numbered from 0 in order of
    their minimum key. A bounded sample is used only to initialize the centroids; Lloyd's algorithm
    then runs over all points, with one aggregation per iteration.
    """
    num_points = points_df.count()
    if not num_points:
        return points_df.selectExpr("*", "0L AS cluster", "0d AS distance")
    centroids, prev_centroids, prev_clusters = (
        _init_centroids(points_df, key_col, vector_col, k, num_points),
        None,
        [],
    )
    while True:
        clusters = _compute_cluster_stats(
            points_df, key_col, vector_col, centroids, prev_centroids or centroids
        )
        if (
            prev_centroids
            and sum(cluster.moved for cluster in clusters)
            <= _CONVERGENCE_TOLERANCE * num_points
        ):
            break
        splittable_clusters = [cluster for cluster in clusters if cluster.mixed]
        prev_centroids, prev_clusters = [
            centroids[cluster.cluster] for cluster in clusters
        ], clusters
        centroids = [
            [float(total / cluster.size) for total in cluster.totals]
            for cluster in clusters
        ]
        if len(centroids) < k and splittable_clusters:
            centroids.append(
                max(cluster.farthest for cluster in splittable_clusters)[vector_col]
            )
            prev_centroids = None

    min_keys = [cluster.least_key for cluster in prev_clusters]
    cluster_ids = F.lit([sorted(min_keys).index(min_key) for min_key in min_keys])
    index = _nearest(_squared_distances(vector_col, prev_centroids))
    return points_df.withColumns(
        {
            "cluster": cluster_ids[index].cast("bigint"),
            "distance": _squared_distances(vector_col, centroids)[index],
        }
    )


def _compute_cluster_stats(
    points_df: DataFrame,
    key_col: str,
    vector_col: str,
    centroids: list,
    prev_centroids: list,
) -> list[Row]:
    """Return one row per non-empty cluster. Sums use decimals so they are order-independent."""
    sums_sql = ", ".join(
        f"sum(cast({vector_col}[{dim}] AS decimal(20, 18)))"
        for dim in range(len(centroids[0]))
    )
    stats_df = (
        points_df.withColumn("distances", _squared_distances(vector_col, centroids))
        .withColumn("cluster", _nearest(F.col("distances")))
        .groupBy("cluster")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"array({sums_sql})").alias("totals"),
            F.count_if(
                F.col("cluster")
                != _nearest(_squared_distances(vector_col, prev_centroids))
            ).alias("moved"),
            F.min(key_col).alias("least_key"),
            (F.min(vector_col) != F.max(vector_col)).alias("mixed"),
            F.max(F.struct(F.array_min("distances"), vector_col)).alias("farthest"),
        )
    )
    return sorted(stats_df.take(len(centroids)), key=lambda row: row.cluster)


def _squared_distances(vector_col: str, centroids: list) -> Column:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x!r}d' for x in centroid)})" for centroid in centroids
    )
    return F.expr(
        f"transform(array({centroids_sql}), centre -> aggregate("
        f"zip_with({vector_col}, centre, (x, y) -> (x - y) * (x - y)), 0d, (sum, part) -> sum + part))"
    )


def _nearest(distances: Column) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _init_centroids(
    points_df: DataFrame, key_col: str, vector_col: str, k: int, num_points: int
) -> list:
    """Return the best centroids from several k-means++ runs on a sample selected by key hash."""
    is_sampled = (
        F.xxhash64(key_col) / float(2**64) + 0.5 <= _INIT_SAMPLE_SIZE / num_points
    )
    sample = (
        points_df.filter(is_sampled)
        .select(key_col, vector_col)
        .toArrow()
        .sort_by(key_col)
    )
    vectors = np.array(sample[vector_col].to_pylist())
    rng = np.random.default_rng(0)
    attempts = [_run_kmeans_plus_plus(vectors, k, rng) for _ in range(_INIT_ATTEMPTS)]
    return min(attempts, key=lambda attempt: attempt[0])[1].tolist()


def _run_kmeans_plus_plus(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    centroids = []
    min_distances = np.ones(len(vectors))
    while len(centroids) < k and min_distances.any():
        centroids.append(rng.choice(vectors, p=min_distances / min_distances.sum()))
        new_distances = ((vectors - centroids[-1]) ** 2).sum(axis=1)
        min_distances = (
            np.minimum(min_distances, new_distances)
            if len(centroids) > 1
            else new_distances
        )
    centroids = np.array(centroids)
    for _ in range(_INIT_ITERATIONS):
        partial_distances = (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
        labels = partial_distances.argmin(axis=1)
        means = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return partial_distances.min(axis=1).sum(), centroids
