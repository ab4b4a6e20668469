"""k-means over user vectors, with deterministic initialisation for reproducible clusters.

MLlib's `KMeans` initialises its centroids randomly and does not accept initial ones from Python.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.functions.vectors import rowwise_dot, to_list_array, to_matrix


def cluster_users_by_taste(
    user_factors: DataFrame, k: int = 10, iterations: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Return members (user_id, cluster_id, distance) and centroids (cluster_id, features).

    Centroids are initialised from the `k` users with the smallest ids. Each iteration assigns every
    user to the nearest centroid, breaking ties by lowest cluster id, and updates the centroid of
    each non-empty cluster to its mean. Membership comes from the last assignment step, while
    distances are measured to the centroids after the last update.
    """
    if k < 1 or iterations < 1:
        raise ValueError("k and iterations must be at least 1")
    spark = user_factors.sparkSession
    member_schema = "user_id bigint, cluster_id int, distance double"
    centroid_schema = "cluster_id int, features array<double>"
    seed_rows = user_factors.orderBy("user_id").limit(k).collect()
    if not seed_rows:
        return spark.createDataFrame([], member_schema), spark.createDataFrame(
            [], centroid_schema
        )
    centroids = np.array([row.features for row in seed_rows], np.float64)
    for _ in range(iterations):
        prev_centroids, centroids = centroids, _update_centroids(
            user_factors, centroids
        )
        if np.array_equal(prev_centroids, centroids):
            break

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["features"])
            nearest = _find_nearest_centroids(points, prev_centroids)
            distance = np.sqrt(_squared_distances(points, centroids[nearest]))
            yield pa.record_batch(
                {
                    "user_id": batch["user_id"],
                    "cluster_id": nearest,
                    "distance": distance,
                }
            )

    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    return (
        user_factors.mapInArrow(assign_clusters, member_schema),
        spark.createDataFrame(
            pa.table({"cluster_id": cluster_ids, "features": to_list_array(centroids)})
        ),
    )


def _update_centroids(user_factors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the centroids after one iteration. Each task emits one row of sums and counts."""
    k, rank = centroids.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, rank + 1))
        for batch in batches:
            points = to_matrix(batch["features"])
            nearest = _find_nearest_centroids(points, centroids)
            sums += np.column_stack(
                [np.bincount(nearest, x, k) for x in (*points.T, None)]
            )
        yield pa.record_batch({"sums": to_list_array(sums.reshape(1, -1))})

    partial_sums = (
        user_factors.select("features")
        .mapInArrow(sum_partition, "sums array<double>")
        .toArrow()
    )
    sums = to_matrix(partial_sums["sums"]).sum(axis=0).reshape(k, rank + 1)
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] / np.maximum(counts, 1), centroids)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = np.column_stack(
        [_squared_distances(points, centroid) for centroid in centroids]
    )
    return distances.argmin(axis=1).astype(np.int32)


def _squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    diffs = points - targets
    return rowwise_dot(diffs, diffs)
