"""Test helpers for generating random factor tables and computing brute-force scores."""

import numpy as np
import pyarrow as pa

from earshot.functions.vectors import rowwise_dot, to_list_array


def random_vectors(seed: int, count: int) -> np.ndarray:
    """Generate random vectors, of which about a third are identical and some are zero."""
    vectors = np.random.default_rng(seed).normal(size=(count, 5)).astype(np.float32)
    vectors[::3], vectors[1::40] = vectors[0], 0
    return vectors


def factors(spark, id_column: str, vectors: np.ndarray):
    table = pa.table(
        {id_column: np.arange(len(vectors)), "features": to_list_array(vectors)}
    )
    return spark.createDataFrame(table)


def compute_score_matrix(
    user_vectors: np.ndarray, artist_vectors: np.ndarray
) -> np.ndarray:
    return rowwise_dot(
        user_vectors.astype(float)[:, None], artist_vectors.astype(float)[None]
    )
