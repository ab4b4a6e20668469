"""Dot products in Spark and numpy, and conversions between Arrow list arrays and matrices.

All dot products are summed left to right in double precision. Spark and numpy results are therefore
bit-identical, and identical vectors always tie regardless of their position in a batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two array columns, unrolled to stay within whole-stage codegen."""
    terms = (f"double({left}[{i}]) * double({right}[{i}])" for i in range(rank))
    return F.expr(" + ".join(["0D", *terms]))


def l2_norm(vector: str) -> Column:
    """Return the Euclidean norm of an array column in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products along the last axis, broadcasting the other axes."""
    total = 0.0
    for i in range(left.shape[-1]):
        total = total + left[..., i] * right[..., i]
    return total


def flatten(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into (row index, value) arrays with one entry per element."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return (
        np.repeat(np.arange(len(list_array)), lengths),
        list_array.flatten().to_numpy(),
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a column-major float64 matrix."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return np.asfortranarray(
        list_array.flatten().to_numpy().reshape(len(list_array), -1), dtype=np.float64
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine `batches` into tables of about `target_rows` rows."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += batch.num_rows
        if num_rows >= target_rows:
            yield pa.Table.from_batches(pending)
            pending, num_rows = [], 0
    if pending:
        yield pa.Table.from_batches(pending)
