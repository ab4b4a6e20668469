"""Exact shared-listener counts for every pair among a chosen set of artists."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.plays import count_listeners
from earshot.operators.sizing import parallelism
from earshot.sources.scratch import materialize

ARTISTS_PER_BLOCK = 2_000
ROWS_PER_GROUP = 1_000_000
# Users per matrix multiplication; small enough that counts stay exact in float32.
_USERS_PER_TILE = 4_096


def audience_overlap(listeners: DataFrame) -> DataFrame:
    """Return the audience overlap of every pair of artists with at least one shared listener.

    Output columns: (artist_a, artist_b, a_cnt, b_cnt, shared_cnt, jaccard).

    `listeners` holds distinct (user_key, artist_id). The co-occurrence counts are the product of
    the binary user-artist matrix with its transpose, computed over slices of users and blocks of
    artists. A user who plays every artist costs one matrix row, whereas a self-join would produce
    a row for each pair of their artists.
    """
    listeners = materialize(listeners, "listeners")
    audience_sizes = materialize(count_listeners(listeners), "audience-sizes")
    artist_cnt, row_cnt = audience_sizes.selectExpr(
        "count(*)", "coalesce(sum(listener_cnt), 0)"
    ).first()
    num_blocks = max(1, math.ceil(artist_cnt / ARTISTS_PER_BLOCK))
    num_slices = max(1, math.ceil(row_cnt / ROWS_PER_GROUP))
    if row_cnt > ROWS_PER_GROUP // 10:
        num_slices = max(num_slices, parallelism(listeners.sparkSession))
    replicated = listeners.select(
        "user_key",
        "artist_id",
        F.pmod(F.xxhash64("user_key"), F.lit(num_slices)).alias("slice"),
        F.pmod(F.hash("artist_id"), F.lit(num_blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("other"),
    )
    cells = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    ).drop("other")
    partial_counts = cells.groupBy("slice", "low", "high").applyInArrow(
        _count_shared_listeners, "artist_a bigint, artist_b bigint, shared_cnt bigint"
    )
    shared_counts = partial_counts.groupBy("artist_a", "artist_b").agg(
        F.sum("shared_cnt").alias("shared_cnt")
    )
    with_sizes = shared_counts.join(
        audience_sizes.toDF("artist_a", "a_cnt"), "artist_a"
    ).join(audience_sizes.toDF("artist_b", "b_cnt"), "artist_b")
    jaccard = F.col("shared_cnt") / (
        F.col("a_cnt") + F.col("b_cnt") - F.col("shared_cnt")
    )
    return with_sizes.select(
        "artist_a", "artist_b", "a_cnt", "b_cnt", "shared_cnt", jaccard.alias("jaccard")
    )


def _count_shared_listeners(cell: pa.Table) -> pa.Table:
    """Count shared listeners between a cell's two artist blocks, or within its only block."""
    user_idx = cell["user_key"].combine_chunks().dictionary_encode().indices.to_numpy()
    artist_ids, first_row_idx, artist_idx = np.unique(
        cell["artist_id"].to_numpy(), return_index=True, return_inverse=True
    )
    block_ids = cell["block"].to_numpy()[first_row_idx]
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    shared_counts = np.zeros((len(left), len(right)), np.int64)
    tile_ids = user_idx // _USERS_PER_TILE
    for tile in range(tile_ids.max() + 1):
        rows = np.flatnonzero(tile_ids == tile)
        interactions = np.zeros((len(artist_ids), _USERS_PER_TILE), np.float32)
        interactions[artist_idx[rows], user_idx[rows] % _USERS_PER_TILE] = 1
        shared_counts += (interactions[left] @ interactions[right].T).astype(np.int64)
    i, j = np.nonzero(np.triu(shared_counts, 1) if low == high else shared_counts)
    a, b = artist_ids[left[i]], artist_ids[right[j]]
    return pa.table(
        {
            "artist_a": np.minimum(a, b),
            "artist_b": np.maximum(a, b),
            "shared_cnt": shared_counts[i, j],
        }
    )
