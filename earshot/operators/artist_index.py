"""Top-k inner-product search over artists, pruning those that cannot enter a user's top k.

Artists are sorted by vector norm, which gives an upper bound on every score. The first block holds
the largest norms and is sent to every task, where most searches terminate after a few buckets. A
user is shuffled to a later block only if their k-th score is still below that block's upper bound.
Blocks with no such users are never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from earshot.functions.nearest import SCORE_TOLERANCE
from earshot.functions.norm_buckets import NormBucketIndex
from earshot.functions.vectors import to_matrix, l2_norm
from earshot.operators import catalogue
from earshot.operators.ordering import top_k_per_group, numbered
from earshot.operators.sizing import repartition_for_compute
from earshot.sources.scratch import materialize

# Up to this index size, searching for a user costs about as much as shuffling the user's row.
_SMALL_INDEX_ARTISTS = 4096
_SEARCH_RESULT_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("rank", IntegerType()),
        StructField("artist_id", LongType()),
        StructField("score", DoubleType()),
    ]
)


class ArtistIndex:
    """A reusable search index over (artist_id, features). `artist_id` must be unique."""

    def __init__(self, artists: DataFrame):
        block_size = catalogue.ARTISTS_PER_BLOCK
        artists = artists.select("artist_id", "features")
        self._head = artists.limit(block_size + 1).toArrow()
        # Maximum vector norm of each block after the first.
        self._ceilings: list[float] = []
        if self._head.num_rows > block_size:
            with_norms = artists.withColumn("length", l2_norm("features"))
            ranked = numbered(with_norms, [F.desc("length"), "artist_id"], "place")
            block_starts = (
                ranked.filter(F.col("place") % block_size == 0)
                .select("place", "length")
                .collect()
            )
            self._ceilings = [norm for _, norm in sorted(block_starts)[1:]]
            block = F.expr(f"int(place div {block_size})").alias("block")
            self._blocks = ranked.select("artist_id", "features", block)
            self._head = self._blocks.filter(F.col("block") == 0).toArrow()

    def top_artists(
        self, users: DataFrame, k: int = 5, tolerance: float = 0.0
    ) -> DataFrame:
        """Return each user's top `k` artists as (user_id, rank, artist_id, score).

        `users` has (user_id, features). Scores are exact, and ties go to the smaller artist id. No
        omitted artist exceeds a user's last result by more than `tolerance` times its own score,
        so a tolerance of 0 gives an exact search.
        """
        if k < 1 or not 0 <= tolerance < 1:
            raise ValueError("k must be at least 1, and tolerance from 0 to below 1")
        head_results = self._search_head(
            users.select("user_id", "features"), k, tolerance
        )
        if not self._ceilings:
            return head_results
        head_results = materialize(head_results, "best-of-head")
        block_results = self._search_blocks(
            self._visits(head_results, k, tolerance), k, tolerance
        )
        candidates = head_results.drop("features").union(block_results)
        return top_k_per_group(
            candidates, ["user_id"], [F.desc("score"), "artist_id"], k
        )

    def _search_head(self, users: DataFrame, k: int, tolerance: float) -> DataFrame:
        """Search the first block. If more blocks exist, each user's last row has `features`."""
        head = self._head.sort_by("artist_id")
        has_more_blocks = bool(self._ceilings)
        if not head.num_rows:
            return users.sparkSession.createDataFrame([], _SEARCH_RESULT_SCHEMA)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = NormBucketIndex(to_matrix(head["features"]))
            for batch in batches:
                results = _search_batch(batch, head, index, k, tolerance)
                if has_more_blocks:
                    user_idx, rank = np.divmod(
                        np.arange(1, results.num_rows + 1), min(k, head.num_rows)
                    )
                    feature_indices = pa.array(user_idx - 1, mask=rank > 0)
                    results = results.append_column(
                        "features", batch["features"].take(feature_indices)
                    )
                yield results

        partitioned = (
            users
            if head.num_rows <= _SMALL_INDEX_ARTISTS
            else repartition_for_compute(users, "user_id")
        )
        schema = (
            StructType([*_SEARCH_RESULT_SCHEMA, users.schema["features"]])
            if has_more_blocks
            else _SEARCH_RESULT_SCHEMA
        )
        return partitioned.mapInArrow(search_partition, schema.toNullable())

    def _visits(self, head_results: DataFrame, k: int, tolerance: float) -> DataFrame:
        """Return (user_id, features, floor, block) for blocks that may reach a user's k-th score.

        A zero vector scores all artists equally, so it is routed to the blocks that hold the `k`
        smallest artist ids.
        """

        def may_reach_threshold(max_norm: Column) -> Column:
            return F.col("reach") * max_norm >= F.col("floor")

        min_id_blocks = {
            row.block for row in self._blocks.orderBy("artist_id").take(k)
        } - {0}
        threshold = F.when(F.col("rank") == k, F.col("score")).otherwise(-math.inf)
        scaled_norm = l2_norm("features") * (1 - tolerance + SCORE_TOLERANCE)
        with_bounds = head_results.filter(F.isnotnull("features")).withColumns(
            {"floor": threshold, "reach": scaled_norm}
        )
        candidate_blocks = F.transform(
            F.filter(F.lit(self._ceilings), may_reach_threshold), lambda _, i: i + 1
        )
        blocks = F.when(F.col("reach") > 0, candidate_blocks).otherwise(
            F.lit(sorted(min_id_blocks))
        )
        return with_bounds.select(
            "user_id", "features", "floor", F.explode(blocks).alias("block")
        )

    def _search_blocks(self, queries: DataFrame, k: int, tolerance: float) -> DataFrame:
        """Search each (user, block) pair, replicating a block once per group of its users."""
        users_per_block = dict(queries.groupBy("block").count().collect())
        block_ids = range(len(self._ceilings) + 1)
        cell_counts = [
            math.ceil(users_per_block.get(block, 0) / catalogue.USERS_PER_BLOCK)
            for block in block_ids
        ]
        cell_counts = F.get(F.lit(cell_counts), "block")
        users = queries.withColumn("cell", F.pmod(F.hash("user_id"), cell_counts))
        cell_ids = F.explode(F.sequence(F.lit(0), cell_counts - 1))
        artists = self._blocks.filter(cell_counts > 0).withColumn("cell", cell_ids)

        def search_cell(cell_users: pa.Table, block: pa.Table) -> pa.Table:
            block = block.sort_by("artist_id")
            thresholds = cell_users["floor"].to_numpy()
            index = NormBucketIndex(to_matrix(block["features"]))
            return pa.table(
                _search_batch(cell_users, block, index, k, tolerance, thresholds)
            )

        group_keys = ["block", "cell"]
        return (
            users.groupBy(*group_keys)
            .cogroup(artists.groupBy(*group_keys))
            .applyInArrow(search_cell, _SEARCH_RESULT_SCHEMA)
        )


def _search_batch(
    users: pa.RecordBatch | pa.Table,
    artists: pa.Table,
    index: NormBucketIndex,
    k: int,
    tolerance: float,
    thresholds: np.ndarray | None = None,
) -> pa.RecordBatch:
    top_k = index.search(to_matrix(users["features"]), k, tolerance, thresholds)
    user_id = users["user_id"].to_numpy()[top_k.query].astype(np.int64)
    artist_id = artists["artist_id"].to_numpy()[top_k.target].astype(np.int64)
    return pa.record_batch(
        [user_id, top_k.rank, artist_id, top_k.score], names=_SEARCH_RESULT_SCHEMA.names
    )
