"""Partition user-artist pairs once, so that each iteration shuffles only factor vectors.

The pairs are sorted by owner id and split into blocks of bounded size; a hot owner spans several
blocks. A routing table maps each partner id to the blocks that need its vector. Both tables are
bucketed, so neither is shuffled when the vectors are sent to the blocks.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.ordering import numbered
from earshot.operators.sizing import parallelism
from earshot.sources.buckets import read_bucketed, write_bucketed
from earshot.sources.scratch import scratch_path

PAIRS_PER_BLOCK = 1_000_000
# Blocks are hashed into buckets, so each bucket needs several to keep the tasks balanced.
_BLOCKS_PER_BUCKET = 4


class RoutedPairs:
    """Materialized pairs, blocked by the `owner` id column for joining to `partner` vectors."""

    def __init__(self, pairs: DataFrame, owner: str, partner: str):
        self.owner, self.partner = owner, partner
        self._buckets = parallelism(pairs.sparkSession)
        target_block_size = math.ceil(
            pairs.count() / self._buckets / _BLOCKS_PER_BUCKET
        )
        block_id = F.expr(
            f"_place div {max(min(target_block_size, PAIRS_PER_BLOCK), 1)}"
        )
        blocked_pairs = numbered(pairs, [owner, partner], "_place").withColumn(
            "block", block_id
        )
        self._pairs = self._bucketed(blocked_pairs.drop("_place"), "block")
        self._routes = self._bucketed(
            self._pairs.select(partner, "block").distinct(), partner
        )

    def meet(
        self,
        vectors: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's pairs with the `vectors` rows they reference and apply `kernel`."""
        partitioned = vectors.repartition(self._buckets, self.partner).hint("merge")
        routed = self._routes.join(partitioned, self.partner).repartition(
            self._buckets, "block"
        )
        cogrouped = self._pairs.groupBy("block").cogroup(routed.groupBy("block"))
        return cogrouped.applyInArrow(kernel, schema)

    def _bucketed(self, df: DataFrame, key: str) -> DataFrame:
        path = scratch_path(df.sparkSession, f"by-{key}")
        write_bucketed(df, path, [key], self._buckets)
        return read_bucketed(df.sparkSession, path, df.schema, [key], self._buckets)
