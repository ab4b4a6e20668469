"""Partition indivisible document groups into size-balanced shards using Karmarkar-Karp.

See Karmarkar and Karp, "The differencing method of set partitioning" (1982). The algorithm needs
all items in one heap, so it is applied hierarchically. Each block of groups is partitioned into
bundles, which become the items of the next level. Once a level fits in one block, it is partitioned
into the final shards. A group too large for a bundle remains a singleton at every level, and some
small items are always left unbundled, so the last level can correct both large and small imbalances.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.corpus import join_results, deduplicate_by_key, store
from earshot.operators.ordering import add_group_row_number
from earshot.operators.skew import join_skewed

_ITEMS_PER_BUNDLE = 64
_UNBUNDLED_ONE_IN = 16


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_by: Column | str = "text",
    overhead: int = 8,
    block_items: int = 1 << 15,
) -> DataFrame:
    """Assign documents to size-balanced shards, returning (doc_id, size, text_crc32, shard, slot).

    A document's size is its text length in UTF-8 bytes plus `overhead`. Documents with the same
    `group_by` value are colocated, so a group larger than the average shard gets its own shard and
    the other groups are balanced across the rest. Shards are numbered from 0, and `slot` is the
    zero-based row number within a shard, ordered by doc_id. Each task processes at most about
    `block_items` groups, or 256 per shard if that is larger. Above that limit, groups are first
    partitioned into bundles; smaller blocks give coarser bundles and a less even balance. Size ties
    are broken by group hash, so the result is independent of how `docs` is partitioned. A very long
    text is treated as one large group.

    A null text or group key is treated as empty. Rows with a null doc_id are dropped, duplicate
    doc_ids keep the smallest text, and other columns are ignored. With fewer groups than shards,
    the trailing shards are empty. Empty input returns no rows.
    """
    if n_shards < 1 or block_items < 2 * _ITEMS_PER_BUNDLE:
        raise ValueError(
            f"need a shard, and blocks of at least {2 * _ITEMS_PER_BUNDLE} items"
        )
    group_key = F.col(group_by) if isinstance(group_by, str) else group_by
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    # Hash collisions are harmless: the colliding groups just end up in the same shard.
    members_df = deduplicate_by_key(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.length(text_bytes).cast("long") + overhead).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(F.coalesce(group_key.cast("string"), F.lit(""))).alias("item"),
    )
    members_df = store(members_df, "members")
    groups_df = store(
        members_df.groupBy("item").agg(F.sum("size").alias("size")), "groups"
    )
    assigned_df = join_skewed(
        members_df, _assign_item_shards(groups_df, n_shards, block_items), "item"
    )
    return add_group_row_number(
        store(assigned_df.drop("item"), "placed"), "shard", ["doc_id"], "slot"
    )


def write_shards(docs: DataFrame, placement: DataFrame, path: str) -> None:
    """Write each shard to a new Parquet partition `shard=N`, with its files ordered by slot."""
    assigned_df = join_results(
        deduplicate_by_key(docs), placement.select("doc_id", "shard", "slot")
    )
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def karmarkar_karp_partition(sizes: list[int], n_parts: int) -> np.ndarray:
    """Return the part index of each item, with parts numbered in descending order of size.

    Each item starts as its own partition. The two partitions with the largest spread are merged,
    pairing the largest part of one with the smallest of the other, until only one remains. A
    partition stores only its non-empty parts, as (size, representative item).
    """
    parent = list(range(len(sizes)))
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        overlap = max(len(first) + len(second) - n_parts, 0)
        parts = first[: len(first) - overlap] + second[: len(second) - overlap]
        for (size, item), (other_size, other_item) in zip(
            first[len(first) - overlap :], reversed(second[len(second) - overlap :])
        ):
            parent[other_item] = item
            parts.append((size + other_size, item))
        parts.sort(reverse=True)
        min_size = parts[-1][0] if len(parts) == n_parts else 0
        heapq.heappush(heap, (min_size - parts[0][0], tiebreaker, parts))
    roots = np.array(parent, int)
    while (roots != roots[roots]).any():
        roots = roots[roots]
    part_ids = np.zeros(len(sizes), np.int32)
    for part_id, (_, item) in enumerate(heap[0][2] if heap else []):
        part_ids[item] = part_id
    return part_ids[roots]


def _assign_item_shards(
    items_df: DataFrame, n_shards: int, block_items: int, level: int = 0
) -> DataFrame:
    """Return (item, shard) for one level's materialized (item, size) rows."""
    num_blocks = math.ceil(
        items_df.count() / max(block_items, 4 * _ITEMS_PER_BUNDLE * n_shards)
    )
    if num_blocks <= 1:
        parts_df = _partition_blocks(items_df.withColumn("block", F.lit(0)), n_shards)
        return store(parts_df.select("item", F.col("part").alias("shard")), "shards")
    is_unbundled = (
        F.pmod(F.xxhash64(F.lit(-1 - level), "item"), F.lit(_UNBUNDLED_ONE_IN)) == 0
    )
    block_id = F.pmod(F.xxhash64(F.lit(level), "item"), F.lit(num_blocks))
    bundles_per_block = max(block_items // _ITEMS_PER_BUNDLE, 4 * n_shards)
    # Blocks are small but CPU-intensive, so they must not be coalesced into a few tasks.
    blocks_df = items_df.filter(~is_unbundled).withColumn("block", block_id.cast("int"))
    parts_df = _partition_blocks(
        blocks_df.repartitionById(num_blocks, "block"), bundles_per_block
    )
    bundle_id = F.xxhash64(F.lit(level), "block", "part")
    bundled_df = parts_df.select("item", "size", bundle_id.alias("bundle"))
    unbundled_df = items_df.filter(is_unbundled).withColumn("bundle", F.col("item"))
    bundled_df = store(bundled_df.unionByName(unbundled_df), "bundled")
    bundle_sizes_df = bundled_df.groupBy(F.col("bundle").alias("item")).agg(
        F.sum("size").alias("size")
    )
    shards_df = _assign_item_shards(
        store(bundle_sizes_df, "bundles"), n_shards, block_items, level + 1
    )
    assigned_df = bundled_df.join(shards_df.toDF("bundle", "shard"), "bundle")
    return store(assigned_df.select("item", "shard"), "shards")


def _partition_blocks(items_df: DataFrame, n_parts: int) -> DataFrame:
    schema = "item long, size long, block int, part int"

    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        return block.append_column(
            "part",
            pa.array(karmarkar_karp_partition(block["size"].to_pylist(), n_parts)),
        )

    return (
        items_df.select("item", "size", "block")
        .groupBy("block")
        .applyInArrow(partition_block, schema)
    )
