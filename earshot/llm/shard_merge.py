"""Find duplicate windows in text fragments by building and merging per-shard BWTs.

Anchors are packed into size-bounded merge groups (the `lot` column), and each group's fragments are
hash-partitioned into a few shards. Each shard is suffix-sorted once, by a single task. Only its
Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array are shuffled, at two bytes per
symbol, and the merge task interleaves them without reading the text. Group and shard assignments
depend only on the rows, so they are deterministic across task retries.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm import bwt
from earshot.llm.batches import (
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    run_start_indices,
    slice_batches,
    align_batches_to_groups,
)
from earshot.operators.sizing import input_bytes, parallelism

SHARDS_PER_MERGE = 4
# Anchors are hashed into sections of about this many merge groups; each is split independently.
_MERGE_GROUPS_PER_SECTION = 4
_TRANSFORMS_SCHEMA = (
    "lot long, before binary, common binary, "
    "fragments array<struct<doc_id: long, start: int, size: int>>"
)


def build_shard_transforms(
    fragments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return (lot, before, common, fragments): each shard's packed BWT and its source fragments.

    `fragments` must have columns (doc_id, start, size, bytes, anchor, places), be backed by
    materialized tables, and hold at most one merge group's worth of bytes per anchor. Anchors that
    occur at only one position are dropped, since their windows cannot have duplicates.
    """
    group_bytes = shard_bytes * SHARDS_PER_MERGE
    num_partitions = parallelism(fragments.sparkSession)
    num_sections = max(
        math.ceil(input_bytes(fragments) / group_bytes / _MERGE_GROUPS_PER_SECTION),
        num_partitions,
    )
    sectioned_df = fragments.withColumn(
        "section", F.pmod("anchor", F.lit(num_sections))
    )
    anchor_count = F.sum("places").over(Window.partitionBy("section", "anchor"))
    candidates_df = (
        sectioned_df.repartition(num_partitions, "section")
        .withColumn("places", anchor_count)
        .filter("places > 1")
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("section").orderBy("anchor")
    )
    grouped_df = candidates_df.withColumn(
        "lot", F.xxhash64("section", F.floor(cumulative_bytes / group_bytes))
    )
    shard_id = F.xxhash64(
        "lot", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SHARDS_PER_MERGE))
    )
    return (
        grouped_df.select(
            "lot", shard_id.alias("shard"), "doc_id", "start", "size", "bytes"
        )
        .repartition(num_partitions, "shard")
        .sortWithinPartitions("lot", "shard", "doc_id", "start")
        .mapInArrow(
            partial(_build_transforms, length, 2 * shard_bytes), _TRANSFORMS_SCHEMA
        )
    )


def find_duplicate_windows(transforms: DataFrame, length: int) -> DataFrame:
    """Return (doc_id, start, stop) for runs of windows that occur earlier in their merge group."""
    partitioned_df = transforms.repartition(parallelism(transforms.sparkSession), "lot")
    merge_fn = partial(_merge_transforms, length)
    return partitioned_df.sortWithinPartitions("lot").mapInArrow(
        merge_fn, "doc_id long, start int, stop int"
    )


def _build_transforms(
    length: int, most_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one BWT per shard, or several if hash skew makes the shard exceed `most_bytes`."""
    for shard in slice_batches(
        _iter_groups(slice_batches(batches, "bytes"), "lot", "shard"),
        "bytes",
        most_bytes,
    ):
        data, offsets = to_byte_buffers(shard["bytes"])
        symbols = np.insert(data + np.uint16(1), offsets[1:], 0)
        packed_bwt, packed_lcp = bwt.pack_transform(bwt.transform(symbols), length)
        fragments = shard.select(["doc_id", "start", "size"]).to_struct_array()
        yield pa.record_batch(
            {
                "lot": shard["lot"][:1],
                "before": [packed_bwt],
                "common": [packed_lcp],
                "fragments": pa.ListArray.from_arrays([0, len(fragments)], fragments),
            }
        )


def _merge_transforms(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in _iter_groups(slice_batches(batches, "before"), "lot"):
        shards = [
            bwt.unpack_transform(
                packed_bwt.as_py(),
                packed_lcp.as_py(),
                fragments.values.field("size").to_numpy(),
            )
            for packed_bwt, packed_lcp, fragments in zip(
                group["before"], group["common"], group["fragments"]
            )
        ]
        merged = bwt.merge(shards, length)
        doc_ids, starts, sizes = (
            field.to_numpy() for field in group["fragments"].flatten().flatten()
        )
        # Remap to corpus order so that a window's first occurrence has the smallest position.
        order = np.lexsort((starts, doc_ids))
        offsets = lengths_to_offsets(sizes[order] + 1)
        corpus_positions = concat_ranges(offsets[np.argsort(order)], sizes + 1)[
            merged.position
        ]
        is_duplicate = np.zeros(offsets[-1], bool)
        is_duplicate[
            bwt.find_repeat_positions(
                merged._replace(position=corpus_positions), length
            )
        ] = True
        run_starts, run_stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        fragment_idx = np.searchsorted(offsets, run_starts, "right") - 1
        shift = starts[order[fragment_idx]] - offsets[fragment_idx]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[order[fragment_idx]],
                "start": (run_starts + shift).astype(np.int32),
                "stop": (run_stops + shift).astype(np.int32),
            }
        )


def _iter_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per complete group. The input must be sorted by `keys`."""
    for batch in align_batches_to_groups(batches, keys[0]):
        starts = run_start_indices(*(batch[key].to_numpy() for key in keys))
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)
