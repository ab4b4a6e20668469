"""Exact substring deduplication across a corpus using merged suffix arrays.

A suffix array of the whole corpus does not fit in one task, so the corpus is first partitioned by
content. Each window of `length` bytes has an anchor (its minimizer, the substring with the lowest
hash), and consecutive windows with the same anchor form a fragment. Identical windows have
identical anchors, so only fragments that share an anchor need to be compared. `shard_merge` finds
the duplicates among them by building per-shard Burrows-Wheeler transforms and merging them.

Three optimizations limit the data volume without missing any match. Fragments whose anchor occurs
only once are never shuffled. Identical fragments are deduplicated to their earliest position.
Fragments of a skewed anchor are repartitioned by progressively longer anchors, up to a full window.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import (
    to_byte_buffers,
    run_start_mask,
    lengths_to_offsets,
    run_start_indices,
    slice_batches,
)
from earshot.llm.corpus import (
    join_results,
    bind_once,
    deduplicate_by_key,
    store,
    materialize_with_cleanup,
    select_texts,
)
from earshot.llm.shard_merge import (
    SHARDS_PER_MERGE,
    find_duplicate_windows,
    build_shard_transforms,
)
from earshot.llm.words import sliding_uint64, mix64, window_hashes
from earshot.operators.skew import join_skewed

# Number of windows hashed per chunk, small enough to keep the arrays in the CPU cache.
_SCAN_WINDOWS = 1 << 16
_POSITION_BITS = 20
_FRAGMENT_SCHEMA = "doc_id long, start int, size int, anchor long, places int"


def dedup_substrings(
    docs: DataFrame, length: int = 100, shard_bytes: int = 1 << 17
) -> DataFrame:
    """Remove all bytes covered by a `length`-byte substring that also occurs earlier in `docs`.

    Texts are compared as UTF-8 bytes. An occurrence is earlier if it has a smaller doc_id, or a
    smaller offset in the same document. Matches never cross documents, may overlap, and are
    evaluated against the original input. `shard_bytes` bounds task memory, at a few hundred times
    its value, and does not affect the result.

    Adds `removed_spans` (start and stop offsets of each maximal removed span), `n_bytes` (input
    size), `n_removed` and `kept` (the remaining bytes). The new `text` is `kept` without any partial
    UTF-8 characters at span boundaries. Null, empty and short texts are returned unchanged. Rows
    with a null doc_id are dropped, and duplicate doc_ids keep the smallest text. Very long texts
    are scanned in full. Empty input returns no rows.
    """
    if not 1 <= length <= _SCAN_WINDOWS:
        raise ValueError(f"length must lie between 1 and {_SCAN_WINDOWS}")
    docs = deduplicate_by_key(docs)
    with_spans_df = join_results(
        docs, _find_duplicate_spans(select_texts(docs), length, shard_bytes)
    )
    spans = F.coalesce("removed_spans", F.array())
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    segments = bind_once(text_bytes, lambda data: _slice_outside_spans(data, spans))
    valid_segments = F.transform(
        segments,
        lambda segment: F.regexp_replace(F.make_valid_utf8(segment), "^�+|�+$", ""),
    )
    is_unchanged = F.isnull("removed_spans")
    n_removed = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return with_spans_df.withColumns(
        {
            "text": F.when(is_unchanged, F.col("text")).otherwise(
                F.array_join(valid_segments, "")
            ),
            "removed_spans": spans,
            "n_bytes": F.octet_length(text_bytes).cast("long"),
            "n_removed": n_removed.cast("long"),
            "kept": F.when(is_unchanged, text_bytes).otherwise(
                F.array_join(segments, "").cast("binary")
            ),
        }
    )


def _find_duplicate_spans(
    texts_df: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return (doc_id, removed_spans) for documents that contain duplicate spans."""
    # Each successive anchor size leaves a sixth as many possible anchor positions per window.
    anchor_sizes = sorted({math.ceil(length / 3), length - length // 9, length})
    contents = texts_df.select(
        "doc_id", F.lit(0).alias("start"), F.col("text").alias("bytes")
    )
    find_candidates = partial(_find_shared_fragments, contents, length, anchor_sizes[0])
    candidates_df = materialize_with_cleanup(
        texts_df.sparkSession, find_candidates, "suspects"
    )
    fragments_with_bytes = bind_once(
        F.col("text").cast("binary"),
        lambda data: F.transform(
            "fragments",
            lambda fragment: fragment.withField(
                "bytes", F.substring(data, fragment.start + 1, fragment.size)
            ),
        ),
    )
    fragments = _deduplicate_fragments(
        texts_df.join(candidates_df, "doc_id").select(
            "doc_id", F.inline(fragments_with_bytes)
        )
    )
    groups_df = _split_oversized_groups(
        fragments, length, anchor_sizes[1:], shard_bytes * SHARDS_PER_MERGE
    )
    duplicates_df = find_duplicate_windows(
        build_shard_transforms(groups_df, length, shard_bytes), length
    )
    window_cols = (
        "doc_id",
        "start",
        (F.col("start") + F.col("size") - length + 1).alias("stop"),
    )
    # Remove a candidate window if its fragment duplicates an earlier one or the merge flagged it.
    flagged_df = (
        candidates_df.select("doc_id", F.inline("fragments"))
        .select(*window_cols)
        .union(duplicates_df)
    )
    return store(
        _compute_covered_spans(flagged_df, groups_df.select(*window_cols), length),
        "repeated-spans",
    )


def _find_shared_fragments(
    contents: DataFrame, length: int, anchor_size: int
) -> DataFrame:
    """Return (doc_id, fragments): positions, without bytes, of fragments whose anchor repeats."""
    extract_fn = partial(_extract_fragment_batches, length, anchor_size, False)
    fragments = store(contents.mapInArrow(extract_fn, _FRAGMENT_SCHEMA), "anchors")
    anchors_df = fragments.groupBy("anchor").agg(F.sum("places").alias("places"))
    anchors_df = store(
        anchors_df.filter(F.col("places") > 1).select("anchor"), "shared-anchors"
    )
    fragment_list = F.collect_list(F.struct("start", "size", "anchor", "places")).alias(
        "fragments"
    )
    return (
        join_skewed(fragments, anchors_df, "anchor", "left_semi")
        .groupBy("doc_id")
        .agg(fragment_list)
    )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Keep the earliest occurrence of each distinct fragment."""
    first_occurrence = F.min(F.struct("doc_id", "start", "size", "places")).alias(
        "first"
    )
    distinct_df = fragments.groupBy("anchor", "bytes").agg(first_occurrence)
    return store(distinct_df.select("anchor", "bytes", "first.*"), "fragments")


def _split_oversized_groups(
    fragments: DataFrame, length: int, anchor_sizes: list[int], max_group_bytes: int
) -> DataFrame:
    """Regroup the same windows by longer anchors until no anchor exceeds `max_group_bytes`."""
    within_limit_dfs = []
    for anchor_size in anchor_sizes:
        group_sizes_df = fragments.groupBy("anchor").agg(
            F.sum(F.length("bytes")).alias("load")
        )
        skewed_anchors_df = store(
            group_sizes_df.filter(F.col("load") > max_group_bytes), "crowded-anchors"
        )
        if skewed_anchors_df.isEmpty():
            break
        joined_df = join_skewed(fragments, skewed_anchors_df, "anchor", "left")
        within_limit_dfs.append(joined_df.filter(F.isnull("load")).drop("load"))
        oversized_df = joined_df.filter(F.col("load").isNotNull()).select(
            "doc_id", "start", "bytes"
        )
        extract_fn = partial(_extract_fragment_batches, length, anchor_size, True)
        fragments = _deduplicate_fragments(
            oversized_df.mapInArrow(extract_fn, f"{_FRAGMENT_SCHEMA}, bytes binary")
        )
    return reduce(DataFrame.unionByName, within_limit_dfs, fragments)


def _compute_covered_spans(
    flagged_df: DataFrame, retained_df: DataFrame, length: int
) -> DataFrame:
    """Return (doc_id, removed_spans) covering windows in more flagged runs than retained runs."""

    def to_deltas(runs_df: DataFrame, sign: int) -> DataFrame:
        endpoints = F.stack(F.lit(2), "start", F.lit(sign), "stop", F.lit(-sign))
        return runs_df.select("doc_id", endpoints.alias("offset", "step"))

    def to_spans(edges: Column) -> Column:
        # Edges alternate between run starts and stops. Gaps shorter than a window are covered too.
        def is_span_boundary(edge: Column, i: Column) -> Column:
            gap_before = edge - F.get(edges, i - 1)
            gap_after = F.get(edges, i + 1) - edge
            gap = F.when(i % 2 == 0, gap_before).otherwise(gap_after)
            return F.coalesce(gap >= length, F.lit(True))

        def pair_boundaries(boundaries: Column) -> Column:
            return F.zip_with(
                F.filter(boundaries, lambda _, i: i % 2 == 0),
                F.filter(boundaries, lambda _, i: i % 2 == 1),
                lambda start, stop: F.struct(
                    start.alias("start"), (stop + length - 1).alias("stop")
                ),
            )

        return bind_once(F.filter(edges, is_span_boundary), pair_boundaries)

    net_deltas_df = (
        to_deltas(flagged_df, 1)
        .union(to_deltas(retained_df, -1))
        .groupBy("doc_id", "offset")
        .sum("step")
    )
    edges = F.sort_array(F.collect_list("offset")).alias("edges")
    doc_edges_df = (
        net_deltas_df.filter(F.col("sum(step)") != 0).groupBy("doc_id").agg(edges)
    )
    return doc_edges_df.select(
        "doc_id", bind_once(F.col("edges"), to_spans).alias("removed_spans")
    )


def _slice_outside_spans(data: Column, spans: Column) -> Column:
    """Return the segments of `data` outside `spans`, as strings that may contain partial UTF-8."""
    return F.zip_with(
        F.array_prepend(spans.stop, 0),
        F.array_append(spans.start, F.length(data)),
        lambda start, stop: F.substring(data, start + 1, stop - start).cast("string"),
    )


def _extract_fragment_batches(
    length: int, anchor_size: int, with_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments of each (doc_id, start, bytes) row, scanning long values in chunks."""
    for batch in slice_batches(batches, "bytes", _SCAN_WINDOWS):
        data, offsets = to_byte_buffers(batch["bytes"])
        for chunk_start in range(0, len(data) - length + 1, _SCAN_WINDOWS):
            chunk = data[chunk_start : chunk_start + _SCAN_WINDOWS + length - 1]
            chunk_offsets = np.clip(offsets - chunk_start, 0, len(chunk))
            rows, starts, sizes, anchors, anchor_counts = _extract_fragments(
                chunk, chunk_offsets, length, anchor_size
            )
            starts_in_row = chunk_start + starts - offsets[rows]
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "start": (batch["start"].to_numpy()[rows] + starts_in_row).astype(
                    np.int32
                ),
                "size": sizes.astype(np.int32),
                "anchor": anchors.view(np.int64),
                "places": anchor_counts.astype(np.int32),
            }
            if with_bytes:
                fragment_bytes = [
                    chunk[start : start + size].tobytes()
                    for start, size in zip(starts, sizes)
                ]
                columns["bytes"] = pa.array(fragment_bytes, pa.binary())
            yield pa.record_batch(columns)


def _extract_fragments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's row index, start, size, anchor and anchor occurrence count."""
    prefix_size = min(anchor_size, 8)
    heads = mix64(
        sliding_uint64(data)[: len(data) - prefix_size + 1]
        & np.uint64((1 << 8 * prefix_size) - 1)
    )
    hashes = window_hashes(heads, anchor_size, prefix_size)
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered_bytes = anchor_size
    while covered_bytes < length:
        step = min(covered_bytes - anchor_size + 1, length - covered_bytes)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered_bytes += step

    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.concatenate([offsets, stops])
    is_start = run_start_mask(minimizers)
    is_start[boundaries[boundaries < len(minimizers)]] = True
    starts = np.flatnonzero(is_start)
    window_counts = np.diff(starts, append=len(minimizers))
    rows = np.searchsorted(offsets, starts, "right") - 1
    within_row = starts < stops[rows]
    rows = rows[within_row]
    starts = starts[within_row]
    window_counts = window_counts[within_row]
    anchors = hashes[minimizers[starts] & ((1 << _POSITION_BITS) - 1)]
    # Periodic text selects the same anchor every period; merge such adjacent runs, up to a limit.
    merge_limit = length - anchor_size + 1
    heads = run_start_indices(rows, anchors, (starts - offsets[rows]) // merge_limit)
    sizes = (
        np.diff(lengths_to_offsets(window_counts)[heads], append=window_counts.sum())
        + length
        - 1
    )
    return (
        rows[heads],
        starts[heads],
        sizes,
        anchors[heads],
        np.diff(heads, append=len(starts)),
    )
