"""Find documents that contain benchmark items, even with different numbers, names or units.

Items and documents are converted to templates with typed slots (`templates.build_token_streams`),
and their windows are joined by hash. A match counts if the slots are consistent: wherever the item
repeats a value, the document repeats one too. Verbatim word windows are joined as well, so a copy
is still detected when a change of case prevents its names from being recognised.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import slice_batches
from earshot.llm.corpus import deduplicate_by_key, store, select_texts
from earshot.llm.templates import TokenStream, build_token_streams
from earshot.operators.skew import join_skewed

# Maximum size of the broadcast Bloom filter in 64-bit words (16 MB). A larger benchmark only
# produces more false positives, which the join removes.
MAX_FILTER_WORDS = 1 << 21
_FILTER_WORDS_PER_KEY = 16
# Each key sets three bits in one word, indexed by the key's 6-bit fields at these offsets.
_BIT_SHIFTS = (32, 38, 44)
_WINDOW_SCHEMA = "key long, templated boolean, is_whole boolean, slots array<long>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_strength: int = 5
) -> DataFrame:
    """Return (doc_id, contaminated, n_verbatim, n_templated, item_ids, strength) per document.

    `benchmark` has `item_id` and `text` columns and may be of any size. A document matches an item
    if they share `window` consecutive words, verbatim or as a consistent template; a shorter item
    must occur in full. A match's strength is the number of words that match literally, and
    `strength` is the document's maximum. A match counts as contamination if it reaches
    `min_strength`, or if the document consists of exactly the item. The counts are of contaminated
    windows; a window shared by several items is attributed to the smallest item_id.

    Null and empty texts are clean, very long texts are searched in full, and null or empty items
    match nothing. Rows with a null doc_id are dropped, duplicate doc_ids keep the row with the
    smallest text, and duplicate items count once. Other columns are ignored. With an empty
    benchmark every document is clean.
    """
    if not 1 <= min_strength <= window:
        raise ValueError("min_strength must lie between 1 and the window")
    texts = select_texts(deduplicate_by_key(docs))
    benchmark_windows = _build_benchmark_windows(benchmark, window)
    key_counts_by_size = dict(
        benchmark_windows.groupBy(F.size("pattern")).count().collect()
    )
    bloom_filter = _build_bloom_filter(
        benchmark_windows, sum(key_counts_by_size.values())
    )
    filter_windows = partial(
        _filter_document_windows,
        docs.sparkSession.sparkContext.broadcast(bloom_filter),
        [*key_counts_by_size],
    )
    candidates = texts.mapInArrow(filter_windows, f"doc_id long, {_WINDOW_SCHEMA}")
    joined = join_skewed(store(candidates, "suspect-windows"), benchmark_windows, "key")
    expected_slots = F.transform(
        "pattern", lambda first_index: F.get("slots", first_index)
    )
    is_hit = (_count_plain_words() >= min_strength) | (
        F.col("is_whole") & ~F.col("templated")
    )
    matches = (
        joined.filter(expected_slots == F.col("slots"))
        .groupBy("doc_id")
        .agg(
            F.count_if(is_hit & ~F.col("templated")).alias("n_verbatim"),
            F.count_if(is_hit & F.col("templated")).alias("n_templated"),
            F.sort_array(F.collect_set(F.when(is_hit, F.col("item_id")))).alias(
                "item_ids"
            ),
            F.max(_count_plain_words()).alias("strength"),
        )
    )
    n_hits = F.coalesce(F.col("n_verbatim") + F.col("n_templated"), F.lit(0))
    return (
        texts.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            (n_hits > 0).alias("contaminated"),
            F.coalesce("n_verbatim", F.lit(0)).alias("n_verbatim"),
            F.coalesce("n_templated", F.lit(0)).alias("n_templated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("strength", F.lit(0)).alias("strength"),
        )
    )


def _count_plain_words() -> Column:
    return F.size(F.filter("slots", lambda value: value == 0))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return (key, pattern, item_id); `pattern` maps each token to the first index of its value."""
    items = benchmark.select(
        "item_id", F.col("text").cast("string").alias("text")
    ).dropna(subset="text")
    schema = (
        f"item_id {items.schema['item_id'].dataType.simpleString()}, {_WINDOW_SCHEMA}"
    )
    windows = items.mapInArrow(partial(_extract_item_windows, window), schema)
    pattern = F.transform(
        "slots", lambda value: (F.array_position("slots", value) - 1).cast("int")
    )
    # A template with no plain words has zero strength, so its matches cannot affect the output.
    windows_with_words = windows.filter(_count_plain_words() > 0)
    min_item_id = F.min("item_id").alias("item_id")
    distinct_windows = windows_with_words.groupBy("key", pattern.alias("pattern")).agg(
        min_item_id
    )
    return store(distinct_windows, "item-windows")


def _build_bloom_filter(benchmark_windows: DataFrame, n_keys: int) -> np.ndarray:
    n_words = min(1 << (n_keys * _FILTER_WORDS_PER_KEY).bit_length(), MAX_FILTER_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    word_index = F.col("key").bitwiseAND(n_words - 1).alias("word")
    nonzero_words = (
        benchmark_windows.groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.uint64)
    bloom_filter[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _extract_item_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for stream in build_token_streams(batch["text"]):
            sizes = np.minimum(np.bincount(stream.rows), window)[stream.rows]
            for size in np.unique(sizes).tolist():
                keys, in_same_row = stream.windows(size)
                starts = np.flatnonzero(
                    in_same_row & (sizes[: len(in_same_row)] == size)
                )
                yield _build_window_batch(batch, stream, size, starts, keys[starts])


def _filter_document_windows(
    sieve: Broadcast, sizes: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document windows that pass `sieve`, the benchmark's broadcast Bloom filter."""
    for batch in slice_batches(batches):
        for stream in build_token_streams(batch["text"]):
            for size in sizes:
                keys, in_same_row = stream.windows(size)
                filter_words = sieve.value[
                    (keys & (len(sieve.value) - 1)).view(np.int64)
                ]
                starts = np.flatnonzero(in_same_row & (filter_words != 0))
                for shift in _BIT_SHIFTS:
                    starts = starts[
                        filter_words[starts] >> (keys[starts] >> shift & 63) & 1 == 1
                    ]
                yield _build_window_batch(batch, stream, size, starts, keys[starts])


def _build_window_batch(
    batch: pa.RecordBatch,
    stream: TokenStream,
    size: int,
    starts: np.ndarray,
    keys: np.ndarray,
) -> pa.RecordBatch:
    slots = stream.values[starts[:, None] + np.arange(size)].view(np.int64).ravel()
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * size
    return pa.record_batch(
        {
            batch.schema.names[0]: batch.column(0).take(stream.rows[starts]),
            "key": keys.view(np.int64),
            "templated": np.full(len(starts), stream.templated),
            "is_whole": np.bincount(stream.rows)[stream.rows[starts]] == size,
            "slots": pa.ListArray.from_arrays(offsets, slots),
        }
    )
