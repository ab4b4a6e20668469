"""Find all word pairs at edit distance 1 by probing candidate edits against Bloom filters.

A word has hundreds of possible edits, and very few are in the vocabulary. Tasks therefore hash the
edits without materializing the strings and probe a broadcast filter of the words of that length.
Only the positives are shuffled, and a join with the vocabulary removes the false positives.

These are blocked Bloom filters (Putze, Sanders and Singler, 2007): all bits for a word are in one
64-bit block, so a probe costs one memory access. Filters too large for a single broadcast are sent
in waves, each probed only by words whose edits have the lengths it covers. This keeps the false
positive rate independent of the vocabulary size.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from earshot.llm.corpus import store
from earshot.llm.words import mix64
from earshot.operators.sizing import repartition_for_compute

# Maximum number of 64-bit blocks per broadcast (32 MB).
MAX_WAVE_BLOCKS = 1 << 22
# Two words per block and five bits per word give a false positive rate of 1 in 2,000.
WORDS_PER_BLOCK = 2
_BITS_PER_WORD = 5
# Filters are sharded by word length. Words of this length or longer share the last shard.
_MAX_SHARD_ID = 64
_PROBE_BYTES = 1 << 16
_POSITIVES_SCHEMA = "key long, edit_key long, position long, letter string"


class _Letters(NamedTuple):
    """The concatenated code points of a batch of words."""

    codes: np.ndarray
    positions: np.ndarray  # index of each code point within its word
    rows: np.ndarray  # index of the word that contains each code point
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "_Letters":
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        rows = np.repeat(np.arange(len(words)), lengths)
        return cls(
            codes,
            concat_ranges(np.zeros_like(lengths), lengths),
            rows,
            lengths_to_offsets(lengths),
        )

    def sums(self, shift: int = 0) -> np.ndarray:
        """Return prefix sums of the letter hashes, with positions shifted left by `shift`."""
        hashes = _letter_hashes(self.positions - shift, self.codes)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])


def find_single_edit_pairs(words: DataFrame) -> DataFrame:
    """Return the distinct (word, near) pairs one insertion, deletion or substitution apart.

    Edits apply to code points. The `word` column of `words` must be unique and non-null. `near` is
    the shorter word or, for equal lengths, the later one in code-point order.
    """
    keyed = words.select("word").mapInArrow(
        _add_word_keys, "word string, key long, shard long"
    )
    keyed = store(keyed, "keyed-words")
    neighbours = keyed.select(
        F.col("word").alias("near"), F.col("key").alias("edit_key")
    )
    candidates = probe_edits(keyed).join(neighbours, "edit_key").join(keyed, "key")
    edited_word = F.overlay("word", "letter", F.col("position").cast("int") + 1, 1)
    # Duplicate pairs can only arise from hash collisions between word keys.
    return (
        candidates.filter(edited_word == F.col("near"))
        .select("word", "near")
        .distinct()
    )


def probe_edits(keyed: DataFrame) -> DataFrame:
    """Return (key, edit_key, position, letter) for each edit that passes a Bloom filter.

    `keyed` has the columns (word, key, shard).
    """
    spark = keyed.sparkSession
    word_counts = dict(keyed.groupBy("shard").count().collect())
    filter_sizes = [
        word_counts.get(shard, 0) // WORDS_PER_BLOCK + 1
        for shard in range(_MAX_SHARD_ID + 1)
    ]
    # The per-shard filters are concatenated, and each wave covers a contiguous range of blocks.
    layout = lengths_to_offsets(np.array(filter_sizes))
    code_points = keyed.mapInArrow(_distinct_code_points, "code long").distinct()
    alphabet = sorted(row.code for row in code_points.collect())
    positives = []
    for first in range(0, layout[-1], MAX_WAVE_BLOCKS):
        stop = min(first + MAX_WAVE_BLOCKS, int(layout[-1]))
        min_shard, max_shard = (
            np.searchsorted(layout, [first, stop - 1], "right") - 1
        ).tolist()
        build_keys = keyed.filter(F.col("shard").between(min_shard, max_shard)).select(
            "key", "shard"
        )
        blocks = spark.sparkContext.broadcast(
            _build_filter_blocks(build_keys, layout, first, stop)
        )
        probe_words = keyed.filter(
            F.col("shard").between(min_shard, max_shard + 1)
        ).select("word")
        probe = partial(_probe_bloom_filter, blocks, layout, first, alphabet)
        positives.append(
            store(
                repartition_for_compute(probe_words, "word").mapInArrow(
                    probe, _POSITIVES_SCHEMA
                ),
                "positives",
            )
        )
        blocks.unpersist()
    return reduce(DataFrame.union, positives)


def _build_filter_blocks(
    build_keys: DataFrame, layout: np.ndarray, first: int, stop: int
) -> np.ndarray:
    def compute_block_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            block_ids, masks = _get_block_and_mask(
                keys, batch["shard"].to_numpy(), layout
            )
            yield pa.record_batch({"block": block_ids, "bits": masks.view(np.int64)})

    entries = build_keys.mapInArrow(compute_block_masks, "block long, bits long")
    entries = entries.filter(F.col("block").between(first, stop - 1))
    merged = entries.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(stop - first, np.uint64)
    blocks[merged["block"].to_numpy() - first] = (
        merged["bits"].to_numpy().view(np.uint64)
    )
    return blocks


def _get_block_and_mask(
    keys: np.ndarray, lengths: np.ndarray, layout: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shards = np.minimum(lengths, _MAX_SHARD_ID)
    block_ids = (
        layout[shards]
        + (keys >> 6 * _BITS_PER_WORD).view(np.int64) % np.diff(layout)[shards]
    )
    bits = (np.uint64(1) << (keys >> 6 * i & 63) for i in range(_BITS_PER_WORD))
    return block_ids, reduce(np.bitwise_or, bits)


def _letter_hashes(positions: np.ndarray, codes: np.ndarray | int) -> np.ndarray:
    """Hash (position, code point) pairs.

    A word's key is the sum of these hashes, so the key of an edit can be computed in constant time.
    """
    return mix64(((positions + 2) << 21 | codes).view(np.uint64))


def _generate_edits(
    letters: _Letters, alphabet: list[int]
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield (replacement letter, replaced indices, edited word keys), using "" for deletions.

    Each pair is generated exactly once: insertions are covered by deletions from the longer word,
    only the first letter in a run of equal letters is deleted, and a letter is only replaced by
    higher code points.
    """
    codes, positions, rows, offsets = letters
    sums = letters.sums()
    shifted_sums = letters.sums(shift=1)
    idx = np.flatnonzero(run_start_mask(rows, codes))
    prefix = sums[idx] - sums[offsets[rows[idx]]]
    suffix = shifted_sums[offsets[rows[idx] + 1]] - shifted_sums[idx + 1]
    yield "", idx, prefix + suffix
    keys_without_letter = np.diff(sums[offsets])[rows] - np.diff(sums)
    for code in alphabet:
        idx = np.flatnonzero(codes < code)
        yield chr(code), idx, keys_without_letter[idx] + _letter_hashes(
            positions[idx], code
        )


def _probe_bloom_filter(
    blocks: Broadcast,
    layout: np.ndarray,
    first: int,
    alphabet: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "word", _PROBE_BYTES):
        letters = _Letters.of(batch["word"])
        word_keys = np.diff(letters.sums()[letters.bounds])
        lengths = np.diff(letters.bounds)
        for letter, idx, edit_keys in _generate_edits(letters, alphabet):
            rows = letters.rows[idx]
            block_ids, masks = _get_block_and_mask(
                edit_keys, lengths[rows] - 1 + len(letter), layout
            )
            is_hit = (block_ids >= first) & (block_ids < first + len(blocks.value))
            is_hit &= blocks.value.take(block_ids - first, mode="clip") & masks == masks
            yield pa.record_batch(
                {
                    "key": word_keys[rows[is_hit]].view(np.int64),
                    "edit_key": edit_keys[is_hit].view(np.int64),
                    "position": letters.positions[idx[is_hit]],
                    "letter": pa.repeat(letter, is_hit.sum()),
                }
            )


def _add_word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "word"):
        letters = _Letters.of(batch["word"])
        keys = np.diff(letters.sums()[letters.bounds]).view(np.int64)
        shards = np.minimum(np.diff(letters.bounds), _MAX_SHARD_ID)
        yield pa.record_batch({"word": batch["word"], "key": keys, "shard": shards})


def _distinct_code_points(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "word"):
        codes = np.unique(_Letters.of(batch["word"]).codes)
        yield pa.record_batch({"code": codes.astype(np.int64)})
