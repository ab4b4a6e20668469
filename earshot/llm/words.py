"""Vectorized word splitting and 64-bit hashing for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.batches import (
    to_byte_buffers,
    from_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)

# The 64-bit golden ratio constant and the multipliers of the SplitMix64 finaliser.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Unicode ranges for Latin-1, general and CJK punctuation, and for currency symbols.
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{a1}-\x{bf}\x{d7}\x{f7}\x{2010}-\x{205e}\x{20a0}-\x{20cf}\x{3001}-\x{3003}]"
)
_PUNCTUATION_TO_SPACE = np.arange(256, dtype=np.uint8)
_PUNCTUATION_TO_SPACE[list(string.punctuation.encode())] = ord(" ")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace; return the words and the row index of each word."""
    # Trim first: on trailing whitespace Arrow reads past the buffer and may keep it in the last word.
    word_lists = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(texts))
    words = word_lists.flatten()
    rows = np.repeat(np.arange(len(texts)), word_lists.value_lengths().to_numpy())
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), rows[non_empty]


def replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace each punctuation mark and symbol with a space."""
    data, offsets = to_byte_buffers(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
    )
    return from_byte_buffers(_PUNCTUATION_TO_SPACE[data], offsets, pa.string())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including the end, with zero padding."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_strings(strings: pa.Array, prefix: int | None = None) -> np.ndarray:
    """Return a 64-bit hash of each string, or of its first `prefix` bytes."""
    data, offsets = to_byte_buffers(strings)
    lengths = (
        np.diff(offsets) if prefix is None else np.minimum(np.diff(offsets), prefix)
    )
    chunks = sliding_uint64(data)
    heads = chunks[offsets[:-1]] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        counts = (lengths[long_indices] - 1) // 8
        chunk_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        string_indices = np.repeat(long_indices, counts)
        tails = chunks[offsets[string_indices] + chunk_offsets]
        tails &= _PREFIX_BYTE_MASKS[
            np.minimum(lengths[string_indices] - chunk_offsets, 8)
        ]
        tails = mix64(tails + mix64(chunk_offsets.astype(np.uint64)))
        hashes[long_indices] = mix64(
            hashes[long_indices]
            + np.add.reduceat(tails, lengths_to_offsets(counts)[:-1])
        )
    return hashes


def window_hashes(hashes: np.ndarray, size: int, current_size: int = 1) -> np.ndarray:
    """Hash each sliding window of `size` items, given hashes of windows of `current_size` items."""
    while current_size < size:
        step = min(current_size, size - current_size)
        hashes = mix64(hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:])
        current_size += step
    return hashes


def same_row_window_mask(rows: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the sliding windows of `size` words that lie within a single text."""
    return rows[size - 1 :] == rows[: max(len(rows) - size + 1, 0)]
