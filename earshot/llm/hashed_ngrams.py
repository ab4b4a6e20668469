"""Hash word n-grams into buckets with CRC-32, without materializing the n-gram strings.

CRCs are linear: the CRC of a text with a word appended combines the word's CRC with the text's CRC
shifted by the word's length. Each distinct word in a batch is therefore hashed once, and every
longer n-gram costs four table lookups.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.batches import to_byte_buffers, from_byte_buffers
from earshot.llm.words import same_row_window_mask

# Byte translation table: lowercases A to Z and maps non-alphanumeric ASCII to a space.
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_LOWERCASE_TABLE[
    [b for b in range(128) if chr(b) not in string.ascii_letters + string.digits]
] = ord(" ")


@dataclass(frozen=True)
class HashedNGrams:
    """Hashes all space-joined n-grams of 1 to `longest` words into `n_buckets` buckets.

    A word is a sequence of ASCII letters, digits and non-ASCII characters.
    """

    longest: int = 3
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.n_buckets <= 1 << 22:
            raise ValueError(
                "need n-grams of at least a word, and from 1 to 2**22 buckets"
            )

    def buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to `longest`, yield the n-grams' row indices (ascending) and buckets."""
        words, rows = _tokenize(texts)
        encoded = pc.dictionary_encode(words.cast(pa.binary()))
        vocabulary = encoded.dictionary.to_pylist()
        word_ids = encoded.indices.to_numpy()
        word_crcs = np.fromiter(map(zlib.crc32, vocabulary), np.uint32, len(vocabulary))
        word_lengths = pc.binary_length(encoded.dictionary).to_numpy()
        lengths, table_indices = np.unique(word_lengths, return_inverse=True)
        space_crcs = np.full(len(word_crcs), zlib.crc32(b" "), np.uint32)
        suffix_crcs = (
            word_crcs
            ^ _shift_checksums(
                space_crcs, _build_crc_shift_tables(lengths), table_indices
            )
        )[word_ids]
        shift_tables = _build_crc_shift_tables(lengths + 1)
        table_indices = table_indices[word_ids]
        checksums = word_crcs[word_ids]
        for n in range(1, self.longest + 1):
            if n > 1:
                checksums = (
                    _shift_checksums(
                        checksums[:-1], shift_tables, table_indices[n - 1 :]
                    )
                    ^ suffix_crcs[n - 1 :]
                )
            in_same_row = same_row_window_mask(rows, n)
            yield rows[n - 1 :][in_same_row], checksums[in_same_row] % np.uint32(
                self.n_buckets
            )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_byte_buffers(texts)
    word_lists = pc.ascii_split_whitespace(
        from_byte_buffers(_LOWERCASE_TABLE[data], offsets, pa.string())
    )
    words = word_lists.flatten()
    rows = pc.list_parent_indices(word_lists).to_numpy()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_non_empty), rows[is_non_empty]


def _build_crc_shift_tables(lengths: np.ndarray) -> np.ndarray:
    """Build the lookup tables that shift a CRC by each of `lengths` bytes.

    Entry [k, 256 * i + b] is the contribution of CRC byte k, with value b, after `lengths[i]` bytes.
    """
    shifted_bits = [
        [zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)]
        for zeros in map(bytes, lengths.tolist())
    ]
    shifted_bits = np.array(shifted_bits, np.uint32).reshape(-1, 4, 8).swapaxes(0, 1)
    shift_tables = np.zeros((4, len(lengths), 1), np.uint32)
    for bit in range(8):
        shift_tables = np.concatenate(
            [shift_tables, shift_tables ^ shifted_bits[:, :, bit, None]], axis=2
        )
    return shift_tables.reshape(4, 256 * len(lengths))


def _shift_checksums(
    checksums: np.ndarray, shift_tables: np.ndarray, table_indices: np.ndarray
) -> np.ndarray:
    """Shift each checksum by the length that its entry in `table_indices` selects."""
    shifted = np.zeros_like(checksums)
    table_offsets = table_indices * 256
    for byte_index, table in enumerate(shift_tables):
        shifted ^= table[table_offsets + (checksums >> 8 * byte_index & 255)]
    return shifted
