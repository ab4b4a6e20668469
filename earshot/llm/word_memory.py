"""A fixed-size cache that maps words to their token ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.batches import (
    to_byte_buffers,
    from_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from earshot.llm.words import hash_strings

# Per-word budget: 48 bytes including its two offsets. Long words use several words' budget.
_SLOTS_PER_WORD = 3
_BYTES_PER_WORD = 12
_IDS_PER_WORD = 4
# Longer words, such as whole paragraphs in a script without spaces, rarely repeat.
_MAX_WORD_BYTES = 64


class WordCache:
    """Cache token ids for up to `max_words` words in buffers that are never copied or resized.

    Each word hashes to a slot that holds its entry index, or 0 for the empty word. Lookups compare
    the full word, so a hash collision only prevents the later word from being cached.
    """

    def __init__(self, max_words: int):
        self._slots = np.zeros(_SLOTS_PER_WORD * max_words, np.int32)
        self._text = np.zeros(_BYTES_PER_WORD * max_words, np.uint8)
        self._ids = np.zeros(_IDS_PER_WORD * max_words, np.int32)
        self._text_bounds, self._id_bounds = np.zeros((2, max_words + 2), np.int32)
        self._entries = 1

    def __len__(self) -> int:
        return self._entries - 1

    def recall(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of cache hits, their concatenated token ids and the token count of each."""
        entries = self._slots[self._slots_of(words)]
        text, sizes = _gather_slices(self._text, self._text_bounds, entries)
        cached_words = from_byte_buffers(text, lengths_to_offsets(sizes), pa.string())
        is_cached = pc.equal(cached_words, words).to_numpy(zero_copy_only=False)
        return is_cached, *_gather_slices(
            self._ids, self._id_bounds, entries[is_cached]
        )

    def remember(self, words: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Insert distinct new words with their `ids`, split by `lengths`. Evict half when full."""
        data, offsets = to_byte_buffers(words)
        slots = self._slots_of(words)
        sizes = np.diff(offsets)
        start = self._entries
        candidates = np.flatnonzero(
            (self._slots[slots] == 0) & (sizes <= _MAX_WORD_BYTES)
        )
        text_ends = self._text_bounds[start] + np.cumsum(sizes[candidates])
        id_ends = self._id_bounds[start] + np.cumsum(lengths[candidates])
        within_capacity = candidates[
            (text_ends <= len(self._text)) & (id_ends <= len(self._ids))
        ]
        inserted = within_capacity[: len(self._text_bounds) - 1 - start]
        _write_slices(
            self._text,
            self._text_bounds[start:],
            *_gather_slices(data, offsets, inserted),
        )
        _write_slices(
            self._ids,
            self._id_bounds[start:],
            *_gather_slices(ids, lengths_to_offsets(lengths), inserted),
        )
        self._entries += len(inserted)
        self._slots[slots[inserted]] = np.arange(start, self._entries)
        if len(inserted) < len(candidates):
            self.forget_half()

    def forget_half(self) -> None:
        """Evict the newer half of the entries, since the earliest words tend to be most frequent."""
        self._entries -= self._entries // 2
        self._slots[self._slots >= self._entries] = 0

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        return (hash_strings(words, _MAX_WORD_BYTES) % len(self._slots)).astype(
            np.int64
        )


def _gather_slices(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated slices at `indices`, as delimited by `offsets`, and their lengths."""
    lengths = offsets[indices + 1] - offsets[indices]
    return values[concat_ranges(offsets[indices], lengths)], lengths


def _write_slices(
    buffer: np.ndarray, offsets: np.ndarray, values: np.ndarray, lengths: np.ndarray
) -> None:
    """Write slices into `buffer` starting at `offsets[0]` and record their ends in `offsets[1:]`."""
    offsets[1 : len(lengths) + 1] = offsets[0] + np.cumsum(lengths)
    buffer[offsets[0] : offsets[len(lengths)]] = values
