"""Text quality features that distinguish prose from junk in any whitespace-delimited language."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from earshot.llm.batches import (
    to_byte_buffers,
    run_start_mask,
    run_start_indices,
    slice_batches,
)
from earshot.llm.words import (
    hash_strings,
    split_words,
    window_hashes,
    same_row_window_mask,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "symbol_share",
    "upper_share",
    "digit_share",
    "sentence_mark_share",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "echo_share",
    "repeated_trigram_share",
    "line_break_share",
)
_SENTENCE_MARKS = ".,"
_CHARACTER_CLASSES = {
    "symbol_share": "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS))),
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "sentence_mark_share": _SENTENCE_MARKS,
    "line_break_share": "\n",
}
_SHORT_WORD_BYTES = 3
_HASH_BITS = 40


def add_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the `text` column with one float column per entry in `STATISTICS`."""
    for batch in slice_batches(batches):
        stats = _character_shares(batch["text"]) | _word_statistics(batch["text"])
        batch = batch.drop_columns("text")
        for name in STATISTICS:
            batch = batch.append_column(name, pa.array(stats[name].astype(np.float32)))
        yield batch


def _character_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffers(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = class_lookup[data]
    text_sizes = np.maximum(np.diff(offsets), 1)
    return {
        name: np.diff(
            np.searchsorted(np.flatnonzero(byte_classes == class_id), offsets)
        )
        / text_sizes
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, rows = split_words(texts)
    hashes = hash_strings(words)
    lengths = np.diff(to_byte_buffers(words)[1])
    word_counts = np.bincount(rows, minlength=len(texts))

    def mean_per_word(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)) / np.maximum(
            word_counts, 1
        )

    def count_values_by_row(
        row_indices: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and frequency of each distinct (row, value) pair."""
        keys = np.sort(
            row_indices << _HASH_BITS | (values >> (64 - _HASH_BITS)).view(np.int64)
        )
        starts = run_start_indices(keys)
        return keys[starts] >> _HASH_BITS, np.diff(starts, append=len(keys))

    distinct_word_rows, frequencies = count_values_by_row(rows, hashes)
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequency, distinct_word_rows, frequencies)
    within_row = same_row_window_mask(rows, 3)
    trigram_rows, trigram_counts = count_values_by_row(
        rows[: len(within_row)][within_row], window_hashes(hashes, 3)[within_row]
    )
    return {
        "log_words": np.log1p(word_counts),
        "log_word_length": np.log1p(mean_per_word(rows, lengths)),
        "short_word_share": mean_per_word(rows[lengths <= _SHORT_WORD_BYTES]),
        "distinct_word_share": mean_per_word(distinct_word_rows),
        "top_word_share": np.maximum(max_frequency - 1, 0) / np.maximum(word_counts, 1),
        "echo_share": mean_per_word(rows[~run_start_mask(rows, hashes)]),
        "repeated_trigram_share": mean_per_word(trigram_rows, trigram_counts - 1),
    }
