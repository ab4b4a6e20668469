"""Sliding-window Shannon entropy, and detection of high-entropy spans in strings."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from earshot.llm.batches import run_start_mask, lengths_to_offsets

# Running sums are integer multiples of this unit, so rounding errors do not accumulate.
_FIXED_POINT_UNIT = 2.0**-24
# Windows per chunk, which limits memory to a few megabytes for an embedded file of any size.
_WINDOWS_AT_ONCE = 1 << 16


class _Stretches(NamedTuple):
    """High-entropy spans, ordered by their position in the candidates."""

    owners: np.ndarray  # index of the candidate that contains each span
    firsts: (
        np.ndarray
    )  # start offset of the span's first window in the concatenated candidates
    lasts: np.ndarray  # start offset of the span's last window
    peaks: np.ndarray

    def joined(self, window: int) -> "_Stretches":
        """Merge spans of the same candidate that are less than a window apart."""
        is_group_start = run_start_mask(self.owners)
        is_group_start[1:] |= self.firsts[1:] - self.lasts[:-1] >= 2 * window
        group_starts = np.flatnonzero(is_group_start)
        last_starts, peaks = (
            np.maximum.reduceat(values, group_starts)
            for values in (self.lasts, self.peaks)
        )
        return _Stretches(
            self.owners[group_starts], self.firsts[group_starts], last_starts, peaks
        )


def window_entropies(symbols: np.ndarray, window: int) -> np.ndarray:
    """Return the entropy, in bits per symbol, of every `window` consecutive `symbols`.

    The entropy is computed incrementally from the sum of c * log2(c) over the symbol counts. Each
    step changes only two terms of that sum: those of the symbols leaving and entering the window.
    """
    n_symbols = len(symbols)
    if n_symbols < window:
        return np.zeros(0)
    order = np.argsort(symbols, kind="stable")
    sort_keys = symbols[order].astype(np.int64) * (n_symbols + window) + order
    ranks = np.arange(n_symbols)
    # Number of other occurrences of a symbol in the window when it enters, and when it leaves.
    entry_counts = np.empty(n_symbols, np.int32)
    exit_counts = np.empty(n_symbols, np.int32)
    entry_counts[order] = ranks - np.searchsorted(sort_keys, sort_keys - window + 1)
    exit_counts[order] = np.searchsorted(sort_keys, sort_keys + window) - ranks - 1
    counts = np.arange(window + 1)
    deltas = np.diff(
        np.rint(counts * np.log2(np.maximum(counts, 1)) / _FIXED_POINT_UNIT).astype(
            np.int64
        )
    )
    sums = (
        lengths_to_offsets(deltas[entry_counts])[window:]
        - lengths_to_offsets(deltas[exit_counts])[: n_symbols - window + 1]
    )
    return np.log2(window) - sums * (_FIXED_POINT_UNIT / window)


def find_high_entropy_spans(
    candidates: list[str], window: int, min_bits: float
) -> list[tuple[int, int, int, float]]:
    """Return (candidate index, start, end, peak entropy) for spans whose windows reach `min_bits`.

    A gap between two such windows, or between one and either end of the candidate, is included in
    the span if it is shorter than a window, because it is too short to be scored on its own.
    """
    offsets = lengths_to_offsets(
        np.array([len(candidate) for candidate in candidates], np.int64)
    )
    chunk_spans = list(
        _find_spans_by_chunk("".join(candidates), offsets, window, min_bits)
    )
    if not chunk_spans:
        return []
    candidate_indices, first_starts, last_starts, peaks = _Stretches(
        *map(np.concatenate, zip(*chunk_spans))
    ).joined(window)
    starts, ends = (
        first_starts - offsets[candidate_indices],
        last_starts + window - offsets[candidate_indices],
    )
    lengths = np.diff(offsets)[candidate_indices]
    starts = np.where(starts < window, 0, starts)
    ends = np.where(lengths - ends < window, lengths, ends)
    return list(
        zip(*(column.tolist() for column in (candidate_indices, starts, ends, peaks)))
    )


def _find_spans_by_chunk(
    text: str, offsets: np.ndarray, window: int, min_bits: float
) -> Iterator[_Stretches]:
    for chunk_start in range(0, len(text) - window + 1, _WINDOWS_AT_ONCE):
        chunk = text[chunk_start : chunk_start + _WINDOWS_AT_ONCE + window - 1]
        entropies = window_entropies(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4"), window
        )
        starts = chunk_start + np.flatnonzero(entropies >= min_bits)
        candidate_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + window <= offsets[candidate_indices + 1]
        starts = starts[in_bounds]
        candidate_indices = candidate_indices[in_bounds]
        if len(starts):
            yield _Stretches(
                candidate_indices, starts, starts, entropies[starts - chunk_start]
            ).joined(window)
