"""Helpers for resizing Arrow batches within a task and viewing their columns as numpy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text processed per slice. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit each string."""
    is_large = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
        strings.type
    )
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = strings.buffers()
    num_offsets = strings.offset + len(strings) + 1
    offsets = np.frombuffer(
        offsets_buffer, np.int64 if is_large else np.int32, num_offsets
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from bytes and offsets; the inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `max_bytes` of `column`; an oversized value gets its own batch."""
    for batch in batches:
        offsets = to_byte_buffers(batch[column])[1]
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by `key` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if not len(keys):
            continue
        last_group_start = run_start_indices(keys)[-1]
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def run_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(run_start_mask(*columns))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
