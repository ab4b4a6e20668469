"""Build Burrows-Wheeler transforms (BWTs) of string shards and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), with
the longest common prefix (LCP) computation and resolved-block skipping of Egidi and Manzini,
"Lightweight BWT and LCP merging via the Gap algorithm" (2017). A symbol is a byte value plus one,
and 0 terminates a string. Terminators compare as distinct and sort by position, so a common prefix
never crosses a string boundary.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from earshot.llm.batches import run_start_mask, concat_ranges

# Two ranks and a position, each this many bits wide, are packed into one 64-bit sort key.
_RANK_BITS = 21
MAX_SHARD_SYMBOLS = (1 << _RANK_BITS) - 257


class BurrowsWheelerTransform(NamedTuple):
    """A BWT with its suffix and LCP arrays. Each has one entry per suffix, in sorted order."""

    before: np.ndarray  # BWT: the symbol preceding the suffix
    position: np.ndarray  # suffix array: the start position of the suffix
    common: (
        np.ndarray
    )  # LCP array: the length of the prefix shared with the previous suffix


def transform(symbols: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    size, is_terminator = len(symbols), symbols == 0
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SHARD_SYMBOLS} symbols")
    rank = np.where(
        is_terminator, np.cumsum(is_terminator) - 1, symbols + is_terminator.sum()
    ).astype(np.int32)
    rank_levels, positions = [], np.arange(size)
    while not rank_levels or rank.max() < size - 1:
        step = 1 << len(rank_levels)
        rank_levels.append(rank)
        keys = rank.astype(np.int64) << _RANK_BITS
        keys[:-step] |= rank[step:]
        keys = np.sort(keys << _RANK_BITS | positions)
        suffix_array = keys & ((1 << _RANK_BITS) - 1)
        rank = np.empty(size, np.int32)
        rank[suffix_array] = (
            np.cumsum(run_start_mask(keys >> _RANK_BITS), dtype=np.int32) - 1
        )
    lcp = np.zeros(size, np.int32)
    for level, rank in reversed(list(enumerate(rank_levels))):
        is_equal = rank[suffix_array[:-1] + lcp[1:]] == rank[suffix_array[1:] + lcp[1:]]
        lcp[1:] += is_equal * np.int32(1 << level)
    return BurrowsWheelerTransform(
        symbols[suffix_array - 1], suffix_array.astype(np.int32), lcp
    )


def pack_transform(shard: BurrowsWheelerTransform, depth: int) -> tuple[bytes, bytes]:
    """Serialize the BWT and LCP (capped at `depth`) in the smallest dtypes, usually uint8."""
    columns = shard.before, np.minimum(shard.common, depth)
    return tuple(
        values.astype(np.min_scalar_type(values.max())).tobytes() for values in columns
    )


def unpack_transform(
    bwt: bytes, lcp: bytes, lengths: np.ndarray
) -> BurrowsWheelerTransform:
    """Deserialize a packed transform, given its string `lengths` excluding terminators.

    The suffix array does not need to be serialized. The first rows are the terminators in string
    order, and the last-to-first (LF) mapping walks backwards from them through all strings at once.
    """
    positions = np.cumsum(lengths + 1) - 1
    size = int(positions[-1]) + 1
    bwt, lcp = (np.frombuffer(data, f"u{len(data) // size}") for data in (bwt, lcp))
    lf_mapping = np.empty(size, np.int64)
    suffix_array = np.empty(size, np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    rows = np.arange(len(lengths))
    while len(rows):
        suffix_array[rows] = positions
        has_previous = bwt[rows] != 0
        rows = lf_mapping[rows[has_previous]]
        positions = positions[has_previous] - 1
    return BurrowsWheelerTransform(bwt, suffix_array, lcp.astype(np.int32))


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> BurrowsWheelerTransform:
    """Merge the shards' transforms, sorting suffixes by their first `depth` symbols.

    Only the interleave of the shards is computed; order within a shard is preserved. Suffixes that
    share their first h symbols form a block, and one stable sort by preceding symbol refines the
    blocks to h + 1 symbols. The pass that first separates two adjacent suffixes gives their LCP.
    A block from a single shard is resolved: it inherits its order and LCP values from that shard.
    """
    sizes = [len(shard.before) for shard in shards]
    offsets = np.cumsum([0, *sizes[:-1]]).astype(np.int32)
    bwt = np.concatenate([shard.before for shard in shards])
    shard_ids = np.repeat(np.arange(len(shards), dtype=np.int16), sizes)
    # The LF mapping points to the suffix that starts one symbol earlier. Build its inverse first.
    inverse_lf = np.concatenate(
        [
            offset + np.argsort(shard.before, kind="stable")
            for offset, shard in zip(offsets, shards)
        ]
    )
    first_column = bwt[inverse_lf]
    lf_mapping = np.empty_like(inverse_lf)
    lf_mapping[inverse_lf] = np.arange(len(inverse_lf))

    rows = np.argsort(first_column, kind="stable")
    is_boundary = run_start_mask(first_column[rows]) | (first_column[rows] == 0)
    lcp = np.where(is_boundary, 0, -1).astype(np.int32)
    interleave = rows.copy()
    slots = np.arange(len(rows))
    splits = np.flatnonzero(is_boundary)
    # Copy of the BWT in which entries that map to a resolved row are set to 0.
    masked_bwt = bwt.copy()
    for prefix_length in range(1, depth + 1):
        block_ids = np.cumsum(is_boundary, dtype=np.int32)
        # Only blocks adjacent to a new boundary can have become resolved.
        block_bounds = np.append(np.flatnonzero(is_boundary), len(rows))
        right_blocks = block_ids[splits] - 1
        adjacent_blocks = np.concatenate(
            [right_blocks, np.maximum(right_blocks - 1, 0)]
        )
        starts = block_bounds[adjacent_blocks]
        stops = block_bounds[adjacent_blocks + 1]
        is_single_shard = shard_ids[rows[starts]] == shard_ids[rows[stops - 1]]
        resolved = concat_ranges(
            starts[is_single_shard], (stops - starts)[is_single_shard]
        )
        interleave[slots[resolved]] = rows[resolved]
        masked_bwt[inverse_lf[rows[resolved]]] = 0
        is_unresolved = np.ones(len(rows), bool)
        is_unresolved[resolved] = False
        slots = slots[is_unresolved]
        was_boundary = is_boundary[is_unresolved]
        if prefix_length == depth or not len(slots):
            break
        order = np.argsort(masked_bwt.take(rows), kind="stable")[-len(slots) :]
        rows = lf_mapping.take(rows.take(order))
        is_boundary = was_boundary | run_start_mask(block_ids.take(order))
        splits = np.flatnonzero(is_boundary & ~was_boundary)
        lcp[slots[splits]] = prefix_length
    interleave[slots] = rows[is_unresolved]
    lcp[slots[lcp[slots] < 0]] = depth

    shard_lcp = np.concatenate([shard.common for shard in shards])[interleave]
    positions = np.concatenate(
        [offset + shard.position for offset, shard in zip(offsets, shards)]
    )
    lcp = np.where(lcp < 0, np.minimum(shard_lcp, depth), lcp)
    return BurrowsWheelerTransform(bwt[interleave], positions[interleave], lcp)


def find_repeat_positions(merged: BurrowsWheelerTransform, length: int) -> np.ndarray:
    """Return the start positions of substrings of `length` symbols that also occur earlier."""
    interval_starts = np.flatnonzero(merged.common < length)
    first_positions = np.minimum.reduceat(merged.position, interval_starts)
    interval_sizes = np.diff(interval_starts, append=len(merged.position))
    return merged.position[
        merged.position != np.repeat(first_positions, interval_sizes)
    ]
