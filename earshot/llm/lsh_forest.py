"""LSH forest over MinHash signatures, with exact Jaccard verification of candidate pairs.

See Bawa, Condie and Ganesan, "LSH Forest: self-tuning indexes for similarity search" (2005).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.batches import run_start_mask, lengths_to_offsets, concat_ranges
from earshot.llm.words import hash_strings, mix64, split_words, window_hashes

LABEL_TYPE = np.dtype(">u2")
# Maximum number of 64-bit words of shingle bitsets to intersect per chunk.
_WORDS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class LSHForest:
    """Parameters of an LSH forest with `trees` prefix tries of `depth` MinHash labels each.

    Shingles are `shingle_words` words long. A document's prefix length may be up to `leeway`
    labels shorter than `sure_prefix()`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.999
    trees: int = 24
    depth: int = 8
    leeway: int = 2

    def recall(
        self, prefix_length: int, similarity: float | np.ndarray
    ) -> float | np.ndarray:
        """Return the probability that a pair at `similarity` shares a prefix in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def sure_prefix(self) -> int:
        """Return the longest prefix length that meets the target recall at the threshold."""
        for prefix_length in range(self.depth, 0, -1):
            if self.recall(prefix_length, self.threshold) >= self.target_recall:
                return prefix_length
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall}"
        )

    def shorter_prefixes(self) -> dict[int, float]:
        """Map each length below `sure_prefix()` to the neighbour count above which it is needed.

        The more links a document has, the more likely it is that one is missed. Its prefix is
        shortened until the probability of finding all of them meets the target recall.
        """
        base_length = self.sure_prefix()
        max_miss_rate = 1 - self.target_recall
        return {
            length: max_miss_rate
            / max(1 - self.recall(length + 1, self.threshold), 1e-18)
            for length in range(
                base_length - 1, max(base_length - 1 - self.leeway, 0), -1
            )
        }


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word shingle hashes and per-text offsets. Short texts are padded to one shingle."""
    words, rows = split_words(pc.utf8_lower(texts))
    word_counts = np.bincount(rows, minlength=len(texts))
    offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = hash_strings(words)
    n_shingles = np.diff(offsets) - shingle_size + 1
    return window_hashes(padded, shingle_size)[
        concat_ranges(offsets[:-1], n_shingles)
    ], lengths_to_offsets(n_shingles)


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, forest: LSHForest
) -> np.ndarray:
    """Compute `depth` labels per text and tree, each the low 16 bits of a MinHash value."""
    seeds = np.arange(1, forest.trees * forest.depth + 1, dtype=np.uint64)
    multipliers = mix64(seeds).astype(np.uint32) | 1
    high_bits = (shingles >> 32).astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(high_bits * factor, offsets[:-1]) for factor in multipliers
    ]
    return np.stack(min_hashes, axis=1).astype(LABEL_TYPE)


def iter_prefix_matches(
    signatures: np.ndarray, forest: LSHForest
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each prefix length, longest first, with a mask of the row pairs matching in any tree.

    Each trie is represented by its sorted rows and the common prefix lengths of adjacent rows.
    """
    paths = np.ascontiguousarray(
        signatures.reshape(-1, forest.trees, forest.depth).swapaxes(0, 1)
    )
    order = np.argsort(
        paths.view(f"S{forest.depth * LABEL_TYPE.itemsize}")[:, :, 0], axis=1
    )
    tree_ids = np.arange(forest.trees)[:, None]
    paths = paths[tree_ids, order]
    common_lengths = np.logical_and.accumulate(
        paths[:, 1:] == paths[:, :-1], axis=2
    ).sum(axis=2)
    node_ids = np.zeros(order.shape, np.int32)
    for prefix_length in range(forest.depth, 0, -1):
        node_ids[tree_ids, order[:, 1:]] = np.cumsum(
            common_lengths < prefix_length, axis=1
        )
        yield prefix_length, (node_ids[:, :, None] == node_ids[:, None, :]).any(axis=0)


def find_links(
    signatures: np.ndarray,
    prefix_lengths: np.ndarray,
    shingles: np.ndarray,
    set_sizes: np.ndarray,
    pair_mask: np.ndarray,
    forest: LSHForest,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (left, right, exact similarity) for pairs in `pair_mask` that reach the threshold.

    A pair is a candidate if its rows share, in any tree, a prefix at least as long as both of their
    entries in `prefix_lengths`. Whether a pair is found is therefore independent of the other rows.
    """
    candidates = np.zeros_like(pair_mask)
    min_lengths = np.maximum.outer(prefix_lengths, prefix_lengths)
    for prefix_length, matched in iter_prefix_matches(signatures, forest):
        candidates |= pair_mask & matched & (min_lengths <= prefix_length)
        if not (pair_mask & ~candidates & (min_lengths < prefix_length)).any():
            break
    left, right = np.nonzero(candidates)
    overlap = _count_common_bits(
        _build_shingle_bitsets(shingles, set_sizes), left, right
    )
    similarity = overlap / (set_sizes[left] + set_sizes[right] - overlap)
    is_linked = similarity >= forest.threshold
    return left[is_linked], right[is_linked], similarity[is_linked]


def _build_shingle_bitsets(shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Encode each row's distinct shingles as a bitset over the shingles found in multiple rows."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(set_sizes)), set_sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    width = columns.max(initial=0) // 64 + 1
    bitsets = np.zeros(len(set_sizes) * width, np.uint64)
    np.add.at(
        bitsets,
        rows * width + columns // 64,
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )
    return bitsets.reshape(-1, width)


def _count_common_bits(
    bitsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    counts = np.zeros(len(left), np.int64)
    chunk_size = max(1, _WORDS_PER_CHUNK // bitsets.shape[1])
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        counts[chunk] = np.bitwise_count(
            bitsets[left[chunk]] & bitsets[right[chunk]]
        ).sum(axis=1)
    return counts
