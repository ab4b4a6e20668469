"""Top-k by dot product against vectors in buckets of falling length.

No score exceeds the product of the two lengths. A query therefore stops at the first bucket whose
longest vector cannot beat its k-th best so far. See Teflioudi, Gemulla and Mykytiuk, "LEMP: fast
retrieval of large entries in a matrix product" (2015).
"""

import numpy as np

from earshot.functions.nearest import SLACK, Matches, keep_best
from earshot.functions.vectors import paired_dots

# Buckets double in size from the first to the largest.
_FIRST_BUCKET, _LARGEST_BUCKET = 32, 256
_QUERIES_AT_ONCE = 2048


class NormBuckets:
    """An index of one in-memory block of target vectors. `scored` counts the products made."""

    def __init__(self, targets: np.ndarray):
        lengths = np.linalg.norm(targets, axis=1)
        self._targets = targets
        self._order = np.argsort(-lengths, kind="stable")
        self._lengths, self._sorted = lengths[self._order], targets[self._order]
        self.scored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        tolerance: float = 0.0,
        floors: np.ndarray | None = None,
    ) -> Matches:
        """The `k` best targets of each query; of equal scores the earlier target wins.

        A bucket is skipped unless it might reach the k-th best even without `tolerance` of its own
        score. Targets below a query's entry in `floors` are not looked for.
        """
        floors = np.full(len(queries), -np.inf) if floors is None else floors
        found = []
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            tile = slice(start, start + _QUERIES_AT_ONCE)
            best = self._search_tile(queries[tile], k, tolerance, floors[tile].copy())
            found.append(best._replace(query=best.query + start))
        return Matches(*map(np.concatenate, zip(*found)))

    def _search_tile(
        self, queries: np.ndarray, k: int, tolerance: float, floors: np.ndarray
    ) -> Matches:
        k = min(k, len(self._order))
        lengths = np.linalg.norm(queries, axis=1)
        reach = lengths * (1 - tolerance + SLACK)
        slack = lengths * self._lengths[0] * SLACK
        best = np.full((len(queries), k), -np.inf)
        searching = np.flatnonzero(lengths)
        # A zero vector ties with everything, so it needs no search.
        zeros = np.flatnonzero(lengths == 0)
        query = np.repeat(zeros, k)
        target = np.tile(np.arange(k), len(zeros))
        start = 0
        while start < len(self._order):
            searching = searching[
                reach[searching] * self._lengths[start] >= floors[searching]
            ]
            if not len(searching):
                break
            stop = start + min(max(start, _FIRST_BUCKET), _LARGEST_BUCKET)
            rough = queries[searching] @ self._sorted[start:stop].T
            self.scored += rough.size
            best[searching] = np.partition(np.hstack([best[searching], rough]), -k)[
                :, -k:
            ]
            floors[searching] = np.maximum(floors[searching], best[searching, 0])
            rows, columns = np.nonzero(rough >= (floors - slack)[searching, None])
            query = np.concatenate([query, searching[rows]])
            target = np.concatenate([target, self._order[start + columns]])
            if len(query) > 8 * best.size:
                query, target, *_ = self._settle(
                    queries, query, target, floors - slack, k
                )
            start = stop
        return self._settle(queries, query, target, floors - slack, k)

    def _settle(
        self,
        queries: np.ndarray,
        query: np.ndarray,
        target: np.ndarray,
        floors: np.ndarray,
        k: int,
    ) -> Matches:
        """The best of the candidates, scored again in the library's fixed order of summation."""
        score = paired_dots(queries[query], self._targets[target])
        kept = score >= floors[query]
        return keep_best(query[kept], target[kept], score[kept], k)
