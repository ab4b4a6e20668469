"""Top-k by dot product between two in-memory blocks of vectors."""

from typing import NamedTuple

import numpy as np

from earshot.functions.vectors import paired_dots

# Scores held at once; small enough to stay in a core's cache.
_TILE_CELLS = 250_000
# Far above the relative error that another order of summation can cause.
SLACK = 1e-12


class Matches(NamedTuple):
    """Row numbers of matched queries and targets, with each match's score and rank from 1."""

    query: np.ndarray
    target: np.ndarray
    score: np.ndarray
    rank: np.ndarray


def best_matches(
    queries: np.ndarray,
    targets: np.ndarray,
    k: int,
    barred: tuple[np.ndarray, np.ndarray] | None = None,
    decimals: int | None = None,
) -> Matches:
    """The `k` best targets of each query; of equal scores the earlier target wins.

    `barred` lists (query, target) row numbers that must not match, ordered by query. Given
    `decimals`, scores are rounded to so many before they are compared.

    A fast matrix product only picks candidates. They are scored again in a fixed order of
    summation, because the product may give equal vectors slightly different scores.
    """
    k = min(k, len(targets))
    step = max(1, _TILE_CELLS // len(targets))
    slack = SLACK * np.abs(queries).sum(axis=1) * np.abs(targets).max()
    rounding = 0 if decimals is None else 2 * 10.0**-decimals
    found = []
    for start in range(0, len(queries), step):
        tile = slice(start, start + step)
        rough = queries[tile] @ targets.T
        # A zero vector ties with everything; this keeps its candidates few.
        rough[slack[tile] == 0] = -np.arange(len(targets))
        if barred is not None:
            within = slice(*np.searchsorted(barred[0], [start, start + step]))
            rough[barred[0][within] - start, barred[1][within]] = -np.inf
        floor = np.maximum(
            _floor_of_best(rough, k) - slack[tile] - rounding, np.finfo(float).min
        )
        query, target = np.divmod(np.flatnonzero(rough >= floor[:, None]), len(targets))
        score = paired_dots(queries[query + start], targets[target])
        score = score if decimals is None else np.round(score, decimals)
        found.append(keep_best(query + start, target, score, k))
    return Matches(*(np.concatenate(column) for column in zip(*found)))


def _floor_of_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row, a value that at least `k` scores reach: the k-th highest of some stripes' maxima."""
    width = scores.shape[1]
    stripes = min(width, 4 * k)
    maxima = np.maximum.reduceat(scores, np.arange(stripes) * width // stripes, axis=1)
    return np.partition(maxima, -k, axis=1)[:, -k]


def keep_best(
    query: np.ndarray, target: np.ndarray, score: np.ndarray, k: int
) -> Matches:
    """The `k` best of each query's scored pairs, by query and rank; ties to the earlier target."""
    order = np.lexsort((target, -score, query))
    query = query[order]
    target = target[order]
    score = score[order]
    rank = np.arange(1, len(query) + 1) - np.searchsorted(query, query)
    kept = rank <= k
    return Matches(query[kept], target[kept], score[kept], rank[kept].astype(np.int32))
