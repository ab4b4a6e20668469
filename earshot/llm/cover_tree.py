"""A cover tree over one block of vectors, and dual-tree top-k inner product search.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006), and Curtin and Ram,
"Dual-tree fast exact max-kernel search" (2014).
"""

import io
from typing import NamedTuple

import numpy as np

from earshot.llm.batches import lengths_to_offsets, concat_ranges, run_start_indices

# The covering radius shrinks by this factor at each level.
EXPANSION_BASE = 1.3
# Points scored per matrix product before the remaining leaves are pruned with the new threshold.
_CHUNK_POINTS = 2048
# Relative margin added to the bounds, far larger than any floating-point rounding error.
ROUNDING_MARGIN = 1e-9
# Scores saturate at this magnitude, keeping their sign.
OVERFLOW_SCORE = np.iinfo(np.int64).max
_NO_SCORE = np.iinfo(np.int64).min


class CoverTree(NamedTuple):
    """Node i holds `size[i]` points starting at index `first[i]`; the first point is its centre."""

    ids: np.ndarray
    points: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray


def build_cover_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> CoverTree:
    """Build a cover tree over integer vectors.

    A node's children are more than radius / EXPANSION_BASE apart and cover at most that radius.
    """
    float_points = points.astype(np.float64)
    order = np.arange(len(ids))
    spans, nodes = [(0, len(ids))], []
    for start, size in spans:
        node_points = float_points[order[start : start + size]]
        min_distances = _distances(node_points, 0)
        radius = min_distances.max()
        centres = [0]
        assignments = np.zeros(size, np.int64)
        while size > leaf_size and min_distances.max() > radius / EXPANSION_BASE:
            centres.append(min_distances.argmax())
            distances = _distances(node_points, centres[-1])
            assignments[distances < min_distances] = len(centres) - 1
            min_distances = np.minimum(min_distances, distances)
        n_children = len(centres) if len(centres) > 1 else 0
        nodes.append((start, size, radius, len(spans), n_children))
        if n_children:
            min_distances[centres] = -1
            order[start : start + size] = order[
                start + np.lexsort((min_distances, assignments))
            ]
            child_sizes = np.bincount(assignments)
            spans += zip(start + lengths_to_offsets(child_sizes)[:-1], child_sizes)
    return CoverTree(ids[order], points[order], *map(np.array, zip(*nodes)))


def select_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` top-level centres by farthest-first traversal.

    The distance between any two centres is at least their covering radius.
    """
    points = points.astype(np.float64)
    centre_indices = [0]
    min_distances = _distances(points, 0)
    while len(centre_indices) < count and min_distances.any():
        centre_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _distances(points, centre_indices[-1])
        )
    return points[centre_indices]


def serialize_tree(tree: CoverTree) -> bytes:
    """Serialize the tree for storage in a binary column."""
    buffer = io.BytesIO()
    max_abs = int(np.abs(tree.points.astype(np.float64)).max(initial=0))
    compact_dtype = (
        np.min_scalar_type(-1 - max_abs) if max_abs < 2**31 else tree.points.dtype
    )
    np.savez(buffer, *tree._replace(points=tree.points.astype(compact_dtype)))
    return buffer.getvalue()


def deserialize_tree(value: bytes) -> CoverTree:
    """Load a tree written by `serialize_tree`."""
    return CoverTree(*np.load(io.BytesIO(value)).values())


def kth_best_scores(
    queries: CoverTree, data: CoverTree | None, k: int, skip_own_id: bool
) -> np.ndarray:
    """Return each query's kth best score in `data`.

    A query with fewer than `k` candidates gets a sentinel that is lower than any score.
    """
    kth_scores = np.full(len(queries.ids), _NO_SCORE)
    if data is not None:
        query_ids, _, scores, _ = search(queries, data, k, skip_own_id)
        starts = run_start_indices(query_ids)
        complete_starts = starts[np.diff(starts, append=len(query_ids)) == k]
        kth_scores[np.isin(queries.ids, query_ids[complete_starts])] = scores[
            complete_starts + k - 1
        ]
    return kth_scores


def search(
    queries: CoverTree,
    data: CoverTree,
    k: int,
    skip_own_id: bool,
    min_scores: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return (query ids, data ids, inner products, number of pairs scored) for each query's top `k`.

    Both trees are traversed together. The score of any pair of points from two nodes is bounded by
    the score of the nodes' centres plus a term for the two covering radii. A pair of nodes is
    pruned when that bound is below the lowest kth score among the query node's queries.
    `min_scores` are kth scores that the queries already reached elsewhere; lower scores are omitted.
    """
    n_dims = min(queries.points.shape[1], data.points.shape[1])
    query_points, data_points = (
        tree.points[:, :n_dims].astype(np.float64) for tree in (queries, data)
    )
    query_norms = np.linalg.norm(query_points, axis=1)
    data_norms = np.linalg.norm(data_points, axis=1)
    min_scores = (
        np.full(len(query_points), _NO_SCORE) if min_scores is None else min_scores
    )
    top_scores = np.full((len(query_points), k), _NO_SCORE)
    top_ids, n_scored = np.zeros_like(top_scores), 0

    stack = [(0, np.array([0]))]
    while stack:
        query_node, candidates = stack.pop()
        query_rows = slice(
            queries.first[query_node],
            queries.first[query_node] + queries.size[query_node],
        )
        query_radius = queries.radius[query_node]
        norm = query_norms[query_rows.start]
        centres = data.first[candidates]
        radii = data.radius[candidates]
        centre_scores = data_points[centres] @ query_points[query_rows.start]
        slack = (query_radius + ROUNDING_MARGIN * (norm + query_radius)) * data_norms[
            centres
        ]
        upper_bounds = np.maximum(
            centre_scores
            + slack
            + (1 + ROUNDING_MARGIN) * (norm + query_radius) * radii,
            -OVERFLOW_SCORE,
        )
        threshold = np.maximum(top_scores[query_rows, -1], min_scores[query_rows]).min()
        if len(candidates) > k:
            # Centres are data points too: k + 1 of them give every query k matches besides itself.
            threshold = max(
                threshold,
                min(
                    np.partition(centre_scores - slack, -k - 1)[-k - 1], OVERFLOW_SCORE
                ),
            )
        best_first = np.argsort(-upper_bounds, kind="stable")
        candidates = candidates[best_first[upper_bounds[best_first] >= threshold]]
        if not len(candidates):
            continue

        should_expand = data.n_children[candidates] > 0
        if queries.n_children[query_node]:
            should_expand &= data.radius[candidates] > query_radius
        if should_expand.any():
            children = concat_ranges(
                data.first_child[candidates[should_expand]],
                data.n_children[candidates[should_expand]],
            )
            stack.append(
                (query_node, np.concatenate([candidates[~should_expand], children]))
            )
        elif queries.n_children[query_node]:
            first_child = queries.first_child[query_node]
            stack += [
                (first_child + child, candidates)
                for child in range(queries.n_children[query_node])
            ]
        else:
            n_leaves = 1 + np.searchsorted(
                np.cumsum(data.size[candidates]), _CHUNK_POINTS
            )
            data_rows = concat_ranges(
                data.first[candidates[:n_leaves]], data.size[candidates[:n_leaves]]
            )
            if query_norms[query_rows].max() * data_norms[data_rows].max() < 2**52:
                products = (query_points[query_rows] @ data_points[data_rows].T).astype(
                    np.int64
                )
            else:
                operands = (
                    queries.points[query_rows, :n_dims],
                    data.points[data_rows, :n_dims],
                )
                products = _exact_inner_products(*operands)
            if skip_own_id:
                products[queries.ids[query_rows, None] == data.ids[data_rows]] = (
                    _NO_SCORE
                )
            _merge_top_k(
                top_scores[query_rows],
                top_ids[query_rows],
                products,
                data.ids[data_rows],
            )
            n_scored += products.size
            stack.append((query_node, candidates[n_leaves:]))
    is_valid = (top_scores != _NO_SCORE) & (top_scores >= min_scores[:, None])
    return (
        queries.ids[np.nonzero(is_valid)[0]],
        top_ids[is_valid],
        top_scores[is_valid],
        n_scored,
    )


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all inner products with arbitrary-precision integers, where float64 might round."""
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(left) @ to_python_int(right).T, -OVERFLOW_SCORE, OVERFLOW_SCORE
    ).astype(np.int64)


def _distances(points: np.ndarray, centre_index: int) -> np.ndarray:
    differences = points - points[centre_index]
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _merge_top_k(
    top_scores: np.ndarray, top_ids: np.ndarray, products: np.ndarray, ids: np.ndarray
) -> None:
    """Merge `products` into each row's `top_scores` and `top_ids` in place; smaller ids win ties."""
    k = top_scores.shape[1]
    merged_scores = np.hstack([top_scores, products])
    merged_ids = np.hstack([top_ids, np.broadcast_to(ids, products.shape)])
    rows, columns = np.nonzero(
        merged_scores >= np.partition(merged_scores, -k, axis=1)[:, -k, None]
    )
    merged_scores = merged_scores[rows, columns]
    merged_ids = merged_ids[rows, columns]
    top_indices = np.lexsort((merged_ids, ~merged_scores, rows))[
        run_start_indices(rows)[:, None] + np.arange(k)
    ]
    top_scores[:], top_ids[:] = merged_scores[top_indices], merged_ids[top_indices]
