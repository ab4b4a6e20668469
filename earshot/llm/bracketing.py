"""Find the exact k-th highest score in a large table by sorting only a narrow score bracket.

A quantile sketch provides candidate bounds on either side of the target rank. Exact counts of the
rows outside each bound verify that it encloses the rank; if not, the next wider bound is used. The
sketch therefore affects only how much data is sorted, never the result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.ordering import numbered

# Distances of the candidate bounds from the target rank, in multiples of the sketch's rank error.
_BRACKET_WIDTHS = (0.25, 1, 4)
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


class ScoreBracket(NamedTuple):
    """An inclusive score range from `low` to `high`, with the exact number of rows `above` it."""

    low: int
    high: int
    above: int


def is_in_top_k(rows: DataFrame, k: int, total: int, accuracy: int = 10_000) -> Column:
    """Return a predicate for the top `k` of the `total` rows of integer (doc_id, score).

    Ties go to the smaller doc_id. The bracket holds a small multiple of `total / accuracy` rows,
    plus rows tied with its bounds. The sort is distributed, so any number of ties is supported.
    """
    if not 0 < k < total:
        return F.lit(k > 0)
    target_quantile = 1 - (k - 0.5) / total
    quantiles = [
        target_quantile + sign * width / accuracy
        for width in _BRACKET_WIDTHS
        for sign in (-1, 1)
    ]
    sketch = F.percentile_approx(
        "score", [min(max(q, 0.0), 1.0) for q in quantiles], accuracy
    )
    bracket = find_narrowest_bracket(rows, k, rows.agg(sketch).first()[0])
    score = F.col("score")
    in_bracket = rows.filter(score.between(bracket.low, bracket.high)).select(
        "doc_id", "score"
    )
    ranked = numbered(in_bracket, [score.desc(), "doc_id"], "position")
    kth_row = ranked.filter(F.col("position") == k - bracket.above - 1).first()
    return (score > kth_row.score) | (
        (score == kth_row.score) & (F.col("doc_id") <= kth_row.doc_id)
    )


def find_narrowest_bracket(
    rows: DataFrame, k: int, candidates: Sequence[int]
) -> ScoreBracket:
    """Return the tightest `candidates` around the `k`-th highest score; unbounded if none fits."""
    bounds = sorted(set(candidates))
    counts_above, counts_at_least = rows.agg(
        F.array(*(F.count_if(F.col("score") > bound) for bound in bounds)),
        F.array(*(F.count_if(F.col("score") >= bound) for bound in bounds)),
    ).first()
    low = max(
        (bound for bound, count in zip(bounds, counts_at_least) if count >= k),
        default=_LOWEST,
    )
    upper_bounds = (
        (bound, count) for bound, count in zip(bounds, counts_above) if count < k
    )
    return ScoreBracket(low, *min(upper_bounds, default=(_HIGHEST, 0)))
