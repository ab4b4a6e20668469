"""Alternating least squares (ALS) on play counts, and solving one side against fixed factors.

A factor vector's normal equations are plain sums over its pairs, so they can be partially
aggregated within each partition. Unlike with MLlib's ALS, no task needs all listeners of one
artist, ids may be 64-bit, a pair played a million times is one row, and training can warm-start
from existing factors.

Each `terms` array holds those sums: the upper triangle of the matrix, the right-hand side and the
number of ratings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from earshot.functions.vectors import flatten, to_list_array, to_matrix
from earshot.model import ALSSettings
from earshot.operators.layouts import PairLayouts
from earshot.operators.routing import RoutedPairs
from earshot.operators.sizing import count_scan_tasks
from earshot.operators.skew import join_skewed
from earshot.sources.scratch import materialize

# Maximum number of values (64 MB) held on the driver for the artists' terms or factors.
MAX_HELD_TERMS = 8_000_000
# A task may accumulate up to this multiple of the driver limit.
_TASK_SHARE = 3


def solve_factors(
    pairs: DataFrame, side: str, fixed_factors: DataFrame, settings: ALSSettings
) -> DataFrame:
    """Solve the least-squares factors for each `side` id, holding `fixed_factors` constant.

    Returns (`side`, rating_cnt, features). `pairs` has `side`, the id column of `fixed_factors` and
    `play_cnt`. Pairs with no match in `fixed_factors` are dropped.
    """
    gram = _gram_matrix(fixed_factors, settings.rank) if settings.implicit else 0.0
    equations = build_normal_equations(pairs, side, fixed_factors, settings)
    return solve_normal_equations(equations, settings, gram).drop("terms")


def build_normal_equations(
    pairs: DataFrame, side: str, fixed_factors: DataFrame, settings: ALSSettings
) -> DataFrame:
    """Return the normal equations that `solve_factors` solves, as (`side`, terms)."""
    (join_key,) = (name for name in fixed_factors.columns if name != "features")
    weight, target, ratings = _pair_weights(F.col("play_cnt"), settings)
    weighted_pairs = join_skewed(pairs, fixed_factors, join_key).withColumns(
        {"_weight": weight, "_target": target, "_ratings": ratings}
    )
    sum_exprs = [
        *(
            f"sum(_weight * {product})"
            for product in _outer_product_exprs(settings.rank)
        ),
        *(f"sum(_target * double(features[{i}]))" for i in range(settings.rank)),
        "double(sum(_ratings))",
    ]
    return weighted_pairs.groupBy(side).agg(
        F.expr(f"array({', '.join(sum_exprs)})").alias("terms")
    )


def added_terms(parts: DataFrame, key: str, rank: int) -> DataFrame:
    """Sum the partial `terms` in `parts` element-wise by `key`, returning (`key`, terms)."""
    total = F.expr(
        f"array({', '.join(f'sum(terms[{i}])' for i in range(_term_count(rank)))})"
    )
    return parts.groupBy(key).agg(total.alias("terms"))


def solve_normal_equations(
    equations: DataFrame, settings: ALSSettings, gram: np.ndarray | float = 0.0
) -> DataFrame:
    """Solve each row's `terms` and add `rating_cnt` and `features`.

    `gram` is added to every matrix before solving.
    """

    @F.arrow_udf(ArrayType(DoubleType()))
    def solve(terms: pa.Array) -> pa.Array:
        return to_list_array(_solve_normal_equations(to_matrix(terms), gram, settings))

    rating_cnt = F.element_at("terms", -1).cast("bigint")
    return equations.withColumns({"rating_cnt": rating_cnt, "features": solve("terms")})


def alternate(
    layouts: PairLayouts, start: DataFrame, settings: ALSSettings
) -> tuple[DataFrame, DataFrame]:
    """Run ALS and return the user and artist factors in double precision.

    `start` holds the initial (artist_id, features) for exactly the artists in the pairs.
    """
    # Each artist needs an id and a vector before and after an iteration, plus its terms per task.
    values_per_artist = max(
        2 * (settings.rank + 1), _term_count(settings.rank) // _TASK_SHARE
    )
    max_artists = MAX_HELD_TERMS // values_per_artist
    head = start.limit(max_artists + 1).toArrow()
    if not head.num_rows:
        return start.withColumnRenamed("artist_id", "user_id"), start
    if head.num_rows <= max_artists:
        return _run_als_with_broadcast_artists(
            layouts.histories(), head.sort_by("artist_id"), settings
        )
    by_user, by_artist = layouts.routes()
    artists = start
    for _ in range(settings.iterations):
        artists = materialize(artists, "artist-factors")
        users = materialize(
            solve_routed_pairs(by_user, artists, settings), "user-factors"
        )
        artists = solve_routed_pairs(by_artist, users, settings)
    return users, materialize(artists, "artist-factors")


def solve_routed_pairs(
    pairs: RoutedPairs, fixed_factors: DataFrame, settings: ALSSettings
) -> DataFrame:
    """Return (`pairs.owner`, features) as in `solve_factors`, without shuffling the pairs.

    Each block receives every fixed vector it needs once and emits one row of terms per owner id.
    """
    owner_col = pairs.owner
    partner_col = pairs.partner

    def aggregate_block(block: pa.Table, vectors: pa.Table) -> pa.Table:
        owner_ids, owner_idx = np.unique(
            block[owner_col].to_numpy(), return_inverse=True
        )
        partner_idx = pc.index_in(block[partner_col], vectors[partner_col]).to_numpy()
        pair_factors = to_matrix(vectors["features"]).T[:, partner_idx]
        plays = block["play_cnt"].to_numpy()
        terms = _sum_normal_equations(
            owner_idx, len(owner_ids), pair_factors, plays, settings
        )
        return pa.table(
            {owner_col: owner_ids.astype(np.int64), "terms": to_list_array(terms)}
        )

    partial_terms = pairs.meet(
        fixed_factors, aggregate_block, f"{owner_col} bigint, terms array<double>"
    )
    gram = _gram_matrix(fixed_factors, settings.rank) if settings.implicit else 0.0
    solved = solve_normal_equations(
        added_terms(partial_terms, owner_col, settings.rank), settings, gram
    )
    return solved.select(owner_col, "features")


def _run_als_with_broadcast_artists(
    histories: DataFrame, start: pa.Table, settings: ALSSettings
) -> tuple[DataFrame, DataFrame]:
    """Run ALS in one pass per iteration: each task solves its users, then sums the artist terms."""
    artist_ids = start["artist_id"].to_numpy()
    artists = to_matrix(start["features"])
    # Aggregate with a shuffle only if the partial terms of all tasks would exceed the driver limit.
    num_tasks = count_scan_tasks(histories)
    use_shuffle = (
        num_tasks * (len(artists) + 1) * _term_count(settings.rank) > MAX_HELD_TERMS
    )
    for _ in range(settings.iterations):
        prev_artists = artists
        artists = _update_artist_factors(
            histories, artist_ids, artists, settings, use_shuffle
        )

    def solve_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, users in _solve_user_batches(
            batches, artist_ids, prev_artists, settings
        ):
            yield pa.record_batch(
                {"user_id": batch["user_id"], "features": to_list_array(users)}
            )

    return (
        histories.mapInArrow(solve_users, "user_id bigint, features array<double>"),
        histories.sparkSession.createDataFrame(
            pa.table({"artist_id": artist_ids, "features": to_list_array(artists)})
        ),
    )


def _update_artist_factors(
    histories: DataFrame,
    artist_ids: np.ndarray,
    artists: np.ndarray,
    settings: ALSSettings,
    use_shuffle: bool,
) -> np.ndarray:
    num_terms = _term_count(settings.rank)
    triu_idx = np.triu_indices(settings.rank)
    # Up to this many listeners per artist and task are shuffled as raw pairs, which are smaller
    # than the terms. This bounds the shuffle by the number of pairs rather than tasks * artists.
    max_raw_pairs = (num_terms - 1) // (settings.rank + 1) if use_shuffle else 0

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last row accumulates the users' Gram matrix (the sum of their outer products).
        terms = np.zeros((len(artists) + 1, num_terms))
        listener_counts = np.zeros(len(artists), np.int64)
        raw_pairs = []
        for _, (user_idx, artist_idx, plays), users in _solve_user_batches(
            batches, artist_ids, artists, settings
        ):
            terms[:-1] += _sum_normal_equations(
                artist_idx, len(artists), users.T[:, user_idx], plays, settings
            )
            terms[-1, : len(triu_idx[0])] += (users.T @ users)[triu_idx]
            listener_counts += np.bincount(artist_idx, minlength=len(artists))
            is_rare = listener_counts[artist_idx] <= max_raw_pairs
            raw_pairs.append(
                (
                    artist_idx[is_rare],
                    np.column_stack([users[user_idx[is_rare]], plays[is_rare]]),
                )
            )
        aggregated_idx = np.append(
            np.flatnonzero(listener_counts > max_raw_pairs), len(artists)
        )
        yield pa.record_batch(
            {"row": aggregated_idx, "terms": to_list_array(terms[aggregated_idx])}
        )
        for artist_idx, pairs in raw_pairs:
            if (is_rare := listener_counts[artist_idx] <= max_raw_pairs).any():
                yield pa.record_batch(
                    {"row": artist_idx[is_rare], "terms": to_list_array(pairs[is_rare])}
                )

    partial_terms = histories.mapInArrow(
        aggregate_partition, "row bigint, terms array<double>"
    )
    if use_shuffle:
        partial_terms = added_terms(
            _expand_pair_terms(partial_terms.repartition("row"), settings),
            "row",
            settings.rank,
        )
        if len(artists) * num_terms > MAX_HELD_TERMS:
            return _solve_distributed(partial_terms, len(artists), settings)
    collected = partial_terms.toArrow()
    row_idx = collected["row"].to_numpy()
    terms = np.column_stack(
        [np.bincount(row_idx, term) for term in to_matrix(collected["terms"]).T]
    )
    return _solve_normal_equations(
        terms[:-1],
        terms[-1, : len(triu_idx[0])] if settings.implicit else 0.0,
        settings,
    )


def _solve_distributed(
    equations: DataFrame, size: int, settings: ALSSettings
) -> np.ndarray:
    """Solve rows 0 to `size` - 1 on the executors, for terms too large to collect to the driver."""
    equations, gram = equations.persist(), 0.0
    try:
        if settings.implicit:
            gram_terms = equations.filter(F.col("row") == size).first()["terms"]
            gram = np.array(gram_terms[: -settings.rank - 1])
        solved = solve_normal_equations(
            equations.filter(F.col("row") < size), settings, gram
        )
        return to_matrix(
            solved.select("row", "features").toArrow().sort_by("row")["features"]
        )
    finally:
        equations.unpersist()


def _expand_pair_terms(parts: DataFrame, settings: ALSSettings) -> DataFrame:
    """Expand rows whose `terms` hold a raw pair (user vector, then play count) into full terms."""
    rank = settings.rank
    weight, target, ratings = _pair_weights(F.col("terms")[rank], settings)
    pairs = parts.withColumns(
        {
            "features": F.col("terms"),
            "_weight": weight,
            "_target": target,
            "_ratings": ratings,
        }
    )
    expanded_exprs = [
        *(f"_weight * {product}" for product in _outer_product_exprs(rank)),
        *(f"_target * features[{i}]" for i in range(rank)),
        "_ratings",
    ]
    terms_expr = f"if(size(terms) = {rank + 1}, array({', '.join(expanded_exprs)}), terms) AS terms"
    return pairs.selectExpr("row", terms_expr)


def _solve_user_batches(
    batches: Iterator[pa.RecordBatch],
    artist_ids: np.ndarray,
    artists: np.ndarray,
    settings: ALSSettings,
) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...], np.ndarray]]:
    """Yield each batch of histories with its (user index, artist index, plays) and user factors."""
    gram = (
        (artists.T @ artists)[np.triu_indices(settings.rank)]
        if settings.implicit
        else 0.0
    )
    for batch in batches:
        user_idx, played_ids = flatten(batch["artist_id"])
        artist_idx = np.searchsorted(artist_ids, played_ids)
        plays = flatten(batch["play_cnt"])[1]
        terms = _sum_normal_equations(
            user_idx, batch.num_rows, artists.T[:, artist_idx], plays, settings
        )
        yield batch, (user_idx, artist_idx, plays), _solve_normal_equations(
            terms, gram, settings
        )


def _pair_weights(plays, settings: ALSSettings):
    """Return a pair's weights for the matrix, the right-hand side and the rating count.

    Accepts a column or an array. With implicit feedback, the baseline weight of 1 that every pair
    has, played or not, is covered by the shared Gram matrix.
    """
    if settings.implicit:
        return (
            settings.confidence * plays,
            1.0 + settings.confidence * plays,
            1.0 + 0 * plays,
        )
    return 1.0 * plays, settings.rating * plays, 1.0 * plays


def _sum_normal_equations(
    owner: np.ndarray,
    size: int,
    pair_factors: np.ndarray,
    plays: np.ndarray,
    settings: ALSSettings,
) -> np.ndarray:
    """Sum the terms by `owner` index into `size` rows; `pair_factors` has one column per pair."""
    weight, target, ratings = _pair_weights(plays, settings)
    pair_factors = np.ascontiguousarray(pair_factors)
    weighted = weight * pair_factors
    triu_idx = zip(*np.triu_indices(settings.rank))
    sums = [
        np.bincount(owner, weighted[i] * pair_factors[j], size) for i, j in triu_idx
    ]
    sums += [
        np.bincount(owner, target * coordinate, size) for coordinate in pair_factors
    ]
    return np.column_stack([*sums, np.bincount(owner, ratings, size)])


def _solve_normal_equations(
    terms: np.ndarray, gram: np.ndarray | float, settings: ALSSettings
) -> np.ndarray:
    rank = settings.rank
    rows, columns = np.triu_indices(rank)
    matrices = np.empty((len(terms), rank, rank))
    matrices[:, rows, columns] = matrices[:, columns, rows] = (
        terms[:, : len(rows)] + gram
    )
    matrices[:, range(rank), range(rank)] += settings.regularisation * terms[:, -1:]
    return np.linalg.solve(matrices, terms[:, len(rows) : -1, None])[:, :, 0]


def _gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    """Return the upper triangle of the Gram matrix (the sum of all vectors' outer products)."""
    sum_exprs = (
        f"coalesce(sum({product}), 0D)" for product in _outer_product_exprs(rank)
    )
    return np.array(factors.selectExpr(*sum_exprs).first())


def _outer_product_exprs(rank: int) -> list[str]:
    triu_idx = zip(*np.triu_indices(rank))
    return [f"double(features[{i}]) * double(features[{j}])" for i, j in triu_idx]


def _term_count(rank: int) -> int:
    return rank * (rank + 1) // 2 + rank + 1
