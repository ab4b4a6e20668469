"""Top-k artists per user and top-k users per artist.

`users` has columns (user_id, features, ...) and `artists` has (artist_id, features). Extra user
columns are passed through to the result. Ties are broken by the smaller id, scores are not
filtered by sign, and results are exact unless the function name says otherwise.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.functions.nearest import find_top_k_matches
from earshot.functions.vectors import rowwise_dot, l2_norm
from earshot.operators.artist_index import ArtistIndex
from earshot.operators.catalogue import BlockPair, Catalogue
from earshot.operators.distributions import RANK_ERROR, score_quantiles
from earshot.operators.ordering import top_k_per_group, add_group_row_number
from earshot.sources.scratch import materialize

# Largest k for which Spark applies the per-group limit within each task, before the shuffle.
MAX_TRIMMED = 1_000


def top_artists(
    users: DataFrame,
    artists: DataFrame,
    k: int = 5,
    exclude: DataFrame | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Return each user's top `k` artists as (user columns, rank, artist_id, score).

    `exclude` holds distinct pairs, keyed by `artist_id` and one column of `users`, to remove before
    ranking. If `decimals` is set, scores are rounded so floating-point error does not affect ranks.
    """
    _validate_k(k)

    def score_block(pair: BlockPair) -> Iterator[dict]:
        matches = find_top_k_matches(
            pair.users.vectors, pair.artists.vectors, k, pair.marked, decimals
        )
        yield _rows(
            pair, matches.query, matches.target, score=matches.score, rank=matches.rank
        )

    catalogue = Catalogue(artists)
    top_k = catalogue.scan(
        users, score_block, _output_schema(users).add("rank", "integer"), exclude
    )
    if catalogue.is_split:
        top_k = top_k_per_group(top_k, ["user_id"], [F.desc("score"), "artist_id"], k)
    return top_k.select(*_user_columns(users), "rank", "artist_id", "score")


def top_users(users: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """Return each artist's top `k` users as (artist_id, rank, user columns, score).

    Each block of users emits its local top k as candidates. Use `select_top_percent_users` when
    the number of results needed grows with the number of users.
    """
    _validate_k(k)

    def score_block(pair: BlockPair) -> Iterator[dict]:
        matches = find_top_k_matches(pair.artists.vectors, pair.users.vectors, k)
        yield _rows(pair, matches.target, matches.query, score=matches.score)

    candidates = Catalogue(artists).scan(users, score_block, _output_schema(users))
    order_by = [F.desc("score"), "user_id"]
    if k <= MAX_TRIMMED:
        top_k = top_k_per_group(candidates, ["artist_id"], order_by, k)
    else:
        ranked = add_group_row_number(
            materialize(candidates, "finalists"), "artist_id", order_by, "rank"
        )
        top_k = ranked.filter(F.col("rank") < k).withColumn(
            "rank", F.expr("int(rank + 1)")
        )
    return top_k.select("artist_id", "rank", *_user_columns(users), "score")


def select_top_percent_users(
    users: DataFrame, artists: DataFrame, percent: float = 1
) -> DataFrame:
    """Return each artist's top `percent` of users, rounded up, as (user columns, artist_id, score).

    The first pass estimates a score threshold that admits slightly more users than needed. The
    second filters on it, and the candidates are ranked across tasks, so no single task holds an
    artist's entire audience.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie above 0 and not above 100")
    fraction = Fraction(str(percent)) / 100
    target_count = math.ceil(users.count() * fraction)
    quantile = float(1 - fraction) - RANK_ERROR
    if quantile > 0:
        thresholds = score_quantiles(users, artists, [quantile])
        artists = artists.join(
            thresholds.selectExpr("artist_id", "cuts[0] AS floor"), "artist_id"
        )
    else:
        artists = artists.withColumn("floor", F.lit(float("-inf")))

    def score_block(pair: BlockPair) -> Iterator[dict]:
        for artist_idx, threshold in enumerate(pair.artists.rows["floor"].to_numpy()):
            scores = rowwise_dot(pair.users.vectors, pair.artists.vectors[artist_idx])
            user_indices = np.flatnonzero(scores >= threshold)
            yield _rows(
                pair,
                user_indices,
                np.full(len(user_indices), artist_idx),
                score=scores[user_indices],
            )

    candidates = Catalogue(artists).scan(users, score_block, _output_schema(users))
    ranked = add_group_row_number(
        candidates, "artist_id", [F.desc("score"), "user_id"], "_position"
    )
    return ranked.filter(F.col("_position") < target_count).drop("_position")


def approx_top_artists(
    users: DataFrame, artists: DataFrame, k: int = 5, tolerance: float = 0.0
) -> DataFrame:
    """Return approximate top `k` (user_id, rank, artist_id, score) rows using an `ArtistIndex`.

    The index prunes most pairs, but the returned scores are exact. An artist may be replaced by one
    whose score is lower by at most the relative `tolerance`; at 0 the rows match `top_artists`.
    """
    return ArtistIndex(artists).top_artists(users, k, tolerance)


def similar_artists(artists: DataFrame, k: int = 5) -> DataFrame:
    """Find each artist's `k` nearest neighbours by cosine similarity.

    Returns (artist_id, rank, similar_artist_id, similarity). Zero vectors are excluded because
    they cannot be normalized.
    """
    with_norms = artists.withColumn("length", l2_norm("features")).filter(
        F.col("length") > 0
    )
    unit_vector = F.transform("features", lambda x: x.cast("double") / F.col("length"))
    normalized = with_norms.select("artist_id", unit_vector.alias("features"))
    query_vectors = normalized.withColumnRenamed("artist_id", "user_id")
    self_pairs = query_vectors.select("user_id", F.col("user_id").alias("artist_id"))
    return top_artists(query_vectors, normalized, k, exclude=self_pairs).select(
        F.col("user_id").alias("artist_id"),
        "rank",
        F.col("artist_id").alias("similar_artist_id"),
        F.col("score").alias("similarity"),
    )


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")


def _user_columns(users: DataFrame) -> list[str]:
    return [name for name in users.columns if name != "features"]


def _output_schema(users: DataFrame) -> StructType:
    user_schema = StructType(
        [users.schema[name] for name in _user_columns(users)]
    ).toNullable()
    return user_schema.add("artist_id", "long").add("score", "double")


def _rows(
    pair: BlockPair,
    user_indices: np.ndarray,
    artist_indices: np.ndarray,
    **extra_columns: np.ndarray,
) -> dict:
    users = pair.users.rows.take(user_indices)
    artist_ids = pair.artists.rows["artist_id"].take(artist_indices)
    return {
        **dict(zip(users.column_names, users.columns)),
        "artist_id": artist_ids,
        **extra_columns,
    }
