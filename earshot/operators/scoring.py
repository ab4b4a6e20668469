"""Score user-artist pairs with a factor model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.vectors import dot
from earshot.model import FactorModel
from earshot.operators.skew import join_skewed


def with_scores(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add `score`, `has_user_vector` and `has_artist_vector`, preserving all rows.

    Users are matched on `user_id` if `pairs` has it; otherwise they are matched on `user_key` and
    `user_id` is added too. Ids and scores are null where missing from the model. Skew is handled
    for artists but not for users, so aggregate duplicate pairs first.
    """
    artists = model.artist_factors.select(
        "artist_id", F.col("features").alias("_artist")
    )
    users = model.user_factors.select("user_id", F.col("features").alias("_user"))
    scored = join_skewed(pairs, artists, "artist_id", "left")
    if "user_id" in pairs.columns:
        scored = scored.join(users, "user_id", "left")
    else:
        # Join once on user_key: a second join would send every null user_id to the same task.
        scored = scored.join(
            model.users.join(users, "user_id", "left"), "user_key", "left"
        )
    return scored.withColumns(
        {
            "score": dot("_user", "_artist", model.rank),
            "has_user_vector": F.col("_user").isNotNull(),
            "has_artist_vector": F.col("_artist").isNotNull(),
        }
    ).drop("_user", "_artist")


def score_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Score pairs like `with_scores`, keeping only rows with both a user and an artist vector."""
    scored = with_scores(model, pairs)
    matched = scored.filter(F.col("has_user_vector") & F.col("has_artist_vector"))
    return matched.drop("has_user_vector", "has_artist_vector")


def exceeds_min_score(min_score: float) -> Column:
    """Return a predicate that is true where `score` is strictly greater than `min_score`."""
    return F.col("score") > min_score


def filter_by_score(scored: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Keep the rows whose score is strictly greater than `min_score`."""
    return scored.filter(exceeds_min_score(min_score))


def sort_by_artist_user(df: DataFrame) -> DataFrame:
    """Sort by artist and then user, the output order for predictions."""
    return df.orderBy("artist_id", "user_id")
