"""Recommendation explanations for use in notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.vectors import dot
from earshot.model import FactorModel
from earshot.operators.ordering import top_k_per_group
from earshot.operators.skew import join_skewed


def explain_recommendations(
    model: FactorModel, recommendations: DataFrame, play_counts: DataFrame
) -> DataFrame:
    """Add the played artist that contributes most to each recommendation.

    `recommendations` has one (user_key, artist_id) row per user. A played artist's contribution is
    its play count times the dot product of the two artists' factors; ties go to the smaller id. The
    added columns, `played_artist_id` and `play_cnt`, are null if no contribution is positive.
    """
    factors = model.artist_factors
    recommended = join_skewed(
        recommendations, factors.toDF("artist_id", "picked"), "artist_id"
    )
    played = join_skewed(play_counts, factors.toDF("artist_id", "played"), "artist_id")
    played = played.withColumnRenamed("artist_id", "played_artist_id")
    contribution = F.col("play_cnt") * dot("picked", "played", model.rank)
    pairs = recommended.join(played, "user_key", "left").withColumn(
        "pull", contribution
    )
    top_contributors = top_k_per_group(
        pairs, ["user_key"], [F.desc("pull"), "played_artist_id"], 1
    )
    reason_cols = ("played_artist_id", "play_cnt")
    return top_contributors.select(
        *recommendations.columns,
        *(F.when(F.col("pull") > 0, F.col(name)).alias(name) for name in reason_cols)
    )
