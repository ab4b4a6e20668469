"""Recommendations from the saved model."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import top_k
from earshot.operators.clicks import notified_artists
from earshot.operators.explanations import explain_recommendations
from earshot.operators.plays import (
    filter_credits_by_artists,
    get_distinct_listeners,
    play_counts,
)
from earshot.plans.recommendations import jobs
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.scratch import materialize


def top_users_for_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five highest-scoring users for every artist that has a notification."""
    artists = notified_artists(Inputs(spark, sf_dir).notification_artist)
    return jobs.top_users_for_artists(spark, sf_dir, artists)


def top_artists_for_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five highest-scoring artists for every user."""
    return jobs.top_artists_for_users(spark, sf_dir)


def approx_top_artists_for_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five artists per user using an index that prunes those unable to rank in the top k."""
    model = load_model(spark, sf_dir)
    return top_k.approx_top_artists(model.user_factors, model.artist_factors)


def unheard_artist_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five highest-scoring artists that each user has not played yet."""
    model = load_model(spark, sf_dir)
    inputs = Inputs(spark, sf_dir)
    played = get_distinct_listeners(
        inputs.activity,
        filter_credits_by_artists(inputs.song_artist, model.artist_factors),
    )
    recs = top_k.top_artists(model.known_users, model.artist_factors, exclude=played)
    return recs.drop("user_id")


def explained_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top unplayed artist and the played artist that best explains it."""
    model = load_model(spark, sf_dir)
    inputs = Inputs(spark, sf_dir)
    played = play_counts(
        inputs.activity,
        filter_credits_by_artists(inputs.song_artist, model.artist_factors),
    )
    played = materialize(played, "play-counts")
    recs = top_k.top_artists(
        model.known_users, model.artist_factors, 1, played.drop("play_cnt")
    )
    recs = materialize(recs.select("user_key", "artist_id", "score"), "picks")
    return explain_recommendations(model, recs, played)


def recommendations_with_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five artists per user from the model, falling back to the most popular artists."""
    return jobs.recommend_with_fallback(
        load_model(spark, sf_dir), Inputs(spark, sf_dir)
    )


def similar_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each artist's five nearest neighbours, for expanding a notification's audience."""
    return top_k.similar_artists(load_model(spark, sf_dir).artist_factors)
