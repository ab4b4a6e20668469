"""One query for each intermediate table that the jobs compute but do not persist."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import (
    audiences,
    clicks,
    dictionary,
    plays,
    reports,
    scoring,
    targeting,
    training,
)
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.scratch import materialize


def drop_incomplete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the plays used by the main job: those with all four fields present."""
    return plays.drop_incomplete(Inputs(spark, sf_dir).activity)


def encode_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every play that has a user key, with that user's dense id."""
    activity = Inputs(spark, sf_dir).activity
    return dictionary.encode_users(
        activity, dictionary.build_user_dictionary(plays=activity)
    )


def plays_with_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per complete play and song credit, including the play's times."""
    inputs = Inputs(spark, sf_dir)
    return plays.join_plays_to_artists(
        plays.drop_incomplete(inputs.activity), inputs.song_artist
    )


def constant_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main job's training data: a rating of 1 for each play of an artist."""
    inputs = Inputs(spark, sf_dir)
    _, pairs = training.encode_play_counts(inputs.activity, inputs.song_artist)
    return training.build_constant_ratings(pairs)


def clicks_with_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per click and notification artist, including the click's date."""
    inputs = Inputs(spark, sf_dir)
    return clicks.clicks_with_artists(inputs.clicks, inputs.notification_artist)


def distinct_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated click triples that the main job counts."""
    inputs = Inputs(spark, sf_dir)
    return clicks.distinct_clicks(inputs.clicks, inputs.notification_artist)


def candidate_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user-artist pairs that the staged job scores, with their click counts."""
    inputs = Inputs(spark, sf_dir)
    return clicks.click_counts(inputs.clicks, inputs.notification_artist)


def filter_by_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clicked pairs that the saved model predicts as positive (score above zero)."""
    scored = scoring.score_pairs(
        load_model(spark, sf_dir), candidate_pairs(spark, sf_dir)
    )
    return scoring.filter_by_score(scored).select(
        "artist_id", "user_id", "click_cnt", "score"
    )


def audience_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return clicked and predicted audience sizes per artist, even if the model cannot score it."""
    return reports.compute_audience_sizes_from_triples(
        load_model(spark, sf_dir), distinct_clicks(spark, sf_dir)
    )


def audience_notifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a retargeting list by joining each artist's clickers to all of its notifications."""
    inputs = Inputs(spark, sf_dir)
    clicked = clicks.clicked_pairs(inputs.clicks, inputs.notification_artist)
    return targeting.join_audiences_to_notifications(
        clicked, inputs.notification_artist
    )


def assign_cluster_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cluster assigned to each clicked artist in the staged job's report."""
    return audiences.assign_cluster_ids(
        materialize(candidate_pairs(spark, sf_dir), "click-counts")
    )
