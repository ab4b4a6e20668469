"""Reports computed directly from the logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import listening
from earshot.operators.plays import play_counts
from earshot.sources.inputs import Inputs

# Start of the final week of the four-week log.
LAPSED_SINCE = date(2024, 3, 22)


def favourite_artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's five most played artists, as candidates for their notifications."""
    inputs = Inputs(spark, sf_dir)
    return listening.favourite_artists(play_counts(inputs.activity, inputs.song_artist))


def unmapped_songs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return played songs that training drops for having no artist, and the volume dropped."""
    inputs = Inputs(spark, sf_dir)
    return listening.unmapped_songs(inputs.activity, inputs.song_artist)


def approx_artist_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist, to size audiences before a campaign."""
    inputs = Inputs(spark, sf_dir)
    return listening.estimate_artist_reach(inputs.activity, inputs.song_artist)


def daily_artist_listening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count plays, listeners and first-time listeners per artist and day."""
    inputs = Inputs(spark, sf_dir)
    return listening.daily_artist_listening(inputs.activity, inputs.song_artist)


def daily_notification_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count clicks, users, first-time users and cumulative users per notification and day."""
    return listening.aggregate_daily_notification_clicks(Inputs(spark, sf_dir).clicks)


def plays_around_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count clickers' plays of the artist in the three days before and after their first click."""
    inputs = Inputs(spark, sf_dir)
    return listening.plays_around_clicks(
        inputs.activity, inputs.song_artist, inputs.clicks, inputs.notification_artist
    )


def lapsed_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find users with at least five plays of a notified artist but none since `LAPSED_SINCE`."""
    inputs = Inputs(spark, sf_dir)
    return listening.find_lapsed_listeners(
        inputs.activity, inputs.song_artist, inputs.notification_artist, LAPSED_SINCE
    )


def listening_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each user's plays at gaps of over 30 minutes, with each session's artists."""
    inputs = Inputs(spark, sf_dir)
    return listening.listening_sessions(inputs.activity, inputs.song_artist)
