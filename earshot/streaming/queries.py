"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.plans.deliveries import tables
from earshot.sources.delivery import unpack_feed
from earshot.sources.feeds import ACTIVITY
from earshot.sources.scratch import scratch_path
from earshot.sources.store import Store
from earshot.streaming import clicks, conversions, plays, sends
from earshot.streaming.sinks import await_all


def stream_ingest_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the delivered play logs into a table partitioned by day, excluding incomplete lines."""
    folder = scratch_path(spark, "ingested")
    await_all(
        plays.ingest_activity(spark, unpack_feed(spark, sf_dir, ACTIVITY), folder)
    )
    return plays.read_ingested(spark, folder)


def stream_play_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the play counts per user and artist used for training."""
    folder = scratch_path(spark, "play-counts")
    await_all(plays.count_plays(spark, sf_dir, folder))
    return Store(spark, folder).read(tables.PLAY_COUNTS)


def stream_hourly_artist_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each artist's hourly play counts by event time."""
    folder = scratch_path(spark, "hourly-plays")
    await_all(plays.count_hourly_plays(spark, sf_dir, folder))
    return Store(spark, folder).read(plays.HOURLY_PLAYS)


def stream_user_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved user dictionary extended with new users from the play log."""
    folder = scratch_path(spark, "dictionary")
    await_all(plays.assign_user_ids(spark, sf_dir, sf_dir, folder))
    is_new = (F.col("source") != tables.SAVED_SOURCE).alias("is_new")
    return Store(spark, folder).read(tables.USERS).select("user_key", "user_id", is_new)


def stream_user_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every listener's taste vector against the saved artist vectors."""
    folder = scratch_path(spark, "user-vectors")
    await_all(plays.update_user_vectors(spark, sf_dir, sf_dir, folder))
    return Store(spark, folder).read(plays.USER_VECTORS).drop("terms")


def stream_distinct_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the evaluation table, deduplicated by notification, user and artist."""
    folder = scratch_path(spark, "distinct-clicks")
    await_all(clicks.pass_distinct_clicks(spark, sf_dir, folder))
    schema = "notification_id bigint, user_key string, artist_id bigint"
    return spark.read.schema(schema).parquet(folder)


def stream_notification_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest published notification report, computed with the saved model."""
    folder = scratch_path(spark, "report")
    await_all(clicks.publish_report(spark, sf_dir, sf_dir, folder))
    return Store(spark, folder).read(tables.REPORT)


def stream_score_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each click with its score from the saved model, or the reason it was not scored."""
    folder = scratch_path(spark, "scored-clicks")
    await_all(clicks.score_clicks(spark, sf_dir, sf_dir, folder))
    return Store(spark, folder).read(clicks.SCORED_CLICKS)


def stream_clicks_followed_by_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clicks whose user played the notification's artist on the same or next day."""
    folder = scratch_path(spark, "conversions")
    await_all(conversions.match_clicks_to_plays(spark, sf_dir, folder))
    return Store(spark, folder).read(conversions.MATCHES)


def stream_pushed_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest observed CTR per notification, from the send and click streams."""
    folder = scratch_path(spark, "pushed")
    await_all(sends.publish_pushed_ctr(spark, sf_dir, folder))
    return Store(spark, folder).read(sends.PUSHED_CTR)
