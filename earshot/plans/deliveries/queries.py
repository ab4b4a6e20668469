"""Queries on a delivery's contents and on the stored tables after it is merged."""

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.deliveries import jobs, nightly, retention
from earshot.sources import feeds
from earshot.sources.delivery import unpack_feed
from earshot.sources.scratch import scratch_path


def read_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the delivered play log files as four string columns."""
    folder = unpack_feed(spark, sf_dir, feeds.ACTIVITY)
    return feeds.read_activity(spark, folder)


def read_song_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the delivered song credit files, parsing invalid artist ids as null."""
    folder = unpack_feed(spark, sf_dir, feeds.SONG_ARTIST)
    return feeds.read_song_artist(spark, folder)


def read_notification_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the delivered click log files, parsing invalid notification ids as null."""
    folder = unpack_feed(spark, sf_dir, feeds.NOTIFICATION_CLICKS)
    return feeds.read_notification_clicks(spark, folder)


def read_notification_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the delivered notification-artist mapping files, parsing invalid ids as null."""
    folder = unpack_feed(spark, sf_dir, feeds.NOTIFICATION_ARTIST)
    return feeds.read_notification_artist(spark, folder)


def quarantine_bad_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each invalid line of the delivery with its location and quarantine reason."""
    return jobs.validate_delivery(spark, sf_dir, scratch_path(spark, "validated"))


def extend_user_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved model's user dictionary extended with all new users."""
    return jobs.extend_dictionary(
        spark, sf_dir, sf_dir, scratch_path(spark, "dictionary")
    )


def merge_song_credits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the delivered song credits, replacing the existing artists of each delivered song."""
    return jobs.merge_song_credits(
        spark, sf_dir, sf_dir, scratch_path(spark, "credits")
    )


def merge_play_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user-artist play counts after merging the delivered plays."""
    return jobs.merge_play_counts(
        spark, sf_dir, sf_dir, scratch_path(spark, "play-counts")
    )


def refresh_notification_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the notification report after merging the delivered clicks and notifications."""
    return jobs.refresh_report(
        spark, sf_dir, sf_dir, sf_dir, scratch_path(spark, "report")
    )


def preview_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the historical plays each artist would gain or lose from the corrected credits."""
    return nightly.preview_corrections(
        spark, sf_dir, sf_dir, scratch_path(spark, "nightly")
    )


def apply_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-artist totals after the nightly job merges the delivery and retrains."""
    return nightly.apply_delivery(spark, sf_dir, sf_dir, scratch_path(spark, "nightly"))


def retire_old_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user-artist play counts remaining on 2024-03-29 with 21-day retention."""
    return retention.retire_old_plays(
        spark, sf_dir, scratch_path(spark, "nightly"), "2024-03-29"
    )
