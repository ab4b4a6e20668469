"""Input feed definitions and parsing of headerless CSV lines into typed rows.

Files are read as text and split with a column expression. Spark's CSV parser fails the whole job
on a line with too many commas, and cannot distinguish a missing field from an empty one, which
delivery validation requires.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from earshot.functions.fields import get_field_text, is_blank, parse_id, split_fields


@dataclass(frozen=True)
class Feed:
    """An input feed's table name, CSV directory and columns in file order."""

    table: str
    folder: str
    columns: tuple[str, ...]
    ids: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The feed's schema: `ids` columns are longs; keys, timestamps and dates are strings."""
        return StructType(
            [
                StructField(c, LongType() if c in self.ids else StringType())
                for c in self.columns
            ]
        )


# Directory names and column order are dictated by the upstream systems.
ACTIVITY = Feed(
    "activity", "activity", ("user_key", "played_at", "song_id", "play_date")
)
SONG_ARTIST = Feed(
    "song_artist", "newmetadata", ("song_id", "artist_id"), ids=("artist_id",)
)
NOTIFICATION_CLICKS = Feed(
    "notification_clicks",
    "notification_clicks",
    ("notification_id", "user_key", "click_date"),
    ids=("notification_id",),
    optional=("click_date",),
)
NOTIFICATION_ARTIST = Feed(
    "notification_artist",
    "notification_actor",
    ("notification_id", "artist_id"),
    ids=("notification_id", "artist_id"),
)
NOTIFICATION_SENDS = Feed(
    "notification_sends",
    "notification_sends",
    ("notification_id", "user_key", "sent_at"),
    ids=("notification_id",),
)
# The feeds included in a delivery.
FEEDS = (ACTIVITY, SONG_ARTIST, NOTIFICATION_CLICKS, NOTIFICATION_ARTIST)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a `fields` array column by splitting `line_text`.

    The single-element explode stops Spark from inlining the split into every downstream null check.
    """
    return lines.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("line_text"))))
    )


def project_columns(
    lines: DataFrame, feed: Feed, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Split `line_text` into string columns by position; missing fields are null, extras dropped."""
    columns = (
        get_field_text(F.col("fields"), i).alias(name)
        for i, name in enumerate(feed.columns)
    )
    return with_fields(lines).select(*keep, *columns)


def cast_ids(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast string ID columns to integers; invalid values become null."""
    return df.withColumns({name: parse_id(F.col(name)) for name in columns})


def parse_lines(
    lines: DataFrame,
    feed: Feed,
    text_notification_id: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Parse each non-blank `line_text` into a row of `feed`. Supports batch and streaming input.

    With `text_notification_id`, notification IDs stay strings, so ``007`` and ``7`` are distinct.
    """
    id_columns = [
        c for c in feed.ids if not (text_notification_id and c == "notification_id")
    ]
    non_blank_lines = lines.filter(~is_blank(F.col("line_text")))
    return cast_ids(project_columns(non_blank_lines, feed, keep), id_columns)


def read_feed(
    spark: SparkSession, path: str, feed: Feed, text_notification_id: bool = False
) -> DataFrame:
    """Read `feed` from a headerless CSV file or directory. Malformed lines never fail the read."""
    lines = spark.read.text(str(path)).select(F.col("value").alias("line_text"))
    return parse_lines(lines, feed, text_notification_id)


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read the play log as raw strings: (user_key, played_at, song_id, play_date)."""
    return read_feed(spark, path, ACTIVITY)


def read_song_artist(spark: SparkSession, path: str) -> DataFrame:
    """Read the song-to-artist mapping, with one row per (song_id, artist_id)."""
    return read_feed(spark, path, SONG_ARTIST)


def read_notification_clicks(
    spark: SparkSession, path: str, text_notification_id: bool = False
) -> DataFrame:
    """Read the click log: (notification_id, user_key, click_date)."""
    return read_feed(spark, path, NOTIFICATION_CLICKS, text_notification_id)


def read_notification_artist(
    spark: SparkSession, path: str, text_notification_id: bool = False
) -> DataFrame:
    """Read the notification-to-artist mapping, with one row per (notification_id, artist_id)."""
    return read_feed(spark, path, NOTIFICATION_ARTIST, text_notification_id)
