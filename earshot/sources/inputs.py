"""Batch and streaming readers for a job's input directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from earshot.sources import feeds, files
from earshot.sources.feeds import Feed


@dataclass(frozen=True)
class Inputs:
    """Lazy access to the feeds in an input directory.

    A feed is either a typed table ``<table>.parquet`` or a directory of headerless CSV files;
    having both is an error. Feeds are only read on demand.
    """

    spark: SparkSession
    folder: str
    text_notification_id: bool = False

    @property
    def activity(self) -> DataFrame:
        """The play log."""
        return self.read(feeds.ACTIVITY)

    @property
    def song_artist(self) -> DataFrame:
        """The song-to-artist mapping."""
        return self.read(feeds.SONG_ARTIST)

    @property
    def clicks(self) -> DataFrame:
        """The notification click log."""
        return self.read(feeds.NOTIFICATION_CLICKS)

    @property
    def notification_artist(self) -> DataFrame:
        """The notification-to-artist mapping."""
        return self.read(feeds.NOTIFICATION_ARTIST)

    @property
    def sends(self) -> DataFrame:
        """The notification send log."""
        return self.read(feeds.NOTIFICATION_SENDS)

    def read(self, feed: Feed) -> DataFrame:
        """Read the current contents of `feed` as a batch DataFrame."""
        if self._is_typed(feed):
            return self.spark.read.schema(feed.schema).parquet(self._table(feed))
        path = files.join_path(self.folder, feed.folder)
        return feeds.read_feed(self.spark, path, feed, self.text_notification_id)

    def stream(self, feed: Feed, max_files: int) -> DataFrame:
        """Read `feed` as a file stream, with at most `max_files` files per micro-batch."""
        if self._is_typed(feed):
            # File streams require a directory or a glob; the braces make a single file work too.
            pattern = files.join_path(self.folder, f"{{{feed.table}.parquet}}")
            return (
                _stream_reader(self.spark, max_files)
                .schema(feed.schema)
                .parquet(pattern)
            )
        lines = stream_lines(
            self.spark, files.join_path(self.folder, feed.folder), max_files
        )
        return feeds.parse_lines(lines, feed, self.text_notification_id)

    def _is_typed(self, feed: Feed) -> bool:
        has_parquet = files.exists(self.spark, self._table(feed))
        if has_parquet and files.exists(
            self.spark, files.join_path(self.folder, feed.folder)
        ):
            raise ValueError(
                f"{self.folder} holds both {feed.table}.parquet and {feed.folder}/"
            )
        return has_parquet

    def _table(self, feed: Feed) -> str:
        return files.join_path(self.folder, f"{feed.table}.parquet")


def stream_lines(spark: SparkSession, directory: str, max_files: int) -> DataFrame:
    """Stream (file_name, line_text) rows from text files as they arrive in `directory`."""
    lines = _stream_reader(spark, max_files).text(str(directory))
    return lines.select("_metadata.file_name", F.col("value").alias("line_text"))


def _stream_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    # By default, a file stream ignores files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files)
