"""Read and write deliveries, which are incoming batches of raw CSV files.

A delivery is either a directory with files one level down, or a packed table,
``delivery_lines.parquet``, with one (folder, file_name, line_no, line_text) row per line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.concurrency import map_concurrently
from earshot.operators.ordering import add_group_row_number
from earshot.sources import files
from earshot.sources.feeds import FEEDS, Feed, parse_lines
from earshot.sources.scratch import scratch_path

_PACKED_FILE = "delivery_lines.parquet"
# Sidecar file that records the source delivery of the accepted lines.
_ORIGIN_FILE = "_DELIVERY"
_SCHEMA = "folder string, file_name string, line_no bigint, line_text string"


def get_delivery_name(spark: SparkSession, directory: str) -> str:
    """Return a delivery's ledger key: its recorded source if validated, otherwise its own URI."""
    origin_path = files.join_path(directory, _ORIGIN_FILE)
    if files.exists(spark, origin_path):
        return files.read_text(spark, origin_path)
    return files.qualify_path(spark, directory)


def record_origin(spark: SparkSession, directory: str, delivery_dir: str) -> None:
    """Record the source delivery's name in `directory`, for `get_delivery_name` to return."""
    files.create_text(
        spark,
        files.join_path(directory, _ORIGIN_FILE),
        get_delivery_name(spark, delivery_dir),
    )


def read_delivery(spark: SparkSession, directory: str) -> DataFrame:
    """Read all lines in the packed schema, including those in unrecognized subdirectories.

    A file may be read in multiple splits, so line numbers are assigned across tasks.
    """
    if packed := _read_packed(spark, directory):
        return packed
    lines = spark.read.text(files.join_path(directory, "*")).select(
        F.substring_index("_metadata.file_path", "/", -2).alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    # A plus sign is literal in a URI path, so escape it or url_decode turns it into a space.
    path_parts = F.split(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), "/")
    return add_group_row_number(lines, "file", ["split", "place"], "position").select(
        path_parts[0].alias("folder"),
        path_parts[1].alias("file_name"),
        (F.col("position") + 1).alias("line_no"),
        "line_text",
    )


def read_delivered_lines(spark: SparkSession, directory: str, feed: Feed) -> DataFrame:
    """Read (file_name, line_text) for `feed` only; the result is empty if the feed is missing."""
    if packed := _read_packed(spark, directory):
        return packed.filter(F.col("folder") == feed.folder).select(
            "file_name", "line_text"
        )
    path = files.join_path(directory, feed.folder)
    if not files.exists(spark, path):
        return spark.createDataFrame([], "file_name string, line_text string")
    return spark.read.text(path).select(
        "_metadata.file_name", F.col("value").alias("line_text")
    )


def read_delivered_rows(spark: SparkSession, directory: str, feed: Feed) -> DataFrame:
    """Read a delivery's lines for `feed` and parse them into typed rows."""
    return parse_lines(read_delivered_lines(spark, directory, feed), feed)


def write_feed_folders(
    lines: DataFrame, directory: str, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Create an input directory by writing each feed's raw lines to its CSV subdirectory."""

    def write_feed(feed: Feed) -> None:
        feed_lines = lines.filter(F.col("folder") == feed.folder).select("line_text")
        feed_lines.write.text(files.join_path(directory, feed.folder))

    map_concurrently(lines.sparkSession, write_feed, feeds)


def write_packed(lines: DataFrame, directory: str) -> None:
    """Write `lines` as a packed delivery, preserving file names and line numbers."""
    lines.select(*StructType.fromDDL(_SCHEMA).names).write.parquet(
        files.join_path(directory, _PACKED_FILE)
    )


def unpack_delivery(
    spark: SparkSession, directory: str, feeds: Sequence[Feed] = FEEDS
) -> str:
    """Return a directory with the delivery's `feeds` as CSV, unpacking to scratch if needed."""
    if not (packed := _read_packed(spark, directory)):
        return str(directory)
    output_dir = scratch_path(spark, "delivery")
    write_feed_folders(packed, output_dir, feeds)
    return output_dir


def unpack_feed(spark: SparkSession, directory: str, feed: Feed) -> str:
    """Return the CSV directory for one feed of a delivery, unpacking it if needed."""
    return files.join_path(unpack_delivery(spark, directory, [feed]), feed.folder)


def _read_packed(spark: SparkSession, directory: str) -> DataFrame | None:
    path = files.join_path(directory, _PACKED_FILE)
    return (
        spark.read.schema(_SCHEMA).parquet(path) if files.exists(spark, path) else None
    )
