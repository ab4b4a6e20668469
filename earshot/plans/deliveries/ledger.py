"""Track which delivered files have been loaded into a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.sources.scratch import materialize
from earshot.sources.store import Store, Table

# (file_name, line_cnt, checksum, delivery, is_new): one row per file per delivery.
LOADED_FILES = Table("loaded_files")
_FILE_IDENTITY_COLUMNS = ["file_name", "line_cnt", "checksum"]


def find_unseen_files(store: Store, lines: DataFrame, delivery: str) -> DataFrame:
    """Return the rows to append to `LOADED_FILES` for the given (file_name, line_text) lines.

    `is_new` is false if an earlier delivery had a file with the same name and content. Raises
    ValueError if a file has changed since it was recorded for this delivery, because its previously
    loaded lines would be double-counted.
    """
    incoming_files = lines.groupBy("file_name").agg(
        F.count("*").alias("line_cnt"),
        F.sum(F.xxhash64("line_text").cast("decimal(28, 0)")).alias("checksum"),
        F.lit(delivery).alias("delivery"),
    )
    if LOADED_FILES not in store:
        return materialize(
            incoming_files.withColumn("is_new", F.lit(True)), "new-files"
        )
    loaded_files = store.read(LOADED_FILES)
    known_files = loaded_files.select(
        *_FILE_IDENTITY_COLUMNS, F.lit(False).alias("is_new")
    ).distinct()
    unseen_files = incoming_files.join(
        loaded_files, incoming_files.columns, "left_anti"
    ).join(known_files, _FILE_IDENTITY_COLUMNS, "left")
    unseen_files = materialize(unseen_files.fillna({"is_new": True}), "new-files")
    if changed := unseen_files.join(
        loaded_files, ["file_name", "delivery"], "left_semi"
    ).first():
        raise ValueError(
            f"{changed.file_name} has changed since it was loaded from {delivery}"
        )
    return unseen_files


def get_new_file_names(unseen_files: DataFrame) -> DataFrame:
    """Select file_name for the `find_unseen_files` rows whose lines have not been counted yet."""
    return unseen_files.filter("is_new").select("file_name")
