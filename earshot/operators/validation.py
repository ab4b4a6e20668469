"""Validate the raw lines of a delivery."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.fields import get_field_text, is_blank, parse_id
from earshot.sources.feeds import FEEDS, Feed, with_fields


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add `reason` to (folder, line_text, ...) rows: the first failed check, or null if valid.

    Checks run in this order: unknown_folder, blank, field_count, missing_value, bad_id. The format
    of times, dates and keys is not validated.
    """
    reason = F.when(
        ~F.col("folder").isin([feed.folder for feed in FEEDS]), "unknown_folder"
    )
    reason = reason.when(is_blank(F.col("line_text")), "blank")
    for feed in FEEDS:
        reason = reason.when(F.col("folder") == feed.folder, _rejection_reason(feed))
    return with_fields(lines).select(*lines.columns, reason.alias("reason"))


def count_lines_by_file(classified_lines: DataFrame) -> DataFrame:
    """Aggregate `classify_lines` output to (folder, file_name, line_cnt, accepted_cnt, faulty_cnt)."""
    return classified_lines.groupBy("folder", "file_name").agg(
        F.count("*").alias("line_cnt"),
        F.count_if(F.isnull("reason")).alias("accepted_cnt"),
        F.count("reason").alias("faulty_cnt"),
    )


def _rejection_reason(feed: Feed) -> Column:
    raw_fields = {
        name: get_field_text(F.col("fields"), i) for i, name in enumerate(feed.columns)
    }
    missing_checks = (
        raw_fields[name].isNull() for name in feed.columns if name not in feed.optional
    )
    bad_id_checks = (parse_id(raw_fields[name]).isNull() for name in feed.ids)
    return (
        F.when(F.size("fields") != len(feed.columns), "field_count")
        .when(reduce(or_, missing_checks), "missing_value")
        .when(reduce(or_, bad_id_checks, F.lit(False)), "bad_id")
    )
