"""Clean and sample labelled training data for classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return (doc_id, label) for labels of 0 or 1, dropping documents with conflicting labels."""
    label = F.col(column).try_cast("int")
    typed_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), label.alias("label")
    )
    label_ranges = (
        typed_labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
    )
    return label_ranges.filter(F.col("label") == F.col("highest")).drop("highest")


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by a hash of doc_id."""
    return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
