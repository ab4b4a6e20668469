"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. `run` checkpoints every stage's result to
Parquet, so losing an executor recomputes at most part of one stage. Rows with a null doc_id are
dropped, duplicate doc_ids resolve to the row with the smallest text, and empty input is supported
by all stages. Long texts are never truncated. The first four stages preserve their input columns,
regardless of column names.

All stages share the same executors, whose heaps have reached their maximum size by the later
stages. Python steps therefore use small Arrow batches to limit off-heap memory usage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.corpus import (
    drop_documents,
    deduplicate_by_key,
    read_table,
    small_arrow_batches,
    store,
    materialize_with_cleanup,
)
from earshot.llm.decontamination import find_contamination
from earshot.llm.jaccard_join import jaccard_join
from earshot.llm.line_dedup import drop_duplicate_lines
from earshot.llm.queries import classify_quality_by_source, pack_documents


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null, empty and blank texts.

    The `source` and `lang` columns identify a document's site. Without them, only the text is used.
    """
    docs = deduplicate_by_key(docs)
    with small_arrow_batches(spark):
        classified = classify_quality_by_source(
            docs, read_table(spark, sf_dir, "labels")
        )
        return drop_documents(docs, classified.filter(~F.col("keep")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated runs of lines, dropping documents that become empty.

    Null and empty texts are left unchanged. An integer `n_chars` column is updated if present.
    """
    return drop_duplicate_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each cluster of exact and near duplicates.

    Null, empty and blank texts count as duplicates of each other, so one of them is kept.
    """
    docs = deduplicate_by_key(docs)
    with small_arrow_batches(spark):
        return drop_documents(
            docs, jaccard_join(docs).filter(F.col("doc_id") != F.col("class_id"))
        )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    docs = deduplicate_by_key(docs)
    with small_arrow_batches(spark):
        contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
        return drop_documents(docs, contamination.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence.

    A null or empty text yields only the end token. A long text is split into several pieces.
    """
    # Materialize inside the block, because the Arrow batch size is only read when the job runs.
    with small_arrow_batches(spark):
        return store(pack_documents(docs), "pieces")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs
