"""Store tokenized documents as Parquet, with support for point lookups and column pruning.

A token directory contains two tables. `tokens` has one row per document, sorted by doc_id within
and across files, with the token ids in a list column. `parts` has one row per file, with the total
token count of all preceding files, which allows the token files to be written in parallel.

Row groups and pages are small, and Parquet's column and offset indexes record the doc_id range of
each page. Queries that filter on doc_id decode only the matching pages, and queries that select
only counts or offsets never read the token ids.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.llm.corpus import deduplicate_by_key, select_texts
from earshot.llm.tokens import Vocabulary, encode_batches
from earshot.operators.sizing import parallelism
from earshot.sources import files

_TOKENS_SCHEMA = (
    "doc_id long, n_tokens long, part int, part_start long, token_ids array<int>"
)
_PARTS_SCHEMA = "part int, first_doc_id long, last_doc_id long, n_documents long, tokens_before long"


@dataclass(frozen=True)
class Layout:
    """Parquet layout: token id encoding (`dictionary` or `delta`), row group and page sizes.

    Each file holds the token ids for at most about `file_text_bytes` of source text.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256
    file_text_bytes: int = 512 << 20

    def options(self) -> dict[str, str]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("the encoding must be dictionary or delta")
        use_dictionary = str(self.encoding == "dictionary").lower()
        return {
            "compression": "zstd",
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": use_dictionary,
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "64",
        }


def write_tokens(
    docs: DataFrame, vocabulary: Vocabulary, path: str, layout: Layout = Layout()
) -> None:
    """Tokenize each text in full, append the EOS token, and write a new token directory at `path`.

    A null or empty text produces only the EOS token. Rows with a null doc_id are dropped, duplicate
    doc_ids keep the smallest text, and other columns are ignored. Empty input produces a directory
    with no documents. The write fails if the directory already exists. `parts` is written last, so
    the output of a failed job cannot be read. Very long texts are not split across rows.
    """
    texts_df = select_texts(deduplicate_by_key(docs))
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    min_files = math.ceil(total_bytes / layout.file_text_bytes)
    partition_args = [min_files] if min_files > parallelism(docs.sparkSession) else []
    sorted_df = texts_df.repartitionByRange(
        *partition_args, "doc_id"
    ).sortWithinPartitions("doc_id")
    sorted_df = sorted_df.withColumn("part", F.spark_partition_id())
    encoded_df = sorted_df.mapInArrow(partial(_encode_part, vocabulary), _TOKENS_SCHEMA)
    encoded_df.write.options(**layout.options()).parquet(
        files.join_path(path, "tokens")
    )
    part_stats_df = (
        _table(docs.sparkSession, path, "tokens", _TOKENS_SCHEMA)
        .groupBy("part")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per file.
    tokens_before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts_df = part_stats_df.withColumn("tokens_before", tokens_before).drop("n_tokens")
    parts_df.write.parquet(files.join_path(path, "parts"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, token_ids), where `start` is the global token offset.

    Filters on doc_id and column selections are pushed down to the Parquet scan.
    """
    part_offsets_df = _table(spark, path, "parts", _PARTS_SCHEMA).select(
        "part", "tokens_before"
    )
    tokens_df = _table(spark, path, "tokens", _TOKENS_SCHEMA).join(
        part_offsets_df, "part"
    )
    start = F.col("tokens_before") + F.col("part_start")
    return tokens_df.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def _table(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(files.join_path(path, name))


def _encode_part(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch, token_ids, offsets in encode_batches(vocabulary, batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "part": batch["part"],
                "part_start": tokens_written + offsets[:-1],
                "token_ids": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), token_ids
                ),
            }
        )
        tokens_written += len(token_ids)
