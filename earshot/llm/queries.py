"""Queries that run each operator on the full tables of a data directory with production settings."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.corpus import read_table
from earshot.llm.decontamination import find_contamination
from earshot.llm.jaccard_join import jaccard_join
from earshot.llm.line_dedup import dedup_lines
from earshot.llm.packing import pack_sequences, explode_pieces
from earshot.llm.quality import classify_quality
from earshot.llm.resampling import importance_resample
from earshot.llm.sharding import assign_shards
from earshot.llm.substring_dedup import dedup_substrings
from earshot.llm.token_files import read_tokens, write_tokens
from earshot.llm.tokens import load_vocabulary, vocabulary_path
from earshot.llm.top_k_search import quantize, top_k_search
from earshot.llm.toxicity import score_toxicity, train_toxicity
from earshot.sources.scratch import scratch_path

END_ID = 1
PACKING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_FILE_VOCABULARY = "word_bpe_49k.json"
SHARDS = 24
TOXICITY_THRESHOLD = 0.3


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove spans of three lines or 50 words that duplicate an earlier occurrence."""
    deduplicated = dedup_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines_removed")


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return removal counts and a hash of each remaining text."""
    return dedup_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product.

    Vectors are quantized to units of 1/256, and self-matches are excluded.
    """
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count.

    Documents are linked at a Jaccard similarity of at least 0.8 over five-word shingles.
    """
    return jaccard_join(read_table(spark, sf_dir, "documents"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different slot values."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the 2,048-token sequences."""
    return pack_documents(read_table(spark, sf_dir, "documents")).drop("token_ids")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, sf_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the ids from training."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return their offsets and checksums."""
    path = scratch_path(spark, "tokens")
    vocabulary = load_vocabulary(spark, vocabulary_path(TOKEN_FILE_VOCABULARY), END_ID)
    write_tokens(read_table(spark, sf_dir, "documents"), vocabulary, path)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_tokens(spark, path).mapInArrow(_add_token_checksums, schema)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality from its text, source and language."""
    return classify_quality_by_source(
        *(read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's importance weight against the benchmark and rank the 5% sampled."""
    docs, target = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return importance_resample(docs, target).drop("n_words")


def classify_quality_by_source(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run `classify_quality` on documents without URLs, using `source` as host and `lang` as path.

    If either column is missing, it is treated as all null.
    """
    null_col = F.lit(None).cast("string")
    site_cols = (
        name if name in docs.columns else null_col for name in ("source", "lang")
    )
    return classify_quality(docs, labels, *site_cols)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 2,048-token sequences and return each piece with its token ids and CRC32."""
    vocabulary = load_vocabulary(
        docs.sparkSession, vocabulary_path(PACKING_VOCABULARY), END_ID
    )
    return explode_pieces(pack_sequences(docs, vocabulary)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _add_token_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_lists = batch["token_ids"]
        ids, offsets = (
            token_lists.values.to_numpy().astype("<i4", copy=False),
            token_lists.offsets.to_numpy(),
        )
        crc_values = [
            zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
        ]
        checksums = pa.array(np.array(crc_values, np.int64))
        yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)
