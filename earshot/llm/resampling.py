"""Select documents that resemble a target corpus using importance resampling (DSIR).

See Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling"
(2023). Both corpora are reduced to hashed n-gram counts. Their log ratios form a fixed-size lookup
array that each task uses to weight its documents. Adding Gumbel noise and taking the top k scores
samples without replacement in proportion to the importance weights.

Logarithms are stored as fixed-point integers (thousandths), so sums are order-independent.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import lengths_to_offsets, slice_batches
from earshot.llm.bracketing import is_in_top_k
from earshot.llm.corpus import deduplicate_by_key, store, select_texts
from earshot.llm.hashed_ngrams import HashedNGrams
from earshot.operators.ordering import numbered

_UNITS_PER_NAT = 1000


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: float = 5,
    min_words: int = 20,
    seed: int = 42,
    features: HashedNGrams = HashedNGrams(),
) -> DataFrame:
    """Return (doc_id, n_words, n_features, weight, score, rank) for every document.

    `weight` is the log-likelihood ratio of a document's features under the `text` column of
    `target` versus all of `docs`. `score` adds Gumbel noise determined only by `seed` and doc_id.
    Among documents with at least `min_words` words, the top `percent` by score (rounded down) are
    sampled and ranked from 1, with ties broken by the smaller doc_id. All others have a null rank.

    Null and empty texts have no features and a weight of 0. Long texts are processed in full by a
    single task. Rows with a null doc_id are dropped, duplicate doc_ids keep the smallest text, and
    other columns are ignored. `target` is not deduplicated, and an empty `target` is treated as the
    uniform distribution. An empty `docs` produces no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    texts = select_texts(deduplicate_by_key(docs))
    log_ratios = bucket_log_ratios(
        count_bucket_features(target, features), count_bucket_features(texts, features)
    )
    schema = "doc_id long, n_words long, n_features long, weight long"
    weighted = texts.mapInArrow(
        partial(_compute_importance_weights, features, log_ratios), schema
    )
    scored = store(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed)), "scores"
    )

    is_eligible = F.col("n_words") >= min_words
    n_eligible = scored.filter(is_eligible).count()
    sample_size = math.floor(n_eligible * Fraction(str(percent)) / 100)
    is_sampled = is_eligible & is_in_top_k(
        scored.filter(is_eligible), sample_size, n_eligible
    )
    sampled = numbered(scored.filter(is_sampled), [F.desc("score"), "doc_id"], "rank")
    sampled = sampled.withColumn("rank", F.col("rank") + 1)
    return sampled.unionByName(scored.filter(~is_sampled), allowMissingColumns=True)


def count_bucket_features(texts: DataFrame, features: HashedNGrams) -> np.ndarray:
    """Count the `text` column's features per hash bucket, pre-aggregating within each task."""
    non_null_texts = texts.select(F.col("text").cast("string").alias("text")).dropna()
    partial_counts = non_null_texts.mapInArrow(
        partial(_count_buckets, features), "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def bucket_log_ratios(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return each bucket's log probability ratio with add-one smoothing, in floored thousandths."""
    target_total, source_total = (
        float(counts.sum() + len(counts)) for counts in (target, source)
    )
    ratios = (target + 1.0) * source_total / ((source + 1.0) * target_total)
    return np.floor(_UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-_UNITS_PER_NAT * F.log(-F.log(uniform)))


def _count_buckets(
    features: HashedNGrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(features.n_buckets, np.int64)
    for batch in slice_batches(batches):
        for _, buckets in features.buckets(batch["text"]):
            counts += np.bincount(buckets, minlength=len(counts))
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "count": counts[nonzero_buckets]})


def _compute_importance_weights(
    features: HashedNGrams, gains: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        ngram_counts, weights = [], 0
        for rows, buckets in features.buckets(batch["text"]):
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            ngram_counts.append(np.diff(offsets))
            weights = weights + np.diff(lengths_to_offsets(gains[buckets])[offsets])
        columns = [batch["doc_id"], ngram_counts[0], sum(ngram_counts), weights]
        yield pa.record_batch(
            columns, names=["doc_id", "n_words", "n_features", "weight"]
        )
