"""Tests for importance resampling against a pure-Python reference that uses a full sort."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import bracketing, queries
from earshot.llm.bracketing import is_in_top_k, find_narrowest_bracket
from earshot.llm.hashed_ngrams import HashedNGrams
from earshot.llm.resampling import importance_resample
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def buckets(text: str | None, ngram_sizes=(1, 2, 3)) -> list[int]:
    words = split(text)
    ngrams = (words[i : i + n] for n in ngram_sizes for i in range(len(words) - n + 1))
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def brute_force(texts: dict, target_texts: list, percent: int = 5) -> list[tuple]:
    features = {doc_id: buckets(text) for doc_id, text in texts.items()}
    source_counts = Counter(
        bucket for doc_buckets in features.values() for bucket in doc_buckets
    )
    target_counts = Counter(bucket for text in target_texts for bucket in buckets(text))
    totals = (source_counts.total() + 10_000, target_counts.total() + 10_000)
    scored_rows = []
    ratios = (
        (target_counts[b] + 1) * totals[0] / ((source_counts[b] + 1) * totals[1])
        for b in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    for doc_id, doc_buckets in features.items():
        id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        log_weight = sum(log_ratios[bucket] for bucket in doc_buckets)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored_rows.append(
            (doc_id, len(doc_buckets), log_weight, log_weight + gumbel_noise)
        )
    ranking = sorted(
        (-row[3], row[0]) for row in scored_rows if len(split(texts[row[0]])) >= 20
    )
    ranks = {
        i: rank + 1
        for rank, (_, i) in enumerate(ranking[: len(ranking) * percent // 100])
    }
    return [(*row, ranks.get(row[0])) for row in scored_rows]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("aB3 ,\n\x00\x7fÉé\xa0語😀", max_size=30), min_size=1, max_size=5)
)
def test_combined_checksums_match_crc32_of_joined_ngrams(texts):
    for n, actual in enumerate(HashedNGrams(longest=4).buckets(pa.array(texts)), 1):
        expected = [
            (row, b) for row, text in enumerate(texts) for b in buckets(text, [n])
        ]
        assert list(zip(*actual)) == expected


def test_matches_brute_force_on_edge_case_rows(spark, large_scale):
    rng = random.Random(0)
    input_rows, texts = make_edge_case_rows(
        [generate_text(rng, n) for n in range(15, 75)] + [generate_text(rng, 30)] * 30
    )
    target_texts = [generate_text(rng, 50), texts[20], texts[20], None, ""]
    target_df = make_documents_df(
        spark, [(None, text) for text in target_texts], clashing=True
    )
    result_df = importance_resample(
        make_documents_df(spark, input_rows, clashing=True), target_df, percent=40
    )
    assert_same_rows(result_df.drop("n_words"), brute_force(texts, target_texts, 40))


@pytest.mark.parametrize("percent", [0, 100])
def test_samples_none_or_all_with_empty_target(spark, percent):
    texts = {i: generate_text(random.Random(i), 18 + i) for i in range(5)}
    result_df = importance_resample(
        make_documents_df(spark, texts.items()), make_documents_df(spark, []), percent
    )
    assert_same_rows(result_df.drop("n_words"), brute_force(texts, [], percent))


def test_handles_empty_corpus(spark):
    assert (
        importance_resample(
            make_documents_df(spark, []), make_documents_df(spark, [(1, "a b")])
        ).collect()
        == []
    )


@pytest.mark.parametrize("k, accuracy", [(1, 10_000), (450, 2), (899, 20)])
def test_top_k_is_exact_with_ties_and_low_sketch_accuracy(spark, k, accuracy):
    scores_df = spark.range(900).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 50, id * 7 % 101) score"
    )
    top_k_df = scores_df.filter(is_in_top_k(scores_df, k, 900, accuracy))
    assert_same_rows(
        top_k_df,
        sorted(scores_df.collect(), key=lambda row: (-row.score, row.doc_id))[:k],
    )


def test_exact_counts_widen_bracket_that_misses_the_cutoff(spark):
    scores_df = spark.range(100).selectExpr("id AS doc_id", "id AS score")
    assert find_narrowest_bracket(scores_df, 10, [70, 88, 93, 97]) == (88, 93, 6)
    assert find_narrowest_bracket(scores_df, 10, [20, 30]) == (30, 2**63 - 1, 0)
    assert find_narrowest_bracket(scores_df, 10, [95, 97]) == (-(2**63), 95, 4)


def test_top_k_sorts_only_rows_in_narrow_bracket(spark, monkeypatch):
    sorted_row_counts = []
    original_numbered = bracketing.numbered

    def numbered_spy(df, *args):
        sorted_row_counts.append(df.count())
        return original_numbered(df, *args)

    monkeypatch.setattr(bracketing, "numbered", numbered_spy)
    scores_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "bigint(hash(id)) AS score"
    )
    assert scores_df.filter(is_in_top_k(scores_df, 10_000, 200_000)).count() == 10_000
    assert sum(sorted_row_counts) < 200


def test_query_matches_brute_force_on_sample(spark, sample, database, sample_texts):
    target_texts = [
        text for (text,) in database.sql("SELECT text FROM benchmark").fetchall()
    ]
    result_df = queries.resampled_documents(spark, sample)
    assert result_df.dtypes == [
        (c, "bigint") for c in "doc_id n_features weight score rank".split()
    ]
    assert_same_rows(result_df, brute_force(sample_texts, target_texts))
