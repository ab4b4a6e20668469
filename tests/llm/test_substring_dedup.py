"""Test BWT merging against a full suffix sort, and substring deduplication against a naive scan."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from earshot.llm import queries, substring_dedup
from earshot.llm.bwt import merge, pack_transform, transform, unpack_transform
from earshot.llm.corpus import store
from earshot.llm.shard_merge import (
    SHARDS_PER_MERGE,
    find_duplicate_windows,
    build_shard_transforms,
)
from earshot.llm.substring_dedup import dedup_substrings
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

SEQUENCES_STRATEGY = st.lists(
    st.lists(st.integers(1, 3), max_size=12), min_size=1, max_size=4
)


def brute_force(texts: dict[int, str | None], length: int) -> list[tuple]:
    """Return the expected (doc_id, n_bytes, n_removed, removed_spans, kept) for each document."""
    seen, results = set(), []
    for doc_id, text in texts.items():
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(data[start : start + length])
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        spans = list(zip(boundaries[::2], boundaries[1::2]))
        results.append(
            (doc_id, len(data), int(removed_mask.sum()), spans, retained_bytes)
        )
    return results


def collect_dedup_results(deduped_df) -> list[tuple]:
    results = rows(
        deduped_df.select("doc_id", "n_bytes", "n_removed", "removed_spans", "kept")
    )
    return sorted(
        (*row[:3], [tuple(span) for span in row[3]], bytes(row[4])) for row in results
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(SEQUENCES_STRATEGY, min_size=1, max_size=4), st.integers(1, 14))
def test_bwt_merge_matches_full_suffix_sort(shards, depth):
    shard_arrays = [
        np.array([s for string in shard for s in (*string, 0)], np.uint16)
        for shard in shards
    ]
    merged = merge([transform(array) for array in shard_arrays], depth)
    symbols = np.concatenate(shard_arrays).tolist()
    # Terminators sort before all bytes, and by position among themselves.
    sort_keys = [
        symbol or position - len(symbols) for position, symbol in enumerate(symbols)
    ]
    expected = sorted(
        sort_keys[start : symbols.index(0, start) + 1][:depth]
        for start in range(len(sort_keys))
    )
    actual = [
        sort_keys[start : symbols.index(0, start) + 1][:depth]
        for start in merged.position
    ]
    assert actual == expected and sorted(merged.position) == list(range(len(symbols)))
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]
    assert merged.common.tolist() == [0, *lcp_lengths]
    assert merged.before.tolist() == [symbols[start - 1] for start in merged.position]


@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 256]), max_size=12), min_size=1, max_size=5
    )
)
def test_pack_unpack_round_trip_restores_suffix_positions(strings):
    original = transform(
        np.array([s for string in strings for s in (*string, 0)], np.uint16)
    )
    restored = unpack_transform(
        *pack_transform(original, 5), np.array([len(string) for string in strings])
    )
    assert restored.before.tolist() == original.before.tolist()
    assert restored.position.tolist() == original.position.tolist()
    assert restored.common.tolist() == np.minimum(original.common, 5).tolist()


def test_merge_groups_are_bounded_and_combine_shards_from_multiple_tasks(spark):
    # Each group of ten consecutive documents shares an anchor and 32 bytes. The final document
    # has a unique anchor.
    bytes_expr = "binary(concat(id % 10, md5(string(id div 10)), id % 10)) AS bytes"
    column_exprs = (
        "id AS doc_id",
        "7 AS start",
        "34 AS size",
        "id div 10 AS anchor",
        "1 AS places",
    )
    fragments_df = store(
        spark.range(2_001).selectExpr(bytes_expr, *column_exprs), "fragments"
    )
    transforms_df = build_shard_transforms(fragments_df, 32, shard_bytes=500)
    transforms_df = store(
        transforms_df.withColumn("task", F.spark_partition_id()), "transforms"
    )
    n_fragments = F.sum(F.size("fragments"))
    n_bytes = F.sum(F.length("before") + F.length("common"))
    _, n_tasks, n_fragments, n_bytes = zip(
        *rows(
            transforms_df.groupBy("lot").agg(
                F.countDistinct("task"), n_fragments, n_bytes
            )
        )
    )
    assert sum(n_fragments) == 2_000 and sum(n_bytes) == 2 * 35 * 2_000
    assert (
        34 * max(n_fragments) <= SHARDS_PER_MERGE * 500 + 340
        and np.median(n_tasks) >= 3
    )
    assert_same_rows(
        find_duplicate_windows(transforms_df, 32),
        [(i, 8, 9) for i in range(2_000) if i % 10],
    )


def test_injected_duplicates_and_edge_case_rows_match_brute_force(spark):
    rng = random.Random(1)
    passage, line = generate_text(rng, 80), "é" * 49
    suffixes = [passage[rng.randrange(200) :] for _ in range(40)]
    texts = [
        f"{generate_text(rng, 30)} {suffix} {generate_text(rng, 9)}"
        for suffix in suffixes
    ]
    texts += [
        f"{generate_text(rng, 20)}{line}{generate_text(rng, 20)}" for _ in range(40)
    ]
    texts += [
        "y" * 99,
        "y" * 99,
        "z" * 100,
        "z" * 100,
        "w" * 101,
        "ab" * 400,
        passage * 3,
    ]
    input_rows, documents = make_edge_case_rows(texts)
    deduped_df = dedup_substrings(make_documents_df(spark, input_rows, clashing=True))
    assert collect_dedup_results(deduped_df) == brute_force(documents, 100)


@pytest.mark.parametrize("length", [1, 9, 20])
def test_skewed_anchors_and_small_shards_match_brute_force(
    spark, large_scale, monkeypatch, length
):
    monkeypatch.setattr(substring_dedup, "_SCAN_WINDOWS", 64)
    rng = random.Random(length)
    texts = dict(
        enumerate("".join(rng.choices("aab", k=rng.randrange(300))) for _ in range(60))
    )
    deduped_df = dedup_substrings(
        make_documents_df(spark, texts.items()), length, shard_bytes=100
    )
    assert collect_dedup_results(deduped_df) == brute_force(texts, length)


def test_splitting_multibyte_character_leaves_valid_utf8_text(spark):
    # The two accented characters differ only in their second UTF-8 byte.
    docs_df = make_documents_df(spark, [(1, "0123456789é"), (2, "0123456789è!")])
    deduped_df = dedup_substrings(docs_df, length=10).select("doc_id", "text", "kept")
    assert_same_rows(
        deduped_df, [(1, "0123456789é", "0123456789é".encode()), (2, "!", b"\xa8!")]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(make_documents_df(spark, [])).collect() == []


def test_deduplicated_substrings_query_on_sample_data(spark, sample, sample_texts):
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in brute_force(sample_texts, 100)
    ]
    assert_same_rows(queries.deduplicated_substrings(spark, sample), expected)
