"""Test that token files round-trip the tokenizer output exactly and support partial reads."""

import json
import random
import tracemalloc
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from earshot.llm import queries, tokens
from earshot.llm.token_files import Layout, read_tokens, write_tokens
from earshot.llm.tokens import encode_batches, load_vocabulary, vocabulary_path
from earshot.llm.word_memory import WordCache
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    checksum,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    token_ids,
)

VOCABULARY_NAMES = queries.PACKING_VOCABULARY, queries.TOKEN_FILE_VOCABULARY
EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t  \x85\x1c'sdaAΣé́İ1.,<|>語😀", max_size=30)


@pytest.fixture(scope="module")
def vocabularies(spark):
    return {
        name: load_vocabulary(spark, vocabulary_path(name), queries.END_ID)
        for name in VOCABULARY_NAMES
    }


def encode_to_token_ids(vocabulary, *batches: list[str]) -> list[list[int]]:
    record_batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    )
    return [
        ids[start:stop].tolist()
        for _, ids, offsets in encode_batches(vocabulary, record_batches)
        for start, stop in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("name", VOCABULARY_NAMES)
@settings(max_examples=8, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=100, max_size=200))
def test_per_word_encoding_matches_full_text_encoding(vocabularies, name, texts):
    assert vocabularies[name].encoder().by_word
    expected = list(token_ids(name, dict(enumerate(texts))).values())
    assert encode_to_token_ids(vocabularies[name], texts[:50], texts[50:]) == expected


def test_cache_eviction_does_not_change_token_ids(vocabularies, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 5)
    texts = [generate_text(random.Random(i), 20) for i in range(6)]
    expected = list(token_ids(VOCABULARY_NAMES[0], dict(enumerate(texts))).values())
    assert (
        encode_to_token_ids(vocabularies[VOCABULARY_NAMES[0]], texts[:3], texts[3:])
        == expected
    )


def measure_encoding_memory(
    encoder: tokens.CachingEncoder, *batches: list[str]
) -> tuple[int, int]:
    """Return the bytes still allocated after encoding and the peak traced (Python and NumPy) bytes."""
    arrays = [pa.array(texts) for texts in batches]
    arrow_bytes_before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for texts in arrays:
            encoder.encode(texts)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return retained_bytes + pa.total_allocated_bytes() - arrow_bytes_before, peak_bytes


def test_short_text_has_low_peak_memory_with_large_cache():
    encoder = tokens.CachingEncoder(
        Path(vocabulary_path(VOCABULARY_NAMES[0])).read_text(encoding="utf-8")
    )
    encoder.encode(pa.array([" ".join(f"w{i}" for i in range(50_000))]))
    assert (
        measure_encoding_memory(encoder, ["A short text with w17 in it."])[1] < 100_000
    )


def test_texts_without_spaces_do_not_accumulate_in_memory():
    encoder = tokens.CachingEncoder(
        Path(vocabulary_path(VOCABULARY_NAMES[0])).read_text(encoding="utf-8")
    )
    # Random Chinese characters with no spaces, so each text is treated as a single word.
    rng = random.Random(0)
    cjk_chars = [chr(code) for code in range(0x4E00, 0x5000)]
    batches = [
        ["".join(rng.choices(cjk_chars, k=200)) for _ in range(50)] for _ in range(10)
    ]
    assert measure_encoding_memory(encoder, *batches)[0] < 100_000


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.text("ab語", min_size=1, max_size=30), max_size=12), max_size=12
    )
)
def test_word_cache_returns_correct_ids_at_capacity(batches):
    def fake_encode(words: pa.Array) -> tuple[list[int], list[int]]:
        texts = words.to_pylist()
        return [ord(char) for text in texts for char in text], [
            len(text) for text in texts
        ]

    cache = WordCache(8)
    for batch in batches * 2:
        words = pa.array(sorted(batch), pa.string())
        hit_mask, ids, lengths = cache.recall(words)
        assert (ids.tolist(), lengths.tolist()) == fake_encode(words.filter(hit_mask))
        new_words = words.filter(~hit_mask)
        cache.remember(
            new_words, *(np.array(values, int) for values in fake_encode(new_words))
        )
        assert len(cache) <= 8


def test_word_cache_eviction_keeps_oldest_entries():
    cache = WordCache(1000)
    words = pa.array(["the", " of", " rare", " rarer"])
    cache.remember(words, np.arange(6), np.array([1, 1, 2, 2]))
    assert cache.recall(words)[0].all()
    cache.forget_half()
    assert cache.recall(words)[0].tolist() == [True, True, False, False]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(vocabulary_path(VOCABULARY_NAMES[0])).read_text(encoding="utf-8")
    )
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "#"}
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    vocabulary = load_vocabulary(spark, str(tmp_path / "prefixed.json"), 1)
    assert not vocabulary.encoder().by_word
    assert encode_to_token_ids(vocabulary, ["a b c"]) == [
        token_ids(VOCABULARY_NAMES[0], {0: "#a b c"})[0]
    ]


@pytest.mark.parametrize(
    ("encoding", "expected_encoding"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip_with_edge_case_rows(
    spark, vocabularies, tmp_path, encoding, expected_encoding
):
    rng = random.Random(0)
    input_rows, texts = make_edge_case_rows(
        [generate_text(rng, rng.randrange(300)) for _ in range(600)]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    layout = Layout(
        encoding, row_group_bytes=16_000, page_bytes=8_000, page_documents=8
    )
    write_tokens(
        make_documents_df(session, input_rows, True),
        vocabularies[VOCABULARY_NAMES[1]],
        str(tmp_path),
        layout,
    )
    expected = token_ids(VOCABULARY_NAMES[1], texts)
    offsets = accumulate(map(len, expected.values()), initial=0)
    assert sorted(rows(read_tokens(spark, str(tmp_path)))) == [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(expected.items(), offsets)
    ]
    part_files = [
        pq.ParquetFile(path) for path in sorted((tmp_path / "tokens").glob("part-*"))
    ]
    assert [
        i for part in part_files for i in part.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(texts)
    row_groups = [
        part.metadata.row_group(i)
        for part in part_files
        for i in range(part.num_row_groups)
    ]
    assert len(row_groups) > len(part_files) > 1
    assert all(
        g.column(0).has_column_index and g.column(4).has_offset_index
        for g in row_groups
    )
    assert expected_encoding in {
        name for group in row_groups for name in group.column(4).encodings
    }


def test_predicate_pushdown_and_column_pruning(spark, vocabularies, tmp_path):
    write_tokens(
        make_documents_df(spark, [(1, "a b"), (2, "c")]),
        vocabularies[VOCABULARY_NAMES[1]],
        str(tmp_path),
    )
    counts_df = (
        read_tokens(spark, str(tmp_path))
        .filter("doc_id = 2")
        .select("start", "n_tokens")
    )
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,2)" in plan and "token_ids" not in plan
    assert rows(counts_df) == [(3, 2)]
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            make_documents_df(spark, []),
            vocabularies[VOCABULARY_NAMES[1]],
            str(tmp_path),
        )


def test_empty_input_returns_no_rows(spark, vocabularies, tmp_path):
    write_tokens(
        make_documents_df(spark, []), vocabularies[VOCABULARY_NAMES[1]], str(tmp_path)
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_stored_tokens_query_on_sample_data(spark, sample, sample_texts):
    expected = token_ids(VOCABULARY_NAMES[1], sample_texts)
    offsets = accumulate(map(len, expected.values()), initial=0)
    assert_same_rows(
        queries.stored_tokens(spark, sample),
        [
            (i, start, len(ids), checksum(ids))
            for (i, ids), start in zip(expected.items(), offsets)
        ],
    )


def test_file_count_scales_with_input_size(spark, vocabularies, tmp_path, monkeypatch):
    monkeypatch.setattr("earshot.llm.token_files.parallelism", lambda spark: 8)
    docs_df = make_documents_df(spark, [(i, "x" * 99) for i in range(400)])
    write_tokens(
        docs_df,
        vocabularies[VOCABULARY_NAMES[1]],
        str(tmp_path),
        Layout(file_text_bytes=2_000),
    )
    assert len(list((tmp_path / "tokens").glob("part-*"))) == 20
    actual = sorted(rows(read_tokens(spark, str(tmp_path))))
    assert [row[1] for row in actual] == [i * actual[0][2] for i in range(400)]
