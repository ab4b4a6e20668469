"""Tests that sum-of-squares packing assigns every token to exactly one piece with little padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from earshot.llm import queries
from earshot.llm.packing import (
    Piece,
    choose_fill_level,
    pack_shard,
    pack_sequences,
    explode_pieces,
)
from earshot.llm.tokens import load_vocabulary, vocabulary_path
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    checksum,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    token_ids,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(
        spark, vocabulary_path(queries.PACKING_VOCABULARY), queries.END_ID
    )


def make_document_pieces(sizes: list[int]) -> list[Piece]:
    return [Piece(i, 0, size, np.arange(size)) for i, size in enumerate(sizes)]


def check_packing_and_get_padding(
    pieces: list, expected: dict[int, list[int]], capacity: int
) -> float:
    """Assert that pieces cover their documents and sequences without gaps or overlaps.

    Return the fraction of total sequence capacity that is padding.
    """
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == doc_offsets[piece.doc_id] and piece.length > 0
        assert piece.doc_tokens == len(expected[piece.doc_id])
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sum(sequence_lengths.values()) / len(sequence_lengths) / capacity


@given(st.lists(st.integers(0, 4), min_size=9, max_size=9), st.integers(1, 10))
def test_chosen_fill_level_minimises_sum_of_squares(partial_counts, size):
    counts = [0, *partial_counts, 0]

    def sum_of_squares(level: int) -> int:
        updated_counts = Counter(dict(enumerate(counts)))
        updated_counts.update({level: -1, level + size: 1})
        return sum(updated_counts[fill_level] ** 2 for fill_level in range(1, 10))

    feasible_levels = [
        level for level in range(11 - size) if not level or counts[level]
    ]
    assert choose_fill_level(np.array(counts), size) == min(
        reversed(feasible_levels), key=sum_of_squares
    )


@given(st.lists(st.integers(1, 40), max_size=60))
def test_pack_shard_matches_brute_force(sizes):
    fill_levels = []

    def placement_cost(sequence_index: int, size: int) -> tuple[int, int]:
        level_counts = Counter(
            level + size * (i == sequence_index) for i, level in enumerate(fill_levels)
        )
        return (
            sum(n**2 for level, n in level_counts.items() if 0 < level < 16),
            -fill_levels[sequence_index],
        )

    for size in (
        min(total - start, 16) for total in sizes for start in range(0, total, 16)
    ):
        fill_levels = [level for level in fill_levels if level] + [0]
        feasible_indices = (
            i for i, level in enumerate(fill_levels) if level + size <= 16
        )
        fill_levels[
            min(feasible_indices, key=lambda i: placement_cost(i, size))
        ] += size
    packed_lengths = [
        sum(len(piece.ids) for piece in sequence)
        for sequence in pack_shard(make_document_pieces(sizes), 16, 1)
    ]
    assert sorted(packed_lengths) == sorted(level for level in fill_levels if level)


@given(st.lists(st.integers(1, 40), max_size=60), st.sampled_from([0, 0.1, 1]))
def test_pack_shard_preserves_tokens_and_respects_max_padding(sizes, max_padding):
    sequences = list(pack_shard(make_document_pieces(sizes), 16, max_padding))
    pieces = sorted(
        (piece for sequence in sequences for piece in sequence),
        key=lambda piece: piece[:2],
    )
    assert [i for piece in pieces for i in piece.ids] == [
        i for size in sizes for i in range(size)
    ]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    assert all(
        sum(len(piece.ids) for piece in sequence) <= 16 for sequence in sequences
    )
    padding_tokens = 16 * len(sequences) - sum(sizes)
    assert padding_tokens < 16 or padding_tokens <= max_padding * 16 * len(sequences)
    if max_padding == 1:
        assert len(pieces) == sum(-(-size // 16) for size in sizes)


def test_sum_of_squares_alone_is_near_optimal_where_best_fit_is_not():
    # Best fit pairs 34s and wastes a third of those sequences; 34 + 33 + 33 wastes nothing.
    sizes = random.Random(0).choices([34, 33, 33], k=6000)
    assert (
        len(list(pack_shard(make_document_pieces(sizes), 100, max_padding=1)))
        < 1.02 * sum(sizes) / 100
    )


def test_edge_case_token_ids_round_trip_regardless_of_partitioning(spark, vocabulary):
    rng = random.Random(0)
    input_rows, texts = make_edge_case_rows(
        [generate_text(rng, rng.randrange(200)) for _ in range(200)]
    )
    expected = token_ids(queries.PACKING_VOCABULARY, texts)
    docs_df = make_documents_df(spark, input_rows, True)
    pieces, repartitioned_pieces = (
        explode_pieces(
            pack_sequences(df, vocabulary, 128, shard_bytes=200_000)
        ).collect()
        for df in (docs_df, docs_df.repartition(7))
    )
    assert check_packing_and_get_padding(pieces, expected, 128) < 0.01
    for piece in pieces:
        expected_ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert np.frombuffer(piece.token_ids, "<u4").tolist() == expected_ids
    assert_same_rows(pieces, repartitioned_pieces)


def test_handles_empty_input(spark, vocabulary):
    assert pack_sequences(make_documents_df(spark, []), vocabulary).collect() == []


def test_query_packs_sample_with_correct_checksums(spark, sample, sample_texts):
    expected = token_ids(queries.PACKING_VOCABULARY, sample_texts)
    pieces = queries.packed_pieces(spark, sample).collect()
    assert check_packing_and_get_padding(pieces, expected, 2048) <= 0.005
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            expected[piece.doc_id][piece.start :][: piece.length]
        )
