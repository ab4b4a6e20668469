"""Tests that similar pairs and clusters match a brute-force comparison of all shingle sets."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm import jaccard_join as operator
from earshot.llm import queries
from earshot.llm.jaccard_join import jaccard_join, find_similar_pairs
from earshot.llm.lsh_forest import (
    LSHForest,
    iter_prefix_matches,
    shingle_hashes,
    minhash_signatures,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, words


def links(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = (text or "").lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))
        }
    candidate_pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if 0.8 <= len(x) / len(y) <= 1.25 and not x.isdisjoint(y)
    )
    return [pair for pair in candidate_pairs if pair[2] >= 0.8]


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    clusters, degrees = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(texts, 0)
    for a, b, _ in links(texts):
        degrees[a] += 1
        degrees[b] += 1
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts]


def apply_random_edits(rng: random.Random, tokens: list[str], num_edits: int) -> str:
    tokens = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.random()}"
    return " ".join(tokens)


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate large and small near-duplicate clusters, a chain, and texts that share a passage."""
    rng = random.Random(seed)
    base_tokens = words(rng, 200)
    shared_passage = words(rng, 60)
    chain_tokens = words(rng, 300)
    texts = [
        apply_random_edits(rng, base_tokens, rng.randint(1, 4)) for _ in range(120)
    ]
    for original in (words(rng, rng.randint(20, 200)) for _ in range(30)):
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(3)
        ]
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 200, 8)]
    texts += [" ".join(shared_passage + words(rng, 25)) for _ in range(60)]
    return rng.sample(texts, len(texts))


def test_clusters_exact_and_near_duplicates_among_edge_case_rows(spark):
    texts = make_near_duplicate_texts(0)
    input_rows, documents = make_edge_case_rows(
        [*texts, *texts[:20], texts[0].upper(), "a b", "A\n b", "a b c"]
    )
    assert_same_rows(
        jaccard_join(make_documents_df(spark, input_rows, clashing=True)),
        brute_force_clusters(documents),
    )


def test_small_block_size_does_not_change_results(spark, large_scale):
    texts = dict(enumerate(make_near_duplicate_texts(1)))
    docs_df = make_documents_df(spark, texts.items())
    assert_same_rows(
        jaccard_join(docs_df, block_documents=10), brute_force_clusters(texts)
    )
    assert_same_rows(find_similar_pairs(docs_df, block_documents=10), links(texts))


def test_counts_near_duplicates_and_shuffles_only_unresolved_pairs(spark, monkeypatch):
    rng = random.Random(3)
    tile_row_counts = []
    original_tiles = operator._tiles
    base_tokens = words(rng, 200)

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(operator, "_tiles", tiles_spy)
    less_similar_texts = [apply_random_edits(rng, base_tokens, 3) for _ in range(2)]
    for size in (1_000, 2_000):
        texts = [
            *(apply_random_edits(rng, base_tokens, 1) for _ in range(size)),
            *less_similar_texts,
        ]
        result_df = jaccard_join(
            make_documents_df(spark, enumerate(texts)), block_documents=50
        )
        assert_same_rows(
            result_df.filter(f"doc_id < {size}"),
            [(i, 0, size + 1) for i in range(size)],
        )
    assert 0 < tile_row_counts[1] < 2.1 * tile_row_counts[0] < 2.5 * 1_000


def test_low_recall_false_negatives_are_independent_of_block_size(spark):
    texts = dict(enumerate(make_near_duplicate_texts(2)))
    docs_df = make_documents_df(spark, texts.items())
    low_recall_forest = LSHForest(target_recall=0.4, trees=2)
    small_block_pairs, large_block_pairs = (
        set(find_similar_pairs(docs_df, low_recall_forest, size).collect())
        for size in (7, 256)
    )
    fixed_prefix_pairs = set(
        find_similar_pairs(docs_df, replace(low_recall_forest, leeway=0)).collect()
    )
    assert (
        fixed_prefix_pairs < small_block_pairs == large_block_pairs < set(links(texts))
    )


@pytest.mark.parametrize("target", [0.9, 0.999])
def test_meets_target_recall_at_similarity_threshold(target):
    forest = LSHForest(target_recall=target, depth=16)
    rng = random.Random(2)
    num_matches = 0
    for _ in range(40):
        # Each pair of texts shares 80 of 100 distinct shingles, for a Jaccard similarity of 0.8.
        token_lists = [[f"w{rng.random()}" for _ in range(104)] for _ in range(25)]
        texts = pa.array(
            [
                " ".join(part)
                for tokens in token_lists
                for part in (tokens[:94], tokens[10:])
            ]
        )
        signatures = minhash_signatures(*shingle_hashes(texts, 5), forest)
        match_matrix = np.triu(
            dict(iter_prefix_matches(signatures, forest))[forest.sure_prefix()], 1
        )
        num_matches += match_matrix.sum()
        assert (
            match_matrix.sum()
            == match_matrix[np.arange(0, 50, 2), np.arange(1, 50, 2)].sum()
        )
    assert (
        target - 0.01
        <= num_matches / 1000
        <= forest.recall(forest.sure_prefix(), 0.8) + 0.03
    )


def test_prefix_length_decreases_as_target_recall_increases():
    assert LSHForest(target_recall=0.9).sure_prefix() == 8
    assert LSHForest().sure_prefix() == 6
    assert LSHForest().shorter_prefixes() == pytest.approx({5: 1.5, 4: 13.8}, abs=0.1)
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2).sure_prefix()


def test_handles_empty_input(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark, sample, sample_texts):
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample),
        brute_force_clusters(sample_texts),
    )
