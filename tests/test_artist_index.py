"""Test that the inner-product index matches brute force while scoring only a fraction of pairs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.functions.norm_buckets import NormBucketIndex
from earshot.operators import catalogue
from earshot.operators.artist_index import ArtistIndex
from earshot.plans.recommendations.queries import approx_top_artists_for_users
from tests.compare import rows, select
from tests.metrics import QueryRun
from tests.vectors import compute_score_matrix, factors, random_vectors


def of_many_lengths(seed: int, count: int) -> np.ndarray:
    scales = np.random.default_rng(seed).lognormal(size=(count, 1)).astype(np.float32)
    return random_vectors(seed, count) * scales


def assert_valid_top_k(
    results, scores: np.ndarray, k: int, tolerance: float = 0.0
) -> None:
    """Assert that each user has `k` distinct artists in rank order.

    No excluded artist may outscore them by more than the relative `tolerance`.
    """
    user, rank, artist, score = (
        np.reshape(c, (len(scores), k)) for c in zip(*sorted(results))
    )
    assert (user == np.arange(len(scores))[:, None]).all() and (
        rank == np.arange(1, k + 1)
    ).all()
    assert np.array_equal(score, scores[user, artist])
    assert (
        (np.diff(score) < 0) | ((np.diff(score) == 0) & (np.diff(artist) > 0))
    ).all()
    excluded_scores = scores.copy()
    excluded_scores[user, artist] = -np.inf
    max_excluded = excluded_scores.max(axis=1)
    assert (
        np.minimum(max_excluded, max_excluded * (1 - tolerance)) <= score[:, -1]
    ).all()
    assert tolerance or np.array_equal(
        artist, np.argsort(-scores, kind="stable")[:, :k]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    target_cnt=st.integers(1, 900),
    k=st.integers(1, 70),
    tolerance=st.sampled_from([0.0, 0.1, 0.6]),
    make=st.sampled_from([random_vectors, of_many_lengths]),
)
def test_norm_bucket_index_matches_brute_force(seed, target_cnt, k, tolerance, make):
    queries = make(seed, 45).astype(float)
    targets = make(seed + 1, target_cnt).astype(float)
    top_k = NormBucketIndex(targets).search(queries, k, tolerance)
    results = zip(top_k.query, top_k.rank, top_k.target, top_k.score)
    assert_valid_top_k(
        results, compute_score_matrix(queries, targets), min(k, target_cnt), tolerance
    )


def test_search_on_saved_model_prunes_most_pairs_and_avoids_shuffle(spark, sample):
    users, artists = (
        np.array(
            [row[0] for row in select(sample, f"SELECT features FROM {entity}_factors")]
        )
        for entity in ("user", "artist")
    )
    index = NormBucketIndex(artists)
    index.search(users, 5)
    assert index.scored < 0.15 * len(users) * len(artists)
    run = QueryRun(approx_top_artists_for_users(spark, sample))
    fifth_best_scores = dict(
        select(sample, "SELECT user_id, max(score, 5)[5] FROM all_scores GROUP BY 1")
    )
    assert len(run.rows) == 5 * len(users) and "Exchange" not in run.steps()
    assert all(
        score >= fifth_best_scores[user] - 1e-12 for user, _, _, score in run.rows
    )


@pytest.mark.parametrize("k, tolerance", [(5, 0.0), (70, 0.0), (5, 0.3)])
def test_multi_block_catalogue_returns_valid_top_k(
    spark, large_scale, monkeypatch, k, tolerance
):
    monkeypatch.setattr(catalogue, "ARTISTS_PER_BLOCK", 50)
    users = random_vectors(1, 200)
    artists = of_many_lengths(2, 1_000)
    index = ArtistIndex(factors(spark, "artist_id", artists))
    result_df = index.top_artists(factors(spark, "user_id", users), k, tolerance)
    assert_valid_top_k(
        rows(result_df), compute_score_matrix(users, artists), k, tolerance
    )


def test_users_are_shuffled_only_to_candidate_blocks(spark, monkeypatch):
    monkeypatch.setattr(catalogue, "ARTISTS_PER_BLOCK", 100)
    index = ArtistIndex(factors(spark, "artist_id", of_many_lengths(2, 2_000)))
    head_results_df = index._search_head(
        factors(spark, "user_id", random_vectors(1, 300)), 5, 0.0
    )
    user_block_pairs = index._visits(head_results_df, 5, 0.0).collect()
    assert len(user_block_pairs) < 0.05 * 300 * 19
    assert max(pair.block for pair in user_block_pairs if any(pair.features)) < 5
    assert len({pair.block for pair in user_block_pairs if not any(pair.features)}) <= 5
