"""Test the top-k kernel and approximate queries against brute-force results."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.functions.nearest import find_top_k_matches
from earshot.operators.distributions import RANK_ERROR, score_quantiles
from earshot.operators.top_k import (
    approx_top_artists,
    top_artists,
    select_top_percent_users,
    top_users,
)
from earshot.plans.listening.queries import approx_artist_reach
from earshot.plans.recommendations.queries import approx_top_artists_for_users
from earshot.plans.targeting.queries import approx_score_thresholds
from tests.compare import assert_same_rows, rows, select
from tests.vectors import compute_score_matrix, factors, random_vectors


@settings(max_examples=300, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    query_cnt=st.integers(1, 30),
    target_cnt=st.integers(1, 90),
    k=st.integers(1, 12),
    coarse=st.booleans(),
)
def test_top_k_kernel_matches_full_sort(seed, query_cnt, target_cnt, k, coarse):
    rng = np.random.default_rng(seed)
    queries, targets = (
        random_vectors(seed + n, n).astype(float) for n in (query_cnt, target_cnt)
    )
    if coarse:
        queries = queries.round()
        targets = targets.round()
    excluded = rng.random((query_cnt, target_cnt)) < rng.random((query_cnt, 1)) * 1.2
    scores = compute_score_matrix(queries, targets)
    expected = [
        (query, target, scores[query, target], rank)
        for query in range(query_cnt)
        for rank, target in enumerate(
            [
                t
                for t in np.argsort(-scores[query], kind="stable")
                if not excluded[query, t]
            ][:k],
            1,
        )
    ]
    assert (
        list(zip(*find_top_k_matches(queries, targets, k, np.nonzero(excluded))))
        == expected
    )


def test_k_must_be_positive(spark):
    vectors = random_vectors(0, 3)
    for search in (top_artists, top_users):
        with pytest.raises(ValueError):
            search(
                factors(spark, "user_id", vectors),
                factors(spark, "artist_id", vectors),
                k=0,
            )


@pytest.mark.parametrize("percent", [0.1, 1, 33.3, 100])
def test_top_percent_cutoff_is_exact_with_ties(spark, percent):
    users = random_vectors(1, 9_001)
    artists = random_vectors(1, 3) * [[1], [1], [-1]]
    scores = compute_score_matrix(users, artists)
    top_user_cnt = -(-9_001 * round(percent * 10) // 1000)
    expected = [
        (int(user), artist, float(scores[user, artist]))
        for artist in range(3)
        for user in np.argsort(-scores[:, artist], kind="stable")[:top_user_cnt]
    ]
    tables = factors(spark, "user_id", users), factors(spark, "artist_id", artists)
    assert_same_rows(select_top_percent_users(*tables, percent), expected, tolerance=0)


@pytest.mark.parametrize("merge_width", [2, 256])
def test_quantiles_are_within_rank_error(spark, monkeypatch, merge_width):
    monkeypatch.setattr("earshot.operators.distributions.MERGE_WIDTH", merge_width)
    users = random_vectors(2, 120_000)
    artists = random_vectors(3, 4)
    scores = compute_score_matrix(users, artists)
    fractions = [0.001, 0.5, 0.9, 0.99, 1.0]
    tables = factors(spark, "user_id", users), factors(spark, "artist_id", artists)
    actual = rows(score_quantiles(*tables, fractions))
    assert sorted(row[:2] for row in actual) == [
        (artist, len(users)) for artist in range(4)
    ]
    for artist, user_cnt, quantiles in actual:
        for fraction, quantile in zip(fractions, quantiles):
            assert (scores[:, artist] <= quantile).sum() >= fraction * user_cnt
            assert (scores[:, artist] < quantile).sum() < (
                fraction + RANK_ERROR
            ) * user_cnt


def test_approx_thresholds_are_exact_for_few_users(spark, odd):
    expected = select(
        odd,
        """SELECT artist_id, percent, count(*),
            list(score ORDER BY score)[(count(*) * percent + 99) // 100]
        FROM all_scores SEMI JOIN notified_artists USING (artist_id),
            (VALUES (50), (90), (99)) p(percent)
        GROUP BY artist_id, percent""",
    )
    assert_same_rows(approx_score_thresholds(spark, odd), expected)


def test_indexed_search_matches_brute_force(spark):
    users = random_vectors(4, 12_000)
    artists = random_vectors(5, 900)
    scores = compute_score_matrix(users, artists)
    fifth_best_score = np.sort(scores, axis=1)[:, -5]
    tables = factors(spark, "user_id", users), factors(spark, "artist_id", artists)
    user, rank, artist, score = map(
        np.array, zip(*sorted(rows(approx_top_artists(*tables))))
    )
    assert np.array_equal(user, np.repeat(np.arange(len(users)), 5))
    assert np.array_equal(rank, np.tile(np.arange(1, 6), len(users)))
    assert np.array_equal(score, scores[user, artist])
    assert np.all(score >= fifth_best_score[user])


def test_approx_results_are_independent_of_partition_count(spark):
    users = random_vectors(4, 12_000)
    artists = random_vectors(5, 900)
    tables = factors(spark, "user_id", users), factors(spark, "artist_id", artists)
    results = []
    for partitions in (1, 16):
        top_df = approx_top_artists(
            tables[0].repartition(partitions), tables[1], tolerance=0.2
        )
        assert top_df.rdd.getNumPartitions() == partitions
        results.append(sorted(rows(top_df)))
    assert results[0] == results[1] != sorted(rows(top_artists(*tables)))


def test_indexed_search_is_exact_for_few_users(spark, odd):
    expected = select(
        odd,
        """SELECT user_id,
            row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id) AS rank,
            artist_id, score
        FROM all_scores QUALIFY rank <= 5""",
    )
    assert_same_rows(approx_top_artists_for_users(spark, odd), expected)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_approx_reach_is_close_to_exact_distinct_count(spark, request, data):
    folder = request.getfixturevalue(data)
    sql = "SELECT artist_id, count(*), count(DISTINCT user_key) FROM training_rows GROUP BY 1"
    exact = sorted(select(folder, sql))
    estimated = sorted(rows(approx_artist_reach(spark, folder)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        abs(approx[2] - row[2]) <= 0.04 * row[2]
        for approx, row in zip(estimated, exact)
    )
