"""Test identical and similar audience detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from earshot.operators import audiences, similarity
from earshot.operators.components import connected_components
from earshot.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.metrics import QueryRun


def make_listeners_df(spark, users_by_artist: dict[int, set]):
    pairs = [
        (str(user), artist)
        for artist, users in users_by_artist.items()
        for user in users
    ]
    return spark.createDataFrame(pairs, "user_key string, artist_id bigint")


def make_similar_sets(seed: int) -> dict[int, set]:
    """Generate user sets of varied sizes, mostly near-duplicates; user 0 is in at least half."""
    rng = random.Random(seed)
    sets = []
    for _ in range(300):
        if sets and rng.random() < 0.7:
            keep_prob = rng.choice([1, 0.95, 0.8, 0.6])
            users = {user for user in rng.choice(sets) if rng.random() < keep_prob}
            users |= set(rng.sample(range(400), rng.choice([0, 0, 1, len(users) // 4])))
        else:
            users = set(rng.sample(range(400), rng.choice([1, 2, 3, 5, 20, 150])))
        sets.append(users | {0} if rng.random() < 0.5 or not users else users)
    return dict(enumerate(sets))


@pytest.mark.parametrize("threshold", [0.25, 0.5, 0.8, 1.0])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    sets = make_similar_sets(seed=int(threshold * 100))
    pairs = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= threshold]
    assert len(expected) > 20
    assert_same_rows(
        similarity.similar_audiences(make_listeners_df(spark, sets), threshold),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_heavy_listener_tiers_preserve_pairs_and_clusters(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "LIGHT_DEGREE", 6)
    sets = make_similar_sets(seed=1)
    pairs = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= threshold]
    assert_same_rows(
        similarity.similar_audiences(make_listeners_df(spark, sets), threshold),
        expected,
    )
    clusters = {artist: {artist} for artist in sets}
    for a, b, _ in expected:
        component = clusters[a] | clusters[b]
        clusters |= dict.fromkeys(component, component)
    merged = similarity.merge_similar_audiences(
        make_listeners_df(spark, sets), threshold
    )
    assert_same_rows(
        merged, [(a, min(members), len(members)) for a, members in clusters.items()]
    )


@pytest.mark.parametrize("heavy_cnt", [1, 2, 3])
def test_candidates_scale_linearly_with_artists_despite_heavy_users(
    spark, monkeypatch, heavy_cnt
):
    candidate_counts = []
    original_group_by = DataFrame.groupBy

    def group_by_spy(df, *columns):
        if "large_rest" in df.columns:
            candidate_counts.append(df.count())
        return original_group_by(df, *columns)

    def count_candidates(artist_cnt: int) -> int:
        # Each artist has all heavy listeners, one unique listener and one shared with a neighbour.
        heavy_users = {f"crawler-{i}" for i in range(heavy_cnt)}
        sets = {
            a: heavy_users | {f"own-{a}", f"pair-{a // 2}"} for a in range(artist_cnt)
        }
        candidate_counts.clear()
        merged = similarity.merge_similar_audiences(make_listeners_df(spark, sets), 0.4)
        cluster_size = artist_cnt if heavy_cnt == 3 else 2
        assert merged.filter(F.col("artist_cnt") == cluster_size).count() == artist_cnt
        return sum(candidate_counts)

    monkeypatch.setattr(DataFrame, "groupBy", group_by_spy)
    assert 0 < 2 * count_candidates(1000) == count_candidates(2000) <= 2000


def test_user_in_every_audience_generates_no_candidates(spark, monkeypatch):
    candidate_counts = []
    original_confirmed = similarity._confirmed

    def spy(sets, candidates, threshold):
        candidate_counts.append(candidates.count())
        return original_confirmed(sets, candidates, threshold)

    monkeypatch.setattr(similarity, "_confirmed", spy)
    sets = {artist: {"signed-out", artist} for artist in range(2000)}
    merged = similarity.merge_similar_audiences(make_listeners_df(spark, sets))
    assert merged.filter(F.col("artist_cnt") == 1).count() == 2000
    assert set(candidate_counts) == {0}


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(40)),
        (7, 7),
        (500, 500),
    ]
    expected = [(node, 100) for node in range(101, 400)] + [
        (n, 0) for n in (*range(1, 40), 50)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_fingerprint_collision_is_detected(spark, monkeypatch):
    original = audiences._fingerprint
    monkeypatch.setattr(
        audiences,
        "_fingerprint",
        lambda col, seed: original(col, seed) if seed else F.count("*"),
    )
    df = materialize(
        make_listeners_df(spark, {1: {"a", "b"}, 2: {"a", "c"}, 3: {"a", "b"}}), "sets"
    )
    clusters = audiences.assign_cluster_ids(df).select("artist_id", "cluster_id")
    assert_same_rows(clusters, [(1, 1), (2, 2), (3, 1)])


def test_bitmaps_distinguish_audiences_differing_by_one_user_or_click(
    spark, monkeypatch
):
    original = audiences._fingerprint
    monkeypatch.setattr(
        audiences,
        "_fingerprint",
        lambda col, seed: original(col, seed) if seed else F.count("*"),
    )
    members = [(-(2**63), 1), (-1, 2), (0, 1), (2**63 - 1, 1)]
    for variant in ([*members[:-1], (2**15, 1)], [*members[:-1], (2**63 - 1, 2)]):
        by_artist = {1: members, 2: variant, 3: members}
        pairs = [
            (artist, *member) for artist in by_artist for member in by_artist[artist]
        ]
        df = spark.createDataFrame(
            pairs, "artist_id long, user_id long, click_cnt long"
        )
        clusters = audiences.cluster_by_clicks(materialize(df, "pairs"))
        assert_same_rows(
            clusters.select("artist_id", "cluster_id"), [(1, 1), (2, 2), (3, 1)]
        )


def test_large_audiences_are_shuffled_as_compact_bitmaps(spark):
    columns = (
        "id % 3 AS artist_id",
        "id div 3 AS user_id",
        "1 + id div 3 % 2 AS click_cnt",
    )
    df = materialize(spark.range(600_000).selectExpr(*columns), "members")
    bitmaps = audiences.build_audience_bitmaps(df, "artist_id")
    run = QueryRun(bitmaps.select(F.bitmap_count("bitmap")))
    assert (
        sum(count for (count,) in run.rows) == 600_000
        and run.rows_shuffled("members") < 600
    )
    assert {row.cluster_id for row in audiences.cluster_by_clicks(df).collect()} == {0}
