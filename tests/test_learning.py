"""Validate fitted models against dense NumPy reference implementations and held-out plays."""

from dataclasses import replace
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from earshot.concurrency import map_concurrently
from earshot.model import PREFERENCE_SETTINGS, ALSSettings
from earshot.operators import layouts, least_squares, training
from earshot.operators.least_squares import solve_routed_pairs, solve_factors
from earshot.operators.propensity import predict_click_propensity
from earshot.operators.routing import RoutedPairs
from earshot.plans.models import queries
from earshot.plans.targeting import jobs as targeting_jobs
from earshot.plans.targeting import queries as targeting
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.scratch import materialize
from earshot.sources.store import Store
from earshot.streaming.queries import stream_user_vectors
from tests import limits
from tests.compare import assert_same_rows, read_csv_lines, rows, select
from tests.metrics import QueryRun

TIMESTAMPED_PLAYS_SQL = """complete_plays JOIN credits USING (song_id)
    WHERE regexp_full_match(played_at, '[0-9]{1,10}') AND try_cast(played_at AS BIGINT)"""


def build_play_matrix(folder: str) -> tuple[list[str], list[int], np.ndarray]:
    counts = select(
        folder, "SELECT user_key, artist_id, count(*) FROM training_rows GROUP BY ALL"
    )
    users, artists = (sorted({row[i] for row in counts}) for i in (0, 1))
    user_index, artist_index = (
        {key: i for i, key in enumerate(keys)} for keys in (users, artists)
    )
    matrix = np.zeros((len(users), len(artists)))
    for user, artist, count in counts:
        matrix[user_index[user], artist_index[artist]] = count
    return users, artists, matrix


def load_artist_vectors(folder: str, artists: list[int]) -> np.ndarray:
    saved_factors = dict(
        select(folder, "SELECT artist_id, features FROM artist_factors")
    )
    return np.array([saved_factors.get(artist, [0.0] * 5) for artist in artists])


def get_user_and_artist_vectors(
    entities, users: list[str], artists: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    vectors = {
        (entity_type, entity): features for entity_type, entity, _, features in entities
    }
    assert len(vectors) == len(entities) == len(users) + len(artists)
    return (
        np.array([vectors["user", user] for user in users]),
        np.array([vectors["artist", str(artist)] for artist in artists]),
    )


def count_plays_by_entity(
    users: list[str], artists: list[int], matrix: np.ndarray
) -> list[tuple]:
    return [
        *(("user", user, int(n)) for user, n in zip(users, matrix.sum(axis=1))),
        *(
            ("artist", str(artist), int(n))
            for artist, n in zip(artists, matrix.sum(axis=0))
        ),
    ]


def solve_implicit_als_half_step(plays: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    solutions = []
    for row in plays:
        matrix = fixed.T @ ((1 + row)[:, None] * fixed) + 0.1 * (
            row > 0
        ).sum() * np.eye(5)
        solutions.append(np.linalg.solve(matrix, ((1 + row) * (row > 0)) @ fixed))
    return np.array(solutions)


def compute_fold_in_vectors(folder: str) -> list[tuple]:
    """Every listener's ridge solution against the saved artist vectors."""
    users, artists, plays = build_play_matrix(folder)
    known_artists = {
        artist for artist, in select(folder, "SELECT artist_id FROM artist_factors")
    }
    plays = plays * [artist in known_artists for artist in artists]
    fixed = load_artist_vectors(folder, artists)
    solutions = []
    for user, row in zip(users, plays):
        if row.any():
            matrix = fixed.T @ (row[:, None] * fixed) + 10 * row.sum() * np.eye(5)
            solutions.append(
                (user, int(row.sum()), np.linalg.solve(matrix, row @ fixed).tolist())
            )
    return solutions


def run_warm_start_als(folder: str, iterations: int) -> tuple[np.ndarray, np.ndarray]:
    _, artists, plays = build_play_matrix(folder)
    artist_vectors = load_artist_vectors(folder, artists)
    for _ in range(iterations):
        user_vectors = solve_implicit_als_half_step(plays, artist_vectors)
        artist_vectors = solve_implicit_als_half_step(plays.T, user_vectors)
    return user_vectors, artist_vectors


def run_k_means(folder: str) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    ids, points = zip(
        *select(folder, "SELECT user_id, features FROM user_factors ORDER BY 1")
    )
    points = np.array(points)
    centroids = points[:10].copy()
    for _ in range(10):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return (
        list(ids),
        labels,
        np.linalg.norm(points - centroids[labels], axis=1),
        centroids,
    )


@pytest.mark.parametrize(
    "settings", [ALSSettings(regularisation=0.1), PREFERENCE_SETTINGS]
)
def test_solve_factors_matches_mllib_als(spark, sample, settings):
    inputs = Inputs(spark, sample)
    _, pairs = training.encode_play_counts(inputs.activity, inputs.song_artist)
    ratings = pairs.withColumnRenamed("play_cnt", "rating")
    mllib_model = ALS(
        rank=settings.rank,
        maxIter=2,
        regParam=settings.regularisation,
        implicitPrefs=settings.implicit,
        alpha=settings.confidence,
        userCol="user_id",
        itemCol="artist_id",
    ).fit(
        ratings
        if settings.implicit
        else training.build_constant_ratings(pairs, settings.rating)
    )
    artist_factors = mllib_model.itemFactors.withColumnRenamed("id", "artist_id")
    user_factors = solve_factors(pairs, "user_id", artist_factors, settings).drop(
        "rating_cnt"
    )
    assert_same_rows(user_factors, mllib_model.userFactors, tolerance=1e-4)


@pytest.mark.parametrize(
    "settings", [ALSSettings(regularisation=0.1), PREFERENCE_SETTINGS]
)
def test_training_is_deterministic_across_partitioning_and_size_limits(
    spark, odd, settings
):
    inputs = Inputs(spark, odd)
    users, pairs = training.encode_play_counts(inputs.activity, inputs.song_artist)

    def train_factors(num_partitions: int) -> list[list[tuple]]:
        repartitioned = materialize(pairs.repartition(num_partitions), "dealt")
        model = training.train_als(
            users, repartitioned, replace(settings, iterations=3)
        )
        return [rows(model.user_factors), rows(model.artist_factors)]

    baseline = train_factors(1)
    with pytest.MonkeyPatch.context() as patch:
        # Force many tasks, so that their partial sums do not all fit in memory at once.
        patch.setattr("earshot.operators.sizing.MIN_TASK_BYTES", 100)
        patch.setattr("earshot.operators.least_squares.MAX_HELD_TERMS", 1_500)
        shuffled = train_factors(16)
    with limits.shrunk(spark):
        joined = train_factors(5)
    for actual, expected in zip(shuffled + joined, baseline * 2):
        assert_same_rows(actual, expected, tolerance=1e-6)


def test_routed_iteration_does_not_shuffle_pairs_or_routing_table(spark, large_scale):
    # Skew the data: one artist accounts for a third of the pairs.
    artist_expr = "if(id % 3 = 0, 0, 1 + id % 50) AS artist_id"
    pairs = spark.range(9_000).selectExpr(
        "id div 3 AS user_id", artist_expr, "1 + id % 4 AS play_cnt"
    )
    users = spark.range(3_000).selectExpr(
        "id AS user_id", "array(sin(id), cos(id)) AS features"
    )
    pairs = materialize(pairs, "pairs")
    users = materialize(users, "users")
    routed = RoutedPairs(pairs, "artist_id", "user_id")
    settings = replace(PREFERENCE_SETTINGS, rank=2)
    run = QueryRun(solve_routed_pairs(routed, users, settings))
    expected = solve_factors(pairs, "artist_id", users, settings)
    assert_same_rows(run.rows, expected.drop("rating_cnt"))
    assert run.stays_in_place("by-block", until="CoGroups") and run.stays_in_place(
        "by-user_id"
    )
    block_sizes = routed.meet(
        users, lambda block, _: pa.table({"n": [block.num_rows]}), "n long"
    )
    assert max(row.n for row in block_sizes.collect()) < 9_000 / 10


def test_concurrently_trained_models_share_layouts(spark, monkeypatch):
    # The 20 artists are held in memory up to rank 2, and routed from rank 3 on.
    monkeypatch.setattr(least_squares, "MAX_HELD_TERMS", 150)
    columns = (
        "id div 3 AS user_id",
        "id * 7 % 20 AS artist_id",
        "1 + id % 4 AS play_cnt",
    )
    pairs = materialize(spark.range(300).selectExpr(*columns), "pairs")
    users = spark.range(100).selectExpr("id AS user_id", "string(id) AS user_key")
    grid = [
        replace(PREFERENCE_SETTINGS, rank=rank, iterations=1) for rank in (1, 2, 3, 4)
    ]
    baseline_models = map_concurrently(
        spark, lambda settings: training.train_als(users, pairs, settings), grid
    )
    for name in ("_histories", "_routes"):
        monkeypatch.setattr(layouts, name, Mock(wraps=getattr(layouts, name)))
    shared_layout_models = map_concurrently(
        spark, training.Trainer(users, pairs).fit, grid
    )
    assert (layouts._histories.call_count, layouts._routes.call_count) == (1, 1)
    for actual, expected in zip(shared_layout_models, baseline_models):
        assert_same_rows(actual.artist_factors, expected.artist_factors)
        assert_same_rows(actual.user_factors, expected.user_factors)


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_fold_in_and_streaming_vectors_match_ridge_solutions(spark, request, data):
    folder = request.getfixturevalue(data)
    known_users = {key for key, in select(folder, "SELECT user_key FROM known_users")}
    expected = compute_fold_in_vectors(folder)
    new_user_rows = [row for row in expected if row[0] not in known_users]
    assert_same_rows(
        queries.fold_in_new_users(spark, folder), new_user_rows, tolerance=1e-12
    )
    assert_same_rows(stream_user_vectors(spark, folder), expected, tolerance=1e-12)


def test_learned_audiences_exceed_baseline_click_rate(spark, sample, tmp_path):
    audiences = rows(targeting_jobs.learn_audiences(spark, sample, tmp_path))
    users, artists, _ = build_play_matrix(sample)
    artists = set(artists) & {
        a for a, in select(sample, "SELECT * FROM notified_artists")
    }
    clicked = set(
        select(sample, "FROM clicked_pairs SEMI JOIN listeners USING (user_key)")
    )
    assert sorted(row[:2] for row in audiences) == list(
        product(sorted(artists), range(1, 101))
    )
    assert all(
        flag == ((user, artist) in clicked) for artist, _, user, _, flag in audiences
    )
    baseline_rate = sum(artist in artists for _, artist in clicked) / (
        len(users) * len(artists)
    )
    assert np.mean([row[4] for row in audiences]) > 3 * baseline_rate
    assert load_model(spark, tmp_path / "model").settings.implicit
    rates = [float(line.split(",")[-1]) for line in read_csv_lines(tmp_path / "ctr")]
    assert rates == sorted(rates, reverse=True) and 0 < rates[0] <= 1


@pytest.mark.parametrize("clicked", [False, True])
def test_propensity_handles_single_class_labels(spark, clicked):
    examples = spark.range(1, 4).select(
        F.col("id").alias("play_cnt"),
        F.lit(0.0).alias("score"),
        F.lit(clicked).alias("clicked"),
    )
    assert {
        row.probability for row in predict_click_propensity(examples).collect()
    } == {float(clicked)}


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_taste_clusters_and_click_rates_match_reference(spark, request, data, tmp_path):
    folder = request.getfixturevalue(data)
    ids, labels, distances, centroids = run_k_means(folder)
    expected = zip(ids, labels.tolist(), distances.tolist())
    assert_same_rows(targeting.taste_clusters(spark, folder), expected)
    linked_factors = select(
        folder, "FROM artist_factors SEMI JOIN links USING (artist_id) ORDER BY 1"
    )
    links, clickers = select(folder, "FROM links"), set(select(folder, "FROM clickers"))
    user_keys = dict(select(folder, "SELECT user_id, user_key FROM model_users"))
    expected, expected_members = [], []
    for cluster in sorted(set(labels.tolist())):
        artist = max(linked_factors, key=lambda row: sum(centroids[cluster] * row[1]))[
            0
        ]
        members = [user for user, label in zip(ids, labels) if label == cluster]
        expected_members += [
            (user, user_keys.get(user), cluster, artist) for user in members
        ]
        for notification in (
            n for n, linked_artist in links if linked_artist == artist
        ):
            clicks = sum(
                (notification, user_keys.get(user)) in clickers for user in members
            )
            size = len(members)
            expected.append(
                (cluster, notification, artist, size, clicks, clicks / size)
            )
    assert_same_rows(
        targeting_jobs.target_by_taste(spark, folder, folder, tmp_path), expected
    )
    assert_same_rows(
        Store(spark, tmp_path).read(targeting_jobs.MEMBERS), expected_members
    )
