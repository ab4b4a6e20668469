"""Test shuffle behaviour when the credits table is too large to broadcast."""

import re
from contextlib import suppress
from itertools import groupby
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from earshot.model import ALSSettings
from earshot.operators import codes, least_squares, plays, skew, training
from earshot.operators.dictionary import build_user_dictionary
from earshot.plans.campaign.jobs import notification_ctr
from earshot.plans.deliveries import history
from earshot.plans.staging import jobs as staging
from earshot.plans.targeting import jobs as targeting
from earshot.registry import all_queries
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.scratch import materialize
from earshot.sources.store import Store
from tests import datasets, limits
from tests.compare import assert_same_rows, rows, select
from tests.metrics import QueryRun, get_hash_shuffle_schemas

QUERIES = all_queries()
DICTIONARY_ENCODED_QUERIES = [
    "apply_delivery",
    "listening_sessions",
    "retire_old_plays",
    "notification_ctr",
    "notification_ctr_separate_dictionaries",
    "stream_clicks_followed_by_plays",
    "cluster_ctr",
    "cluster_ctr_separate_dictionaries",
    "learned_audiences",
    "cluster_ctr_columnar",
]


@pytest.mark.parametrize("name", DICTIONARY_ENCODED_QUERIES)
def test_user_keys_are_encoded_before_credits_join(
    spark, odd, large_scale, monkeypatch, name
):
    key_types = set()

    def record(df) -> None:
        song_schemas = (
            schema for schema in get_hash_shuffle_schemas(df) if "song_id" in schema
        )
        key_types.update(
            schema["user_key"] for schema in song_schemas if "user_key" in schema
        )

    def spy_on(write):
        return lambda writer, *args, **kwargs: record(writer._df) or write(
            writer, *args, **kwargs
        )

    def abort(*_):
        raise InterruptedError

    for fmt in ("parquet", "csv"):
        monkeypatch.setattr(DataFrameWriter, fmt, spy_on(getattr(DataFrameWriter, fmt)))
    monkeypatch.setattr(training, "alternate", abort)
    # Abort before a delivery's restatement, which shuffles stored counts rather than plays.
    monkeypatch.setattr("earshot.plans.deliveries.history.restatement", abort)
    with suppress(InterruptedError):
        record(QUERIES[name](spark, odd))
    assert key_types == {"bigint"}


def test_user_code_collisions_are_resolved(spark, odd, large_scale, monkeypatch):
    code_fn = codes._code
    monkeypatch.setattr(
        codes, "_code", lambda seed: code_fn(seed) if seed else code_fn(seed) % 2
    )
    inputs = Inputs(spark, odd)
    expected = select(
        odd, "SELECT user_key, artist_id, count(*) FROM training_rows GROUP BY ALL"
    )
    assert_same_rows(plays.play_counts(inputs.activity, inputs.song_artist), expected)


def test_duplicates_are_pre_aggregated_before_single_join_shuffle(spark, large_scale):
    facts = spark.range(900, numPartitions=2).selectExpr(
        "id % 3 AS key", "0 AS who", "1 AS n"
    )
    facts = materialize(facts, "copies")
    lookup = spark.range(3).toDF("key")
    reduced = skew.join_and_reduce(facts, lookup, "key", ["who"], "n")
    assert (
        sum(
            {"key", "who"} <= schema.keys()
            for schema in get_hash_shuffle_schemas(reduced)
        )
        == 1
    )
    run = QueryRun(reduced)
    assert run.rows == [(0, 900)] and run.rows_shuffled("copies") <= 6


def test_single_listener_artists_shuffle_user_vector_instead_of_terms(
    spark, monkeypatch
):
    pairs = spark.range(2_000).selectExpr(
        "id div 2 user_id", "id artist_id", "1L play_cnt"
    )
    pairs = materialize(pairs, "pairs")
    added_terms = least_squares.added_terms
    shuffle_bytes = []

    def added_terms_spy(*args):
        shuffle_bytes.append(QueryRun(added_terms(*args)).bytes_shuffled())
        return added_terms(*args)

    monkeypatch.setattr(least_squares, "added_terms", added_terms_spy)
    monkeypatch.setattr(least_squares, "MAX_HELD_TERMS", 2_000 * 66)
    training.train_als(pairs, pairs, ALSSettings(rank=10, iterations=1))
    assert 0 < shuffle_bytes[0] < 2_000 * 66 * 8 / 3


def test_plays_of_credited_songs_are_filtered_before_shuffle(
    spark, tmp_path, large_scale
):
    activity = [(f"u{i}", "1", f"s{i % 100}", "20240301") for i in range(2_000)]
    credits = [(f"s{i}", 1) for i in range(1, 100)]
    folder = datasets.write(tmp_path, {"activity": activity, "song_artist": credits})
    run = QueryRun(QUERIES["unmapped_songs"](spark, folder))
    assert run.rows == [("s0", "no_credit", 20, 20)]
    assert run.rows_shuffled("activity.parquet") < 200


def test_shuffle_partitions_scale_with_play_count(spark, large_scale, monkeypatch):
    monkeypatch.setattr("earshot.operators.sizing.MAX_GROUPED_BYTES", 4_000)
    credits = spark.range(10).selectExpr("id AS song_id", "id AS artist_id")

    def count_partitions(row_cnt: int) -> int:
        plays_df = spark.range(row_cnt).selectExpr(
            "id AS user_id", "id % 10 AS song_id"
        )
        counts = plays.count_by_artist(plays_df, credits)
        plan = counts._jdf.queryExecution().executedPlan().toString()
        return max(
            map(
                int,
                re.findall(r"hashpartitioning\(song_id#\w+, _salt#\w+, (\d+)\)", plan),
            )
        )

    assert count_partitions(100_000) > 9 * count_partitions(10_000)


def test_plays_of_known_users_are_filtered_before_shuffle(spark, tmp_path, large_scale):
    tables = {
        "activity": [(f"u{i}", "1", "s", "20240301") for i in range(2_000)],
        "song_artist": [("s", 1)],
        "model_users": [(i, f"u{i}") for i in range(1, 2_000)],
        "user_factors": [(i, [1.0] * 5) for i in range(1, 2_000)],
        "artist_factors": [(1, [1.0] * 5)],
    }
    sizes, original = [], training.play_counts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            training,
            "play_counts",
            lambda *a: sizes.append(a[0].count()) or original(*a),
        )
        actual = QUERIES["fold_in_new_users"](spark, datasets.write(tmp_path, tables))
    assert rows(actual.drop("features")) == [("u0", 1)] and sizes[0] < 200


def count_shuffles_with_columns(df, *columns: str) -> int:
    return sum(set(columns) <= schema.keys() for schema in get_hash_shuffle_schemas(df))


def test_stored_counts_build_and_merge_in_one_shuffle_each(
    spark, odd, large_scale, tmp_path
):
    inputs = Inputs(spark, odd)
    table = history.RESTATED_COUNTS
    counts = history.compute_count_deltas(inputs.activity, inputs.song_artist)[table]
    assert count_shuffles_with_columns(counts, "user_key", "artist_id") == 1
    pairs_sql = "complete_plays JOIN (SELECT DISTINCT * FROM credits) USING (song_id) GROUP BY ALL"
    expected = select(odd, f"SELECT user_key, artist_id, count(*) FROM {pairs_sql}")
    store = Store(spark, tmp_path)
    store.commit({table: counts})
    assert_same_rows(store.read(table), expected)
    store.commit(add={table: store.read(table)})
    users = store.read(table).selectExpr("user_key", "user_key AS user_id").distinct()
    merged = history.encode_restated_counts(store, materialize(users, "users"))
    assert count_shuffles_with_columns(merged, "user_key", "artist_id") == 1
    assert_same_rows(
        merged, [(artist, 2 * count, user) for user, artist, count in expected]
    )


def test_hot_user_counts_are_fully_aggregated_and_span_partitions(spark, large_scale):
    user_expr = "if(id % 10 > 0, 'hot', string(id)) AS user_key"
    plays_df = materialize(
        spark.range(4_000).selectExpr(user_expr, "id % 400 AS song_id"), "log"
    )
    credits = spark.range(400).selectExpr("id AS song_id", "id % 100 AS artist_id")
    counts = plays.count_by_artist(plays_df, credits).selectExpr(
        "*", "spark_partition_id()"
    )
    hot = [row for row in rows(counts) if row[0] == "hot"]
    assert sorted(row[1:3] for row in hot) == [
        (artist, 40) for artist in range(100) if artist % 10
    ]
    assert len({row[3] for row in hot}) > 3


def test_user_id_join_reuses_aggregation_shuffle(spark, odd, monkeypatch):
    inputs = Inputs(spark, odd)
    monkeypatch.setattr(training, "materialize", lambda df, _: df)
    with limits.shrunk(spark):
        users, pairs = training.encode_play_counts(inputs.activity, inputs.song_artist)
        assert count_shuffles_with_columns(pairs, "user_key", "artist_id") == 1
        actual = rows(pairs)
    key_by_id = dict(rows(users))
    expected = select(
        odd, "SELECT user_key, artist_id, count(*) FROM training_rows GROUP BY ALL"
    )
    assert_same_rows(
        [(key_by_id[user], artist, count) for artist, count, user in actual], expected
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_routing_is_skipped_when_artist_vectors_fit_in_memory(
    spark, monkeypatch, implicit
):
    columns = (
        "id div 3 AS user_id",
        "id * 7 % 20 AS artist_id",
        "1 + id % 4 AS play_cnt",
    )
    pairs = materialize(spark.range(300).selectExpr(*columns), "pairs")
    settings = ALSSettings(iterations=2, regularisation=0.1, implicit=implicit)
    expected = training.train_als(pairs, pairs, settings)
    # The limit fits the 20 artists' vectors, but not their normal equation terms.
    monkeypatch.setattr(least_squares, "MAX_HELD_TERMS", 300)
    monkeypatch.setattr(
        "earshot.operators.layouts._routes", lambda _: pytest.fail("routed")
    )
    actual = training.train_als(pairs, pairs, settings)
    assert_same_rows(actual.artist_factors, expected.artist_factors, tolerance=1e-6)
    assert_same_rows(actual.user_factors, expected.user_factors, tolerance=1e-6)


def test_pre_aggregated_rows_are_clustered_by_join_key(spark, large_scale, monkeypatch):
    columns = "nullif(string(id % 7), '0') AS key", "id AS who", "1 AS n"
    facts = spark.range(700, numPartitions=1).selectExpr(*columns)
    captured = []
    monkeypatch.setattr(
        skew, "join_skewed", lambda df, *_, **__: captured.extend(rows(df)) or df
    )
    skew.join_and_reduce(facts, facts.select("key"), "key", ["who"], "n")
    assert_same_rows(captured, facts)
    assert len(list(groupby(key for key, _, _ in captured))) == 7


def test_code_width_is_bounded_by_user_count(spark, large_scale):
    users = spark.range(1_000).selectExpr("string(id) AS user_key")
    user_codes = {
        code for code, in rows(codes.build_user_codes(users, users).encode(users))
    }
    assert len(user_codes) == 1_000 and 0 <= min(user_codes) and max(user_codes) < 2**24


def run_report_with_many_clickers(
    spark, folder, artists: int, separate_dictionaries: bool
) -> QueryRun:
    """Run the CTR report with only the notification-artist links small enough to broadcast."""
    keys = [f"user {i:04d}" for i in range(6_000)]
    tables = {
        "notification_clicks": [
            (n, key, "20240301") for key in keys for n in (1, 1, 2)
        ],
        "notification_artist": [(1, 0), (2, 0), (2, -1)],
        "model_users": list(enumerate(keys)),
        "user_factors": [(i, [1.0] * 5) for i in range(3_000)],
        "artist_factors": [(i, [1.0] * 5) for i in range(artists)],
    }
    inputs = Inputs(spark, datasets.write(folder, tables))
    model = load_model(spark, inputs.folder)
    links = inputs.notification_artist
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        with mock.patch("earshot.operators.sizing.MIN_TASK_BYTES", 100):
            run = QueryRun(
                notification_ctr(model, inputs.clicks, links, separate_dictionaries)
            )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(run.rows) == [(n, 0, 12_000, 6_000, 2.0) for n in (1, 2)]
    return run


def test_ctr_report_shuffles_clicks_once(spark, tmp_path):
    run = run_report_with_many_clickers(
        spark, tmp_path, artists=1, separate_dictionaries=False
    )
    assert run.times_shuffled("notification_clicks", least_rows=1_000) == 1


def test_ctr_report_shuffles_clicks_once_with_large_catalogue(spark, tmp_path):
    run = run_report_with_many_clickers(
        spark, tmp_path, artists=6_000, separate_dictionaries=True
    )
    assert run.times_shuffled("notification_clicks", least_rows=1_000) == 1
    assert run.rows_read("/facts-") == 0


def get_max_shuffle_partitions(df, *keys: str) -> int:
    """Return the largest partition count among the planned hash shuffles on `keys`."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    key_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return max(map(int, re.findall(rf"hashpartitioning\({key_pattern}(\d+)\)", plan)))


def test_staging_sorts_before_shuffle_and_scales_partitions(
    spark, large_scale, monkeypatch
):
    monkeypatch.setattr("earshot.operators.sizing.MAX_GROUPED_BYTES", 1_000)
    log = spark.range(2_000).selectExpr(
        "md5(string(id % 500)) user_key", "id % 10 song_id"
    )
    log = materialize(log, "log")
    credits = spark.range(10).selectExpr("id song_id", "id artist_id")
    users = materialize(build_user_dictionary(plays=log).drop("source"), "users")
    staged = staging.prepare_training(log, credits, users)
    assert (
        min(
            get_max_shuffle_partitions(staged, key, "_salt")
            for key in ("song_id", "user_key")
        )
        > 16
    )
    run = QueryRun(staged)
    assert len(run.rows) == 2_000 and run.stays_in_place("/log-", until="Sort")


def test_clicks_outside_learned_audiences_are_filtered_before_shuffle(
    spark, tmp_path, monkeypatch
):
    tables = {
        "activity": [("u0", "1", "s", "20240301")],
        "song_artist": [("s", 1)],
        "notification_clicks": [(7, f"u{i}", "20240301") for i in range(2_000)],
        "notification_artist": [(7, 1)],
    }
    sizes, original = [], targeting.clicked_pairs
    monkeypatch.setattr(
        targeting,
        "clicked_pairs",
        lambda *a: sizes.append(a[0].count()) or original(*a),
    )
    folder = datasets.write(tmp_path / "in", tables)
    settings = ALSSettings(iterations=1)
    actual = targeting.learn_audiences(spark, folder, tmp_path / "out", settings)
    assert rows(actual.select("artist_id", "user_key", "clicked")) == [(1, "u0", True)]
    assert sizes[0] < 200


def test_columnar_staging_files_are_sorted_by_user_id(spark, odd, tmp_path):
    staged = staging.prepare(spark, odd, tmp_path, columnar=True)
    parts = [pq.read_table(path) for path in tmp_path.glob("input/*.parquet")]
    assert sum(part.num_rows for part in parts) == staged.row_cnt > 0
    assert all((ids := part["user_id"].to_pylist()) == sorted(ids) for part in parts)
