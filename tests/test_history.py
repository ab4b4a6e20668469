"""Nightly loads are incremental, and play retention keeps all stored tables consistent."""

from pathlib import Path

import pytest

from earshot.plans.deliveries import history, nightly
from earshot.plans.deliveries.retention import retire_old_plays
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.store import Store, Table
from tests import datasets
from tests.compare import assert_matches_sql, assert_same_rows, rows, select
from tests.limits import fail_at_commit
from tests.metrics import QueryRun


def corrupt_parquet_files(paths) -> None:
    """Overwrite Parquet files with invalid bytes so that any read of them fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_bytes(b"unreadable")


def assert_aggregates_consistent(store: Store) -> None:
    recomputed = history.compute_count_deltas(
        store.read(history.PLAYS), store.read(history.CREDITS)
    )
    for table, expected in recomputed.items():
        assert_same_rows(store.read(table), expected)


def test_restating_one_song_scans_small_fraction_of_stored_counts(
    spark, sample, tmp_path
):
    store = Store(spark, tmp_path)
    store.commit(history.build_initial_tables(store, Inputs(spark, sample)))
    songs_sql = "SELECT song_id FROM training_rows GROUP BY 1 ORDER BY count(*) DESC, 1"
    (song_id,) = select(sample, songs_sql)[30]
    other_credits = [row for row in select(sample, "FROM credits") if row[0] != song_id]
    schema = "song_id string, artist_id bigint"
    stored_count = store.read(history.SONG_PLAYS).count()
    run = QueryRun(
        history.restatement(
            store, spark.createDataFrame([*other_credits, (song_id, -1)], schema)
        )
    )
    plays_sql = f"FROM complete_plays WHERE song_id = '{song_id}' GROUP BY user_key"
    expected = select(sample, f"SELECT user_key, -1, count(*) {plays_sql}")
    assert_same_rows([row for row in run.rows if row[2] > 0], expected)
    assert 0 < run.rows_read("/data/song_plays") < 0.15 * stored_count
    assert run.rows_read("/data/activity") == 0
    noop_run = QueryRun(
        history.restatement(store, spark.createDataFrame(other_credits, schema))
    )
    assert noop_run.rows == [] and noop_run.rows_read("/data/song_plays") == 0


def test_updating_and_reverting_credits_does_not_read_stored_plays(spark, tmp_path):
    initial_data = {
        "activity": [("u", "1", "s", "20240301"), ("v", None, "s", None)] * 2
    }
    inputs = datasets.write(tmp_path / "in", initial_data)
    output = tmp_path / "out"
    settings = nightly.ALSSettings(iterations=1)
    for night, artist in enumerate([2, 3, 2]):
        lines = {"newmetadata": [f"s,{artist}"], "activity": ["v,1,s,20240329"]}
        delivery = datasets.write_csv_folders(tmp_path / "landing", lines)
        totals = nightly.apply_delivery(
            spark, inputs, delivery, output, settings, f"night {night}"
        )
        assert rows(totals) == [(artist, 3, 2, 0, 0)]
        corrupt_parquet_files(output.glob("store/data/activity-*/*/*.parquet"))
    assert_same_rows(load_model(spark, output / "model").users, [(0, "v"), (1, "u")])


def test_retention_recovers_from_interruption_and_is_idempotent(spark, odd, tmp_path):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        fail_at_commit(patch, 2)
        retire_old_plays(spark, odd, tmp_path, "2024-03-29")
    store = Store(spark, tmp_path / history.STORE_FOLDER)
    assert_same_rows(
        store.read(history.PLAYS).drop("play_day"), select(odd, "FROM activity")
    )
    assert_aggregates_consistent(store)

    first_result = retire_old_plays(spark, odd, tmp_path, "2024-03-29")
    assert_matches_sql(first_result, "retire_old_plays", odd)
    rerun_result = retire_old_plays(
        spark, odd, tmp_path, "2024-03-30", retention_days=22
    )
    assert_same_rows(rerun_result, [(*row[:3], 0) for row in rows(first_result)])
    store = Store(spark, tmp_path / history.STORE_FOLDER)
    expired_days = {"15821010", "19700101", *(f"2024030{day}" for day in range(1, 8))}
    retained_plays = [
        play for play in select(odd, "FROM activity") if play[3] not in expired_days
    ]
    assert_same_rows(store.read(history.PLAYS).drop("play_day"), retained_plays)
    assert_aggregates_consistent(store)
    unused = {Path(folder).name for folder in store.unused_folders()}
    assert {name for name in unused if "=" in name} == {
        f"play_day={day}" for day in expired_days
    }
    assert store.version == 2


def test_next_run_expires_late_plays_without_reading_retained_partitions(
    spark, tmp_path
):
    activity = [("u", "1", "s", day) for day in ("20240301", "20240320")]
    inputs = datasets.write(
        tmp_path / "in", {"activity": activity, "song_artist": [("s", 1)]}
    )
    output = tmp_path / "out"
    assert rows(retire_old_plays(spark, inputs, output, "2024-03-29")) == [
        ("u", 1, 1, 1)
    ]
    late_data = {
        "activity": ["u,1,s,20240301", "w,1,s,20240302"],
        "newmetadata": ["s,2"],
    }
    delivery = datasets.write_csv_folders(tmp_path / "late", late_data)
    totals = nightly.apply_delivery(
        spark, inputs, delivery, output, nightly.ALSSettings(iterations=1)
    )
    assert rows(totals) == [(2, 3, 2, 0, 0)]
    corrupt_parquet_files(
        output.glob("store/data/activity-*/play_day=20240320/*.parquet")
    )
    assert rows(retire_old_plays(spark, inputs, output, "2024-03-29")) == [
        ("u", 2, 1, 1)
    ]


def test_compaction_does_not_restore_expired_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("earshot.sources.store.FOLD_WIDTH", 2)
    store = Store(spark, tmp_path)
    table = Table("log", partition_by="day")

    def append_batch(batch_id: int) -> None:
        records = [(batch_id, day) for day in ("01", "09", None)]
        store.commit(add={table: spark.createDataFrame(records, "n int, day string")})

    append_batch(0)
    append_batch(1)
    store.commit(keep_from={table: "05"})
    store.commit(keep_from={table: "00"})
    append_batch(2)
    expected = [(n, day) for n in range(3) for day in ("09", None)]
    assert_same_rows(Store(spark, tmp_path).read(table), [*expected, (2, "01")])
