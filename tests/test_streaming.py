"""Test that streaming results are invariant to batching, arrival order, restarts and replays."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earshot.plans.deliveries import tables
from earshot.sources.store import Store
from earshot.streaming import clicks, conversions, plays, queries, sends
from earshot.streaming.sinks import TriggerConfig, await_all
from tests import datasets
from tests.compare import assert_same_rows, rows, select

LOG_FEEDS = ("activity", "notification_clicks", "notification_sends")
ONE_FILE_PER_BATCH = TriggerConfig(max_files=1)

# Job name -> (function, whether it takes a model directory, output table or None for plain Parquet).
STREAMING_JOBS = {
    "stream_play_counts": (plays.count_plays, False, tables.PLAY_COUNTS),
    "stream_hourly_artist_plays": (plays.count_hourly_plays, False, plays.HOURLY_PLAYS),
    "stream_distinct_clicks": (clicks.pass_distinct_clicks, False, None),
    "stream_notification_ctr": (clicks.publish_report, True, tables.REPORT),
    "stream_score_clicks": (clicks.score_clicks, True, clicks.SCORED_CLICKS),
    "stream_clicks_followed_by_plays": (
        conversions.match_clicks_to_plays,
        False,
        conversions.MATCHES,
    ),
    "stream_pushed_ctr": (sends.publish_pushed_ctr, False, sends.PUSHED_CTR),
    "stream_user_vectors": (plays.update_user_vectors, True, plays.USER_VECTORS),
    "stream_user_ids": (plays.assign_user_ids, True, tables.USERS),
}


def uncommit_last_batch(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Run each job on two of the four files per log feed, then restart it with all four.

    Return the path to a static copy of the partial input, and the partial and final
    results keyed by job name.
    """
    root = tmp_path_factory.mktemp("streams")
    input_tables = datasets.generate_edge_case_tables()
    input_dir = Path(datasets.write(root / "live", input_tables))
    datasets.write(
        root / "half",
        {**input_tables, **{feed: input_tables[feed][::2] for feed in LOG_FEEDS}},
    )
    for feed in LOG_FEEDS:
        (input_dir / f"{feed}.parquet").unlink()
        (input_dir / f"{feed}.parquet").mkdir()

    def write_input_files(*file_indices: int) -> None:
        for feed in LOG_FEEDS:
            for file_index in file_indices:
                path = input_dir / f"{feed}.parquet" / f"{file_index}.parquet"
                pq.write_table(
                    datasets.table(feed, input_tables[feed][file_index::4]), path
                )
                # Give the files that arrive later much older modification times.
                os.utime(path, (0, 1_700_000_000 - file_index % 2 * 10**8))

    def run_job(name: str):
        job, takes_model, table = STREAMING_JOBS[name]
        output_dir = root / name
        await_all(
            job(
                spark,
                input_dir,
                *[input_dir] * takes_model,
                output_dir,
                ONE_FILE_PER_BATCH,
            )
        )
        uncommit_last_batch(output_dir)
        result_df = (
            Store(spark, output_dir).read(table)
            if table
            else spark.read.parquet(str(output_dir))
        )
        return spark.createDataFrame(result_df.collect(), result_df.schema)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr("earshot.sources.store.FOLD_WIDTH", 2)
        write_input_files(0, 2)
        partial_results = dict(zip(STREAMING_JOBS, pool.map(run_job, STREAMING_JOBS)))
        write_input_files(1, 3)
        final_results = dict(zip(STREAMING_JOBS, pool.map(run_job, STREAMING_JOBS)))
    return str(root / "half"), partial_results, final_results


def test_incremental_user_vectors_match_single_batch(spark, runs, odd):
    incremental_df = runs[2]["stream_user_vectors"].drop("terms")
    assert_same_rows(incremental_df, queries.stream_user_vectors(spark, odd))


def test_skewed_song_key_is_split_within_batch(spark, large_scale, tmp_path, caplog):
    activity = [
        (f"u{i}", "1", "hit" if i % 3 == 0 else f"s{i}", "d") for i in range(3000)
    ]
    input_tables = {
        "activity": activity,
        "song_artist": [("hit", 1)],
        "artist_factors": [(1, [1.0])],
    }
    input_dir = datasets.write(tmp_path / "in", input_tables)
    with caplog.at_level("INFO", "earshot.operators.skew"):
        await_all(
            plays.update_user_vectors(spark, input_dir, input_dir, tmp_path / "out")
        )
    assert max(r.args[2] for r in caplog.records if r.args[1:2] == ("song_id",)) >= 32
    assert Store(spark, tmp_path / "out").read(plays.USER_VECTORS).count() == 1000


def test_stream_deletes_its_superseded_directories(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr("earshot.streaming.sinks.GRACE_BATCHES", 1)
    datasets.write_csv_folders(tmp_path / "in", {"notification_actor": ["1,29"]})
    for i in range(4):
        feeds = {"notification_clicks": [f"1,user-{i},"]}
        datasets.write_csv_folders(tmp_path / "in", feeds, f"{i}.csv")
    (tmp_path / "out" / "data" / "foreign").mkdir(parents=True)
    await_all(
        clicks.publish_report(
            spark, tmp_path / "in", odd, tmp_path / "out", ONE_FILE_PER_BATCH
        )
    )
    store = Store(spark, tmp_path / "out")
    unused_prefixes = [
        Path(folder).name.split("-")[0] for folder in store.unused_folders()
    ]
    assert unused_prefixes == ["artist_sizes", "foreign", "report"]
    assert store.read(tables.ARTIST_SIZES).first().clicked_cnt == 4


def test_user_ids_are_consecutive_and_stable(spark, runs, odd):
    _, partial_results, final_results = runs
    assert set(rows(partial_results["stream_user_ids"])) <= set(
        rows(final_results["stream_user_ids"])
    )
    existing_users = select(odd, "SELECT user_key, user_id FROM model_users")
    new_keys = select(
        odd, "SELECT user_key FROM play_keys ANTI JOIN model_users USING (user_key)"
    )
    first_new_id = max(user_id for _, user_id in existing_users) + 1
    incremental_users = [
        (k, i, source != tables.SAVED_SOURCE)
        for k, i, source in rows(final_results["stream_user_ids"])
    ]
    for users in (incremental_users, rows(queries.stream_user_ids(spark, odd))):
        assert_same_rows([user[:2] for user in users if not user[2]], existing_users)
        assert_same_rows([user[:1] for user in users if user[2]], new_keys)
        new_ids = sorted(user_id for _, user_id, is_new in users if is_new)
        assert new_ids == list(range(first_new_id, first_new_id + len(new_keys)))


def test_uses_rocksdb_state_store_without_changing_session_config(spark, odd, tmp_path):
    query = clicks.pass_distinct_clicks(spark, odd, tmp_path)
    await_all(query)
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_store_with_missing_checkpoint_raises(spark, odd, tmp_path):
    Store(spark, tmp_path).commit(properties={"batch_id": 0})
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        plays.count_plays(spark, odd, tmp_path)


def test_clicks_are_deduplicated_before_stateful_operator(spark, tmp_path):
    feeds = {
        "notification_clicks": ["1,u,20240301"] * 50_000,
        "notification_actor": ["1,7"],
    }
    input_dir = datasets.write_csv_folders(tmp_path / "in", feeds)
    query = clicks.pass_distinct_clicks(spark, input_dir, tmp_path / "out")
    await_all(query)
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [(1, "u", 7)]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_plays_match_clicks_regardless_of_arrival_order(spark, tmp_path):
    def run_batch(
        filename: str, activity_lines: list[str], click_lines: list[str]
    ) -> list[tuple]:
        feeds = {"activity": activity_lines, "notification_clicks": click_lines}
        datasets.write_csv_folders(tmp_path / "in", feeds, filename)
        await_all(
            conversions.match_clicks_to_plays(spark, tmp_path / "in", tmp_path / "out")
        )
        matches_df = Store(spark, tmp_path / "out").read(conversions.MATCHES)
        return sorted(rows(matches_df.select("user_key", "first_played_at")))

    static_tables = {"newmetadata": ["s,7"], "notification_actor": ["1,7"]}
    datasets.write_csv_folders(tmp_path / "in", static_tables)
    day = 86_400
    assert (
        run_batch("1.csv", [f"a,{3 * day - 1},s,", f"c,{3 * day},s,"], ["1,b,19700102"])
        == []
    )
    second_result = run_batch(
        "2.csv",
        [f"b,{2 * day},s,", f"c,{day - 1},s,"],
        ["1,a,19700102", "1,c,19700102"],
    )
    assert second_result == [("a", 3 * day - 1), ("b", 2 * day)]
    assert run_batch("3.csv", [f"a,{day},s,", f"b,{2 * day + 1},s,"], []) == [
        ("a", day),
        ("b", 2 * day),
    ]


def test_batch_prunes_unrelated_day_partitions(spark, tmp_path):
    day, output_dir = 86_400, tmp_path / "out"
    first_batch = {
        "newmetadata": ["s,7"],
        "notification_actor": ["1,7"],
        "activity": [f"a,{day},s,", f"a,{50 * day},s,"],
        "notification_clicks": ["1,b,19700220"],
    }
    input_dir = datasets.write_csv_folders(tmp_path / "in", first_batch)
    await_all(conversions.match_clicks_to_plays(spark, input_dir, output_dir))
    # Corrupt the day=50 partitions so that any attempt to read them fails.
    corrupted_files = list(output_dir.glob("data/*/day=50/*.parquet"))
    for path in corrupted_files:
        path.write_bytes(b"unreadable")
    second_batch = {
        "activity": [f"c,{day},s,"],
        "notification_clicks": ["1,a,19700102"],
    }
    datasets.write_csv_folders(tmp_path / "in", second_batch, "second.csv")
    await_all(conversions.match_clicks_to_plays(spark, input_dir, output_dir))
    matches_df = (
        Store(spark, output_dir)
        .read(conversions.MATCHES)
        .select("user_key", "first_played_at")
    )
    assert len(corrupted_files) == 2 and rows(matches_df) == [("a", day)]


def test_files_are_ingested_exactly_once_and_partitioned_by_day(spark, tmp_path):
    landing_dir = tmp_path / "activity"
    output_dir = tmp_path / "out"
    # Synthetic records: one valid, one with an invalid timestamp and date, two with missing fields.
    lines = ["u,1711700000,s,20240329", "u,n/a,s,20240230", "u,1,,20240329", ""]
    for name in ("a.csv", "b.csv"):
        datasets.write_csv_folders(tmp_path, {"activity": lines}, name)
        await_all(plays.ingest_activity(spark, landing_dir, output_dir))
        uncommit_last_batch(output_dir)
    expected = [("u", 1711700000, "s", date(2024, 3, 29)), ("u", None, "s", None)]
    assert_same_rows(plays.read_ingested(spark, output_dir), expected * 2)
    assert (output_dir / "status=accepted" / "play_day=2024-03-29").is_dir()
    rejected_df = plays.read_rejected(spark, output_dir)
    assert_same_rows(
        rejected_df, [(name, line) for name in ("a.csv", "b.csv") for line in lines[2:]]
    )
