"""Key lookups never shuffle the stored table, and avoid a full scan for small key sets."""

import pytest

from earshot.plans.deliveries import jobs, tables
from earshot.sources import lookups, zones
from earshot.sources.lookups import find_new_rows, rows_around, stored_rows
from earshot.sources.scratch import materialize
from earshot.sources.store import Store, Table
from earshot.streaming import plays
from earshot.streaming.sinks import TriggerConfig, await_all
from tests import datasets
from tests.compare import assert_same_rows
from tests.metrics import QueryRun

BUCKETED_TABLE = Table("counts", tables.make_sum_merger("key"), bucket_by=("key",))
SORTED_TABLE = Table("counts", sort_by=("key", "n"))


def make_counts_df(spark, *range_args: int):
    return materialize(
        spark.range(*range_args).selectExpr("concat('k', id) AS key", "1L AS n"),
        "counts",
    )


def test_multi_part_bucketed_table_is_joined_without_shuffle(
    spark, large_scale, tmp_path
):
    folder = tmp_path / "it's a store"
    Store(spark, folder).commit({BUCKETED_TABLE: make_counts_df(spark, 3_000)})
    Store(spark, folder).commit(
        add={BUCKETED_TABLE: make_counts_df(spark, 2_000, 4_000)}
    )
    # Simulate a later run: a new session with a different number of shuffle partitions.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "37")
    store = Store(session, folder)
    keys = make_counts_df(session, 2_500, 4_500)
    existing = QueryRun(stored_rows(store, BUCKETED_TABLE, keys))
    new = QueryRun(find_new_rows(store, BUCKETED_TABLE, keys))
    assert_same_rows(
        existing.rows, [(f"k{i}", 1 + (i < 3_000)) for i in range(2_500, 4_000)]
    )
    assert_same_rows(new.rows, [(f"k{i}", 1) for i in range(4_000, 4_500)])
    assert existing.stays_in_place("/data/") and new.stays_in_place("/data/")
    assert not [
        table for table in session.catalog.listTables() if "earshot" in table.name
    ]


def test_small_lookup_prunes_buckets_and_pages(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit({BUCKETED_TABLE: make_counts_df(spark, 400_000)})
    run = QueryRun(
        stored_rows(store, BUCKETED_TABLE, make_counts_df(spark, 5, 400_000, 133_333))
    )
    # Each matching bucket is searched for every key, hence up to 3 x 3 pages.
    assert len(run.rows) == 3 and run.rows_read("/data/") <= 3 * 3 * zones.ROWS_PER_PAGE


def test_lookup_supports_table_created_without_bucketing(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit({Table("counts"): make_counts_df(spark, 3)})
    store.commit(add={BUCKETED_TABLE: make_counts_df(spark, 2, 4)})
    assert_same_rows(
        stored_rows(store, BUCKETED_TABLE, make_counts_df(spark, 2, 9)),
        [("k2", 2), ("k3", 1)],
    )


@pytest.mark.parametrize("listed", [200, 0], ids=["listed keys", "joined keys"])
def test_sorted_table_lookup_prunes_files(
    spark, large_scale, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr(zones, "ROWS_PER_FILE", 100)
    monkeypatch.setattr(lookups, "MAX_LISTED_KEYS", listed)
    # One hot key has a third of the rows, and two keys sort differently in UTF-16 and UTF-8.
    keys = [
        *datasets.EDGE_CASE_KEYS,
        *(f"k{i}" for i in range(4_000)),
        *["hot"] * 2_000,
    ]
    df = spark.createDataFrame(
        [(key, n) for n, key in enumerate(keys)], "key string, n long"
    )
    store = Store(spark, tmp_path)
    store.commit({SORTED_TABLE: df.filter("n % 2 = 0")})
    store.commit(add={SORTED_TABLE: df.filter("n % 2 = 1")})
    for lookup_keys, max_rows_read in (
        (datasets.EDGE_CASE_KEYS, 1_000),
        (["hot", "absent"], 2_400),
        ([], 0),
    ):
        lookup_df = spark.createDataFrame(
            [(key,) for key in [*lookup_keys, None]], "key string"
        )
        run = QueryRun(rows_around(store, SORTED_TABLE, lookup_df))
        expected = [(key, n) for n, key in enumerate(keys) if key in lookup_keys]
        assert_same_rows([row for row in run.rows if row[0] in lookup_keys], expected)
        assert run.rows_read("/data/") <= max_rows_read


@pytest.mark.parametrize("job", ["report", "ids", "vectors"])
def test_job_lookups_do_not_shuffle_stored_tables(
    spark, odd, tmp_path, monkeypatch, job
):
    runs = []

    def stored_rows_spy(*args):
        runs.append(QueryRun(stored_rows(*args)))
        return stored_rows(*args)

    for module in (lookups, plays):
        monkeypatch.setattr(module, "stored_rows", stored_rows_spy)
    if job == "report":
        jobs.refresh_report(spark, odd, odd, odd, tmp_path)
    else:
        folder = datasets.write_csv_folders(tmp_path / "in", {"newmetadata": ["s,29"]})
        for name in ("first.csv", "second.csv"):
            datasets.write_csv_folders(
                tmp_path / "in", {"activity": ["newcomer,1,s,d"]}, name
            )
        start_stream = (
            plays.assign_user_ids if job == "ids" else plays.update_user_vectors
        )
        await_all(
            start_stream(
                spark, folder, odd, tmp_path / "out", TriggerConfig(max_files=1)
            )
        )
    assert runs[-1].rows and runs[-1].stays_in_place("/data/")
