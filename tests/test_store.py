"""Test the table store, model persistence and scratch storage."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.mllib.recommendation import ALS
from pyspark.sql import functions as F

from earshot.concurrency import map_concurrently
from earshot.model import FactorModel, ALSSettings
from earshot.operators.scoring import score_pairs
from earshot.plans.deliveries.tables import make_sum_merger
from earshot.sources import scratch
from earshot.sources.models import (
    validate_model,
    load_model,
    read_mllib_model,
    save_model,
)
from earshot.sources.store import Store, Table
from tests.compare import assert_same_rows, rows, select

COUNTS_TABLE = Table("counts", make_sum_merger("key"))
NOTES_TABLE = Table("notes")


def inject_failure(df):
    """Return `df` with a filter that raises an error when evaluated."""
    return df.filter(F.raise_error("stopped midway").isNull())


@pytest.fixture
def model(spark) -> FactorModel:
    return FactorModel(
        spark.createDataFrame(
            [(2**40, "a, b"), (1, "c")], "user_id bigint, user_key string"
        ),
        spark.createDataFrame(
            [(2**40, [1.0, 0.5])], "user_id bigint, features array<float>"
        ),
        spark.createDataFrame(
            [(-3, [2.0, 4.0])], "artist_id bigint, features array<float>"
        ),
        ALSSettings(rank=2),
    )


def test_appended_deltas_are_merged_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("earshot.sources.store.FOLD_WIDTH", 2)
    for i in range(8):
        delta_df = spark.range(1).select(F.lit(i % 2).alias("key"), F.col("id") + i)
        Store(spark, tmp_path).commit(add={COUNTS_TABLE: delta_df.toDF("key", "n")})
    store = Store(spark, tmp_path)
    assert_same_rows(store.read(COUNTS_TABLE), [(0, 12), (1, 16)])
    manifest = json.loads(max((tmp_path / "commits").glob("*.json")).read_text())
    assert len(manifest["tables"]["counts"]["parts"]) == 4
    assert len(store.unused_folders()) == 4


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    initial_tables = {COUNTS_TABLE: spark.range(1), NOTES_TABLE: spark.range(1)}
    Store(spark, tmp_path).commit(initial_tables, properties={"a": 1})
    with pytest.raises(SparkRuntimeException):
        changes = {
            COUNTS_TABLE: spark.range(5),
            NOTES_TABLE: inject_failure(spark.range(5)),
        }
        Store(spark, tmp_path).commit(changes, properties={"a": 2})
    store = Store(spark, tmp_path)
    assert (rows(store.read(COUNTS_TABLE)), rows(store.read(NOTES_TABLE))) == (
        [(0,)],
        [(0,)],
    )
    assert store.properties == {"a": 1}


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit({NOTES_TABLE: spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.commit({NOTES_TABLE: spark.range(2)})
    assert Store(spark, tmp_path).read(NOTES_TABLE).count() == 1


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_model(model, tmp_path)
    loaded = load_model(spark, tmp_path)
    assert loaded.settings == model.settings
    for table in ("users", "user_factors", "artist_factors"):
        assert getattr(loaded, table).schema == getattr(model, table).schema
        assert_same_rows(getattr(loaded, table), getattr(model, table), tolerance=0)


def test_replacing_saved_model_requires_overwrite(spark, model, tmp_path):
    save_model(model, tmp_path)
    new_model = replace(model, users=model.users.limit(1))
    with pytest.raises(FileExistsError):
        save_model(new_model, tmp_path)
    assert load_model(spark, tmp_path).users.count() == 2
    assert save_model(new_model, tmp_path, overwrite=True).users.count() == 1


def test_partially_saved_model_is_not_loaded(spark, model, tmp_path):
    with pytest.raises(SparkRuntimeException):
        save_model(
            replace(model, artist_factors=inject_failure(model.artist_factors)),
            tmp_path,
        )
    with pytest.raises(FileNotFoundError, match="no complete model"):
        load_model(spark, tmp_path)
    assert save_model(model, tmp_path).artist_factors.count() == 1


def test_validate_model_reports_all_errors(model):
    validate_model(model)
    short_df = model.user_factors.withColumn("features", F.slice("features", 1, 1))
    nan_df = model.artist_factors.withColumn(
        "features", F.array(F.lit(0.0), F.lit(float("nan")))
    )
    with pytest.raises(ValueError) as exc_info:
        validate_model(
            FactorModel(
                model.users.union(model.users), short_df, nan_df, model.settings
            )
        )
    for message in (
        "user_id is null or repeated",
        "user_key is",
        "user vector",
        "artist vector",
    ):
        assert message in str(exc_info.value)


def test_imported_mllib_model_matches_mllib_predictions(spark, tmp_path):
    ratings = spark.sparkContext.parallelize(
        [(0, 10, 1.0), (0, 20, 3.0), (1, 10, 2.0)], 1
    )
    mllib_model = ALS.train(ratings, rank=3, iterations=2, blocks=1, seed=1)
    mllib_model.save(spark.sparkContext, str(tmp_path / "old"))
    users = spark.createDataFrame(
        [(0, "a"), (1, "b")], "user_id bigint, user_key string"
    )
    model = read_mllib_model(spark, tmp_path / "old", users)
    pairs = spark.createDataFrame([("b", 20)], "user_key string, artist_id bigint")
    assert score_pairs(model, pairs).first().score == pytest.approx(
        mllib_model.predict(1, 20)
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_run_folders", {})
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default: str(tmp_path)
    )
    path = scratch.scratch_path(spark, "anything")
    assert Path(path.removeprefix("file:")).is_relative_to(tmp_path)


def test_short_lived_scratch_files_are_deleted_on_exit(spark):
    def write(name: str) -> Path:
        return Path(
            scratch.materialize(spark.range(1), name)
            .inputFiles()[0]
            .removeprefix("file:")
        )

    retained_path = write("lasting")
    with scratch.short_lived(spark):
        temp_paths = [
            write("passing"),
            *map_concurrently(spark, write, ["in-a-thread"]),
        ]
        assert all(path.exists() for path in temp_paths)
    assert retained_path.exists() and not any(path.exists() for path in temp_paths)


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_run_folders", {})
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "anything")
