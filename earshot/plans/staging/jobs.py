"""The three steps of the staged job. The staging folder is their only shared state."""

import json
import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.model import ALSSettings
from earshot.operators.clicks import evaluation_rows
from earshot.operators.codes import build_user_codes
from earshot.operators.dictionary import (
    extend_dictionary,
    encode_users,
    build_user_dictionary,
)
from earshot.operators.plays import drop_incomplete, join_plays_to_artists
from earshot.operators.reports import build_cluster_report
from earshot.operators.training import materialize_model, train_als
from earshot.plans.campaign.jobs import write_ctr_report
from earshot.sources import files
from earshot.sources.inputs import Inputs
from earshot.sources.outputs import read_csv, write_csv
from earshot.sources.scratch import frees_scratch, materialize
from earshot.sources.store import Store, Table

logger = logging.getLogger(__name__)

TRAINING_MODE = "1"
STAGED_SETTINGS = ALSSettings(rating=10.0)

# Subfolders of the staging folder, and the schemas of the two tables in file column order.
TRAINING_FOLDER = "input"
EVALUATION_FOLDER = "output"
DICTIONARY_FOLDER = "dictionary"
_TRAINING_SCHEMA = "song_id string not null, user_id bigint, user_key string not null, artist_id bigint"
_EVALUATION_SCHEMA = (
    "notification_id bigint, user_id bigint, user_key string not null, artist_id bigint"
)
_USERS = Table("users")
# Marker file, written last. Records a staged table's format and the dictionary behind its user ids.
_MARKER_FILE = "_STAGED.json"
_SEPARATE_NUMBERING = "separate"


class StagedTable(NamedTuple):
    """A staged table read back from storage, with its row count."""

    rows: DataFrame
    row_cnt: int


class _StagingMarker(NamedTuple):
    columnar: bool
    numbering: str


@frees_scratch
def prepare(
    spark: SparkSession,
    input_folder: str,
    staging_folder: str,
    mode: str | int = TRAINING_MODE,
    separate_dictionaries: bool = False,
    columnar: bool = False,
) -> StagedTable:
    """Stage the training table in mode 1, and the evaluation table in any other mode.

    Tables are written as headerless CSV, or as Parquet if `columnar` is set. Parquet files are
    splittable and let the last step read only the two id columns. The two tables may use different
    formats.

    With `separate_dictionaries`, the evaluation table assigns clicker ids independently, so the
    last step treats the most active clicker as the most active listener. This needs no stored
    dictionary, but is only useful for reconciling with legacy reports produced the same way.
    """
    inputs = Inputs(spark, input_folder)
    if str(mode) == TRAINING_MODE:
        return stage_training(inputs, staging_folder, columnar)
    return stage_evaluation(inputs, staging_folder, separate_dictionaries, columnar)


def stage_dictionary(inputs: Inputs, staging_folder: str) -> DataFrame:
    """Build and store the play log's user dictionary, so that the next step uses the same ids."""
    store = _open_dictionary_store(inputs.spark, staging_folder)
    users = build_user_dictionary(plays=inputs.activity).drop("source")
    store.commit({_USERS: users}, properties={"numbering": uuid.uuid4().hex})
    return store.read(_USERS)


def stage_training(
    inputs: Inputs, staging_folder: str, columnar: bool = False
) -> StagedTable:
    """Step 1: write the user dictionary and one row per play and credited artist."""
    users = stage_dictionary(inputs, staging_folder)
    df = prepare_training(inputs.activity, inputs.song_artist, users)
    marker = _StagingMarker(
        columnar,
        _get_numbering_id(_open_dictionary_store(inputs.spark, staging_folder)),
    )
    return _write_staged(
        df, files.join_path(staging_folder, TRAINING_FOLDER), _TRAINING_SCHEMA, marker
    )


def stage_evaluation(
    inputs: Inputs,
    staging_folder: str,
    separate_dictionaries: bool = False,
    columnar: bool = False,
) -> StagedTable:
    """Step 2: write one row per click and artist of the clicked notification."""
    store = _open_dictionary_store(inputs.spark, staging_folder)
    listener_dictionary = None if separate_dictionaries else store.read(_USERS)
    df = prepare_evaluation(
        inputs.clicks, inputs.notification_artist, listener_dictionary
    )
    marker = _StagingMarker(
        columnar,
        _SEPARATE_NUMBERING if separate_dictionaries else _get_numbering_id(store),
    )
    return _write_staged(
        df,
        files.join_path(staging_folder, EVALUATION_FOLDER),
        _EVALUATION_SCHEMA,
        marker,
    )


@frees_scratch
def report_clusters(
    spark: SparkSession,
    staging_folder: str,
    output_folder: str,
    settings: ALSSettings = STAGED_SETTINGS,
) -> DataFrame:
    """Step 3: train on the staged tables, then write and return the per-cluster report.

    Clickers are joined on user_id. If step 1 was rerun after the clicks were staged and reassigned
    the ids, user_key is the join key instead.
    """
    folders = (
        files.join_path(staging_folder, name)
        for name in (TRAINING_FOLDER, EVALUATION_FOLDER)
    )
    training_numbering, evaluation_numbering = (
        _read_marker(spark, folder).numbering for folder in folders
    )
    join_on_id = evaluation_numbering in (training_numbering, _SEPARATE_NUMBERING)
    training = read_staged_training(spark, staging_folder)
    pairs = training.groupBy("user_id", "artist_id").agg(F.count("*").alias("play_cnt"))
    users = training.select("user_id", "user_key").distinct()
    model = materialize_model(
        train_als(users, materialize(pairs, "play-counts"), settings)
    )
    evaluation = read_staged_evaluation(spark, staging_folder)
    report = build_cluster_report(
        model, evaluation, "user_id" if join_on_id else "user_key"
    )
    return write_ctr_report(report, output_folder)


def prepare_training(
    activity: DataFrame, song_artist: DataFrame, users: DataFrame
) -> DataFrame:
    """Return (song_id, user_id, user_key, artist_id), keeping duplicates and plays without times.

    `users` must be a materialized dictionary of all users in `activity`.
    """
    user_codes = build_user_codes(users, song_artist, distinct=True)
    plays = user_codes.encode(
        drop_incomplete(activity, need_times=False).select("user_key", "song_id")
    )
    log = None if "row_cnt" in users.columns else plays
    return encode_users(
        join_plays_to_artists(plays, song_artist), users, log, user_codes
    )


def prepare_evaluation(
    clicks: DataFrame,
    notification_artist: DataFrame,
    listener_dictionary: DataFrame | None,
) -> DataFrame:
    """Return (notification_id, user_id, user_key, artist_id), keeping duplicates.

    Click-only users get ids after those in `listener_dictionary`, so their clicks are counted but
    their ids never collide with a user in the model. Without a dictionary, ids start at 0.
    """
    df = evaluation_rows(clicks, notification_artist)
    if listener_dictionary is None:
        return encode_users(df, build_user_dictionary(clicks=clicks))
    return encode_users(df, extend_dictionary(listener_dictionary, clicks), log=clicks)


def read_staged_training(spark: SparkSession, staging_folder: str) -> DataFrame:
    """Read the training table written by step 1, applying its schema."""
    return _read_staged(
        spark, files.join_path(staging_folder, TRAINING_FOLDER), _TRAINING_SCHEMA
    )


def read_staged_evaluation(spark: SparkSession, staging_folder: str) -> DataFrame:
    """Read the evaluation table written by step 2, applying its schema."""
    return _read_staged(
        spark, files.join_path(staging_folder, EVALUATION_FOLDER), _EVALUATION_SCHEMA
    )


def _open_dictionary_store(spark: SparkSession, staging_folder: str) -> Store:
    return Store(spark, files.join_path(staging_folder, DICTIONARY_FOLDER))


def _get_numbering_id(store: Store) -> str:
    return store.properties.get("numbering", str(store.version))


def _write_staged(
    df: DataFrame, path: str, schema_ddl: str, marker: _StagingMarker
) -> StagedTable:
    spark = df.sparkSession
    schema = StructType.fromDDL(schema_ddl)
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("row_cnt"))
    if marker.columnar:
        # user_key dominates the row size, and sorting lets Parquet run-length encode it.
        sorted_df = observed_df.select(*schema.names).sortWithinPartitions(
            "user_id", "artist_id"
        )
        sorted_df.write.mode("overwrite").parquet(path)
    else:
        write_csv(observed_df, path, schema)
    files.create_text(
        spark, files.join_path(path, _MARKER_FILE), json.dumps(marker._asdict())
    )
    row_cnt = observation.get["row_cnt"]
    logger.info("staged %d rows in %s", row_cnt, path)
    return StagedTable(_read_staged(spark, path, schema_ddl), row_cnt)


def _read_marker(spark: SparkSession, path: str) -> _StagingMarker:
    if not files.exists(spark, files.join_path(path, _MARKER_FILE)):
        raise FileNotFoundError(f"{path} holds no completely written table")
    return _StagingMarker(
        **json.loads(files.read_text(spark, files.join_path(path, _MARKER_FILE)))
    )


def _read_staged(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    if _read_marker(spark, path).columnar:
        return spark.read.schema(schema).parquet(path)
    return read_csv(spark, path, schema)
