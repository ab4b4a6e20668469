"""Streaming jobs that consume the play log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.fields import parse_day, parse_epoch_seconds
from earshot.model import ALSSettings
from earshot.operators.least_squares import (
    added_terms,
    build_normal_equations,
    solve_normal_equations,
)
from earshot.operators.listening import count_hourly_artist_plays
from earshot.operators.plays import filter_credits_by_artists, play_counts
from earshot.plans.deliveries import tables
from earshot.plans.deliveries.tables import PLAY_COUNTS
from earshot.sources.feeds import ACTIVITY, project_columns
from earshot.sources.inputs import Inputs, stream_lines
from earshot.sources.lookups import stored_rows
from earshot.sources.models import load_model
from earshot.sources.scratch import materialize
from earshot.sources.store import Store, Table
from earshot.streaming.sinks import TriggerConfig, start_file_sink, start_store_sink

_LINE_COLUMNS = ("file_name", "line_text")
_INGESTED_SCHEMA = (
    "user_key string, played_at bigint, song_id string, file_name string, line_text string, "
    "status string, play_day date"
)


def _get_latest_vectors(rows: DataFrame) -> DataFrame:
    """Return each user's latest vector, identified by `rating_cnt`, which only increases."""
    return rows.groupBy("user_key").agg(
        F.max_by("terms", "rating_cnt").alias("terms"),
        F.max("rating_cnt").alias("rating_cnt"),
        F.max_by("features", "rating_cnt").alias("features"),
    )


HOURLY_PLAYS = Table("hourly_plays", tables.make_sum_merger("artist_id", "hour_start"))
USER_VECTORS = Table("user_vectors", _get_latest_vectors, bucket_by=("user_key",))


def ingest_activity(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Load play log files as they land into ``status=accepted``, by day, each line exactly once.

    A bad time or date becomes null. Lines that lack a field go to ``status=rejected`` with their
    file's name. One query writes both, so a file is read once and committed whole. `read_ingested`
    and `read_rejected` read them back.
    """
    lines = stream_lines(spark, landing_folder, pace.max_files)
    is_incomplete = F.exists(F.array(*ACTIVITY.columns), F.isnull)
    play_cols = {
        "user_key": F.col("user_key"),
        "played_at": parse_epoch_seconds(F.col("played_at")),
        "song_id": F.col("song_id"),
        "play_day": parse_day(F.col("play_date")),
    }
    rows = project_columns(lines, ACTIVITY, keep=_LINE_COLUMNS).select(
        F.when(is_incomplete, "rejected").otherwise("accepted").alias("status"),
        *(F.when(~is_incomplete, col).alias(name) for name, col in play_cols.items()),
        *(F.when(is_incomplete, F.col(name)).alias(name) for name in _LINE_COLUMNS),
    )
    return start_file_sink(rows, output_folder, pace, "status", "play_day")


def read_ingested(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the (user_key, played_at, song_id, play_day) rows accepted by `ingest_activity`."""
    return _read_by_status(spark, output_folder, "accepted").drop(*_LINE_COLUMNS)


def read_rejected(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the (file_name, line_text) rows rejected by `ingest_activity`."""
    return _read_by_status(spark, output_folder, "rejected").select(*_LINE_COLUMNS)


def _read_by_status(spark: SparkSession, output_folder: str, status: str) -> DataFrame:
    rows = spark.read.schema(_INGESTED_SCHEMA).parquet(str(output_folder))
    return rows.filter(F.col("status") == status).drop("status")


def count_plays(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain `PLAY_COUNTS` (user_key, artist_id, play_cnt) by appending each batch's counts."""
    inputs = Inputs(spark, input_folder)
    credits = inputs.song_artist

    def write_batch(store: Store, batch_df: DataFrame, commit_properties: dict) -> None:
        store.commit(
            add={PLAY_COUNTS: play_counts(batch_df, credits)},
            properties=commit_properties,
        )

    return start_store_sink(
        inputs.stream(ACTIVITY, pace.max_files), store_folder, pace, write_batch
    )


def count_hourly_plays(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain `HOURLY_PLAYS` (artist_id, hour_start, play_cnt); late plays update past hours."""
    inputs = Inputs(spark, input_folder)
    credits = inputs.song_artist

    def write_batch(store: Store, batch_df: DataFrame, commit_properties: dict) -> None:
        store.commit(
            add={HOURLY_PLAYS: count_hourly_artist_plays(batch_df, credits)},
            properties=commit_properties,
        )

    plays = inputs.stream(ACTIVITY, pace.max_files).drop("play_date")
    return start_store_sink(plays, store_folder, pace, write_batch)


def assign_user_ids(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    store_folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Assign the next available IDs to new users, extending the model's user dictionary."""
    tables.init_user_dictionary(
        Store(spark, store_folder), load_model(spark, model_folder).users
    )

    def write_batch(store: Store, batch_df: DataFrame, commit_properties: dict) -> None:
        tables.add_users(store, commit_properties, plays=batch_df)

    user_keys = (
        Inputs(spark, input_folder).stream(ACTIVITY, pace.max_files).select("user_key")
    )
    return start_store_sink(user_keys, store_folder, pace, write_batch)


def update_user_vectors(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    store_folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Keep `USER_VECTORS` (user_key, rating_cnt, features) fresh, the artist vectors held fixed.

    Each row also has the `terms` of the user's normal equations, which do not grow with plays.
    A batch counts its plays by user and song, splits the songs that are hot in it, and adds the
    outcome to the stored terms of just its own users, whom it finds without shuffling the others.
    Every play is one explicit rating.
    """
    inputs = Inputs(spark, input_folder)
    model = load_model(spark, model_folder)
    tables.bind_store_to_model(Store(spark, store_folder), model)
    credits = filter_credits_by_artists(inputs.song_artist, model.artist_factors)
    settings = ALSSettings(model.rank)

    def write_batch(store: Store, batch_df: DataFrame, commit_properties: dict) -> None:
        counts = play_counts(batch_df, credits)
        terms = build_normal_equations(
            counts, "user_key", model.artist_factors, settings
        )
        if USER_VECTORS in store:
            terms = materialize(terms, "new-terms", spark)
            existing_df = stored_rows(store, USER_VECTORS, terms)
            terms = added_terms(
                terms.union(existing_df.select(*terms.columns)), "user_key", model.rank
            )
        store.commit(
            add={USER_VECTORS: solve_normal_equations(terms, settings)},
            properties=commit_properties,
        )

    return start_store_sink(
        inputs.stream(ACTIVITY, pace.max_files), store_folder, pace, write_batch
    )
