"""Streaming jobs that consume the click log."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.model import FactorModel
from earshot.operators.clicks import clicks_with_artists, distinct_links, valid_clicks
from earshot.operators.reports import compute_audience_sizes_from_triples
from earshot.operators.scoring import with_scores
from earshot.operators.skew import join_skewed, repeat_rows
from earshot.plans.deliveries import tables
from earshot.sources.feeds import NOTIFICATION_CLICKS
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.scratch import materialize
from earshot.sources.store import Store, Table
from earshot.streaming.sinks import TriggerConfig, start_file_sink, start_store_sink

SCORED_CLICKS = Table("scored_clicks")


def deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Emit each (notification_id, user_key) once, in the micro-batch where it first appears.

    Streaming deduplication shuffles every row to the state store before dropping any. Each task
    therefore deduplicates locally first; otherwise all copies of a hot key would reach one task.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    pairs = valid_clicks(clicks).select("notification_id", "user_key")
    return pairs.mapInArrow(deduplicate_locally, pairs.schema).dropDuplicates()


def pass_distinct_clicks(
    spark: SparkSession,
    input_folder: str,
    table_folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Append each distinct (notification_id, user_key, artist_id) to a Parquet table on arrival."""
    inputs = Inputs(spark, input_folder)
    clicks = deduplicate_clicks(inputs.stream(NOTIFICATION_CLICKS, pace.max_files))
    triples = clicks_with_artists(clicks, distinct_links(inputs.notification_artist))
    return start_file_sink(triples, table_folder, pace)


def publish_report(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    store_folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Commit the complete notification report after each batch, scoring only its new clicks."""
    inputs = Inputs(spark, input_folder)
    model = load_model(spark, model_folder)
    tables.bind_store_to_model(Store(spark, store_folder), model)
    notification_artist = inputs.notification_artist

    def write_batch(store: Store, batch_df: DataFrame, commit_properties: dict) -> None:
        # The batch must be computed exactly once, and its own session has AQE disabled.
        new_clicks = materialize(batch_df, "new-clicks", spark)
        triples = clicks_with_artists(new_clicks, distinct_links(notification_artist))
        report_tables = tables.build_report_tables(
            store,
            compute_audience_sizes_from_triples(model, triples),
            notification_artist,
        )
        store.commit(replace=report_tables, properties=commit_properties)

    clicks = deduplicate_clicks(inputs.stream(NOTIFICATION_CLICKS, pace.max_files))
    return start_store_sink(clicks, store_folder, pace, write_batch)


def score_clicks(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    store_folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Score incoming clicks and append them to `SCORED_CLICKS`; see `scored_clicks` for the schema."""
    inputs = Inputs(spark, input_folder)
    model = load_model(spark, model_folder)
    notification_artist = inputs.notification_artist

    def write_batch(store: Store, batch_df: DataFrame, commit_properties: dict) -> None:
        scored_df = scored_clicks(model, batch_df, notification_artist)
        store.commit(add={SCORED_CLICKS: scored_df}, properties=commit_properties)

    return start_store_sink(
        inputs.stream(NOTIFICATION_CLICKS, pace.max_files),
        store_folder,
        pace,
        write_batch,
    )


def scored_clicks(
    model: FactorModel, clicks: DataFrame, notification_artist: DataFrame
) -> DataFrame:
    """Return (notification_id, user_key, click_date, artist_id, status, score) per click and artist.

    The status is the first match among no_artist, cold_user, cold_artist and scored. Duplicate
    clicks are scored once and then expanded back to their original count.
    """
    click_counts = valid_clicks(clicks).groupBy(*clicks.columns).count()
    links = distinct_links(notification_artist)
    pairs = join_skewed(click_counts, links, "notification_id", "left", like=clicks)
    status = (
        F.when(F.isnull("artist_id"), "no_artist")
        .when(~F.col("has_user_vector"), "cold_user")
        .when(~F.col("has_artist_vector"), "cold_artist")
        .otherwise("scored")
    )
    scored_df = with_scores(model, pairs).select(
        *clicks.columns, "artist_id", status.alias("status"), "score", "count"
    )
    return repeat_rows(scored_df, "count")
