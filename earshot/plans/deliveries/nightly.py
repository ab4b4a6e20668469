"""The nightly job: ingest a delivery, retrain the model and publish a new report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.concurrency import run_concurrently
from earshot.model import ALSSettings
from earshot.operators.dictionary import assign_user_ids
from earshot.operators.plays import deduplicate_credits
from earshot.operators.reports import (
    compute_audience_sizes_from_clicks,
    build_notification_report,
)
from earshot.operators.skew import join_skewed
from earshot.operators.training import train_als
from earshot.operators.validation import classify_lines
from earshot.plans.campaign.jobs import MODEL_FOLDER, write_ctr_report
from earshot.plans.deliveries import history
from earshot.plans.deliveries.history import (
    CREDITS,
    PLAYS,
    RESTATED_COUNTS,
    STORE_FOLDER,
)
from earshot.plans.deliveries.ledger import (
    LOADED_FILES,
    get_new_file_names,
    find_unseen_files,
)
from earshot.sources import feeds, files
from earshot.sources.delivery import (
    read_delivered_lines,
    get_delivery_name,
    read_delivery,
)
from earshot.sources.inputs import Inputs
from earshot.sources.models import save_model
from earshot.sources.scratch import frees_scratch, materialize
from earshot.sources.store import Store, Table

CLICK_TABLES = {
    f: Table(f.table) for f in (feeds.NOTIFICATION_CLICKS, feeds.NOTIFICATION_ARTIST)
}
REJECTED_LINES = Table("rejected_lines")
ARTIST_TOTALS = Table("artist_totals")


@frees_scratch
def apply_delivery(
    spark: SparkSession,
    input_folder: str,
    delivery_folder: str,
    output_folder: str,
    settings: ALSSettings = ALSSettings(),
    delivery_id: str | None = None,
) -> DataFrame:
    """Validate and merge a delivery, restate past plays, retrain, and republish the report.

    Under `output_folder`, ``store`` holds the four merged feeds, the play counts and the rejected
    lines; a new store is initialized from `input_folder`. ``model`` and ``ctr`` are overwritten.
    The merge is a single commit that counts each file once, as in merge-play-counts, so an
    interrupted job is safe to rerun. Stored plays are never read, and per-song counts are read only
    for corrected songs. Returns (artist_id, play_cnt, listener_cnt, clicked_cnt, predicted_cnt).
    """
    store = Store(spark, files.join_path(output_folder, STORE_FOLDER))
    inputs = Inputs(spark, input_folder)
    missing_tables = {
        table: inputs.read(f) for f, table in CLICK_TABLES.items() if table not in store
    }
    if missing_tables := history.build_initial_tables(store, inputs) | missing_tables:
        store.commit(missing_tables)
    delivery = delivery_id or get_delivery_name(spark, delivery_folder)
    _merge_delivery(store, read_delivery(spark, delivery_folder), delivery)
    _publish_outputs(store, output_folder, settings)
    return store.read(ARTIST_TOTALS)


def preview_corrections(
    spark: SparkSession, input_folder: str, delivery_folder: str, output_folder: str
) -> DataFrame:
    """Preview how a delivery's credits would reattribute past plays, without applying them.

    Only the corrected songs are looked up in the apply-delivery store; a new store is initialized
    from `input_folder`. Returns (artist_id, gained_cnt, lost_cnt, listener_cnt) for each artist
    whose play count changes for any listener: the total increase, the total decrease and the
    number of affected listeners.
    """
    store = Store(spark, files.join_path(output_folder, STORE_FOLDER))
    if missing_tables := history.build_initial_tables(
        store, Inputs(spark, input_folder)
    ):
        store.commit(missing_tables)
    feed = feeds.SONG_ARTIST
    lines = read_delivered_lines(spark, delivery_folder, feed).withColumn(
        "folder", F.lit(feed.folder)
    )
    delivered_credits = materialize(
        deduplicate_credits(_parse_accepted_lines(classify_lines(lines), feed)),
        "new-credits",
    )
    deltas = RESTATED_COUNTS.merge(history.restatement(store, delivered_credits))
    return deltas.groupBy("artist_id").agg(
        F.sum(F.greatest("play_cnt", F.lit(0))).alias("gained_cnt"),
        F.sum(F.greatest(-F.col("play_cnt"), F.lit(0))).alias("lost_cnt"),
        F.count("*").alias("listener_cnt"),
    )


def _parse_accepted_lines(lines: DataFrame, feed: feeds.Feed) -> DataFrame:
    accepted = lines.filter(F.isnull("reason") & (F.col("folder") == feed.folder))
    return feeds.parse_lines(accepted, feed)


def _merge_delivery(store: Store, lines: DataFrame, delivery: str) -> None:
    path = F.concat_ws("/", "folder", "file_name")
    unseen_files = find_unseen_files(
        store, lines.withColumn("file_name", path), delivery
    )
    if unseen_files.isEmpty():
        return
    new_paths = get_new_file_names(unseen_files).selectExpr(
        "file_name AS path", "true AS is_new"
    )
    flagged_lines = join_skewed(
        lines.withColumn("path", path), new_paths, "path", "left"
    )
    lines = materialize(classify_lines(flagged_lines), "classified-lines")
    rejected = lines.filter("is_new AND reason IS NOT NULL").select(
        F.lit(delivery).alias("delivery"),
        "folder",
        "file_name",
        "line_no",
        "reason",
        "line_text",
    )
    # Credits are upserted rather than accumulated, so a redelivered file is applied again.
    delivered_credits = materialize(
        deduplicate_credits(_parse_accepted_lines(lines, feeds.SONG_ARTIST)),
        "new-credits",
    )
    credits = (
        store.read(CREDITS)
        .join(delivered_credits, "song_id", "left_anti")
        .unionByName(delivered_credits)
    )
    plays = _parse_accepted_lines(lines.filter("is_new"), feeds.ACTIVITY)
    restatement_deltas, count_deltas = run_concurrently(
        store.spark,
        lambda: history.restatement(store, delivered_credits),
        lambda: history.compute_count_deltas(plays, credits),
    )
    store.commit(
        replace={CREDITS: credits},
        add={
            **count_deltas,
            RESTATED_COUNTS: RESTATED_COUNTS.merge(
                restatement_deltas.unionByName(count_deltas[RESTATED_COUNTS])
            ),
            PLAYS: history.add_play_day(plays),
            **{
                table: _parse_accepted_lines(lines.filter("is_new"), f)
                for f, table in CLICK_TABLES.items()
            },
            REJECTED_LINES: rejected,
            LOADED_FILES: unseen_files,
        },
    )


def _publish_outputs(store: Store, output_folder: str, settings: ALSSettings) -> None:
    clicks, links = map(store.read, CLICK_TABLES.values())
    user_counts = store.read(history.USER_PLAYS).selectExpr(
        "user_key", "0 AS log", "play_cnt AS row_cnt"
    )
    users = assign_user_ids(user_counts, ["plays"]).select("user_id", "user_key")
    pairs = materialize(history.encode_restated_counts(store, users), "play-counts")
    model_folder = files.join_path(output_folder, MODEL_FOLDER)
    model = save_model(train_als(users, pairs, settings), model_folder, overwrite=True)
    audience_sizes = materialize(
        compute_audience_sizes_from_clicks(model, clicks, links), "artist-sizes"
    )
    write_ctr_report(build_notification_report(audience_sizes, links), output_folder)
    play_totals = pairs.groupBy("artist_id").agg(
        F.sum("play_cnt").alias("play_cnt"), F.count("*").alias("listener_cnt")
    )
    store.commit(
        {ARTIST_TOTALS: play_totals.join(audience_sizes, "artist_id", "full").fillna(0)}
    )
