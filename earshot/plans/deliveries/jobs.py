"""Jobs that ingest a delivery.

Each merge is a single atomic commit to a `Store`: an interrupted run leaves the previous tables
readable, and rerunning with the same delivery is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.concurrency import map_concurrently
from earshot.model import FactorModel
from earshot.operators.clicks import (
    distinct_clickers,
    clicks_with_artists,
    distinct_links,
)
from earshot.operators.plays import deduplicate_credits, play_counts
from earshot.operators.reports import compute_audience_sizes_from_triples
from earshot.operators.skew import join_skewed
from earshot.operators.validation import classify_lines, count_lines_by_file
from earshot.plans.deliveries import tables
from earshot.plans.deliveries.ledger import (
    LOADED_FILES,
    get_new_file_names,
    find_unseen_files,
)
from earshot.plans.deliveries.tables import PLAY_COUNTS
from earshot.sources import feeds, files
from earshot.sources.delivery import (
    read_delivered_lines,
    read_delivered_rows,
    get_delivery_name,
    record_origin,
    read_delivery,
    write_feed_folders,
    write_packed,
)
from earshot.sources.inputs import Inputs
from earshot.sources.lookups import find_new_rows, rows_around
from earshot.sources.models import load_model
from earshot.sources.outputs import write_parquet
from earshot.sources.scratch import frees_scratch, materialize
from earshot.sources.store import Store, Table

CREDITS = Table("credits")
CLICKERS = Table("clickers", bucket_by=("notification_id", "user_key"))
LINKS = Table("links")


@frees_scratch
def validate_delivery(
    spark: SparkSession, delivery_folder: str, output_folder: str
) -> DataFrame:
    """Validate a delivery and return the rejected lines with their location and reason.

    Under `output_folder`, ``accepted`` holds the valid lines as an input folder, ``quarantine``
    holds the rejected lines, and ``line_counts`` holds both counts per file. ``accepted`` is also a
    packed delivery, so a later merge can trace each line to its source file and delivery.
    `output_folder` must be new or empty, to avoid overwriting previously quarantined lines.
    """
    if files.list_names(spark, output_folder):
        raise FileExistsError(f"{output_folder} is not empty")
    lines = materialize(
        classify_lines(read_delivery(spark, delivery_folder)), "classified-lines"
    )
    rejected = lines.filter(F.isnotnull("reason"))
    rejected = rejected.select("folder", "file_name", "line_no", "reason", "line_text")
    accepted = lines.filter(F.isnull("reason"))
    record_origin(spark, files.join_path(output_folder, "accepted"), delivery_folder)
    writes = [
        lambda: write_parquet(rejected, files.join_path(output_folder, "quarantine")),
        lambda: write_feed_folders(
            accepted, files.join_path(output_folder, "accepted")
        ),
        lambda: write_packed(accepted, files.join_path(output_folder, "accepted")),
        lambda: write_parquet(
            count_lines_by_file(lines), files.join_path(output_folder, "line_counts")
        ),
    ]
    return map_concurrently(spark, lambda write: write(), writes)[0]


@frees_scratch
def extend_dictionary(
    spark: SparkSession, input_folder: str, model_folder: str, store_folder: str
) -> DataFrame:
    """Append new listeners, then new clickers, to the stored dictionary, preserving existing ids.

    A new store is initialized from the model's dictionary. Returns (user_key, user_id, source).
    """
    store = Store(spark, store_folder)
    inputs = Inputs(spark, input_folder)
    tables.init_user_dictionary(store, load_model(spark, model_folder).users)
    tables.add_users(store, plays=inputs.activity, clicks=inputs.clicks)
    return store.read(tables.USERS)


@frees_scratch
def merge_song_credits(
    spark: SparkSession, input_folder: str, delivery_folder: str, store_folder: str
) -> DataFrame:
    """Upsert credits by song, replacing each delivered song's full set of artists.

    Invalid lines never cause deletes. A new store is initialized from the credits in
    `input_folder`. Returns (song_id, artist_id, is_new), where `is_new` flags credits inserted by
    this merge.
    """
    store = Store(spark, store_folder)
    stored = (
        store.read(CREDITS)
        if CREDITS in store
        else Inputs(spark, input_folder).song_artist
    )
    stored = deduplicate_credits(stored.select("song_id", "artist_id"))
    delivered = read_delivered_rows(spark, delivery_folder, feeds.SONG_ARTIST)
    delivered = materialize(deduplicate_credits(delivered), "delivered-credits")
    unchanged = stored.join(delivered, "song_id", "left_anti").withColumn(
        "is_new", F.lit(False)
    )
    upserted = delivered.join(
        stored.withColumn("is_new", F.lit(False)), ["song_id", "artist_id"], "left"
    ).fillna({"is_new": True})
    store.commit({CREDITS: unchanged.unionByName(upserted)})
    return store.read(CREDITS)


@frees_scratch
def merge_play_counts(
    spark: SparkSession,
    input_folder: str,
    delivery_folder: str,
    store_folder: str,
    delivery_id: str | None = None,
) -> DataFrame:
    """Add a delivery's plays to the stored counts, loading each file exactly once.

    A new store is initialized from the plays in `input_folder`, which also supplies the credits.
    Files are identified by name and content, since names are reused across deliveries. A file that
    has changed since it was merged from the same delivery raises an error; if all deliveries land
    in the same folder, distinguish them with `delivery_id`. Returns (user_key, artist_id, play_cnt,
    added_cnt), where `added_cnt` is the portion of `play_cnt` that came from deliveries.
    """
    store = Store(spark, store_folder)
    inputs = Inputs(spark, input_folder)
    if PLAY_COUNTS not in store:
        counts = play_counts(inputs.activity, inputs.song_artist)
        store.commit(
            {PLAY_COUNTS: counts.withColumn("added_cnt", F.lit(0).cast("bigint"))}
        )
    lines = read_delivered_lines(spark, delivery_folder, feeds.ACTIVITY)
    unseen_files = find_unseen_files(
        store, lines, delivery_id or get_delivery_name(spark, delivery_folder)
    )
    if not unseen_files.isEmpty():
        new_lines = join_skewed(
            lines, get_new_file_names(unseen_files), "file_name", "left_semi"
        )
        new_counts = play_counts(
            feeds.parse_lines(new_lines, feeds.ACTIVITY), inputs.song_artist
        )
        new_counts = new_counts.withColumn("added_cnt", F.col("play_cnt"))
        store.commit(add={PLAY_COUNTS: new_counts, LOADED_FILES: unseen_files})
    return store.read(PLAY_COUNTS)


@frees_scratch
def refresh_report(
    spark: SparkSession,
    input_folder: str,
    delivery_folder: str,
    model_folder: str,
    store_folder: str,
) -> DataFrame:
    """Incrementally update the stored notification report with delivered clicks and notifications.

    A new store is initialized from the clicks in `input_folder`. Only previously uncounted clicks
    are scored, so a store is tied to one model. Stored clicks are bucketed, and only those for
    notifications with new artists are shuffled. Returns the report, with one row per notification
    and artist.
    """
    store = Store(spark, store_folder)
    model = load_model(spark, model_folder)
    tables.bind_store_to_model(store, model)
    if tables.REPORT not in store:
        inputs = Inputs(spark, input_folder)
        _count_new_clicks(store, model, inputs.clicks, inputs.notification_artist)
    clicks = read_delivered_rows(spark, delivery_folder, feeds.NOTIFICATION_CLICKS)
    links = read_delivered_rows(spark, delivery_folder, feeds.NOTIFICATION_ARTIST)
    _count_new_clicks(store, model, clicks, links)
    return store.read(tables.REPORT)


def _count_new_clicks(
    store: Store, model: FactorModel, clicks: DataFrame, notification_artist: DataFrame
) -> None:
    """Count the new triples: new clicks joined to all links, and stored clicks to new links."""
    incoming = {
        CLICKERS: distinct_clickers(clicks),
        LINKS: distinct_links(notification_artist),
    }
    new_clicks, new_links = map_concurrently(
        store.spark, lambda item: _materialize_new_rows(store, *item), incoming.items()
    )
    if tables.REPORT not in store:
        links = new_links
        triples = clicks_with_artists(new_clicks, new_links)
    elif new_clicks.isEmpty() and new_links.isEmpty():
        return
    else:
        links = store.read(LINKS).unionByName(new_links)
        triples = clicks_with_artists(new_clicks, links)
        stored_clicks = rows_around(
            store, CLICKERS, new_links.select("notification_id")
        )
        triples = triples.unionByName(clicks_with_artists(stored_clicks, new_links))
    store.commit(
        replace=tables.build_report_tables(
            store, compute_audience_sizes_from_triples(model, triples), links
        ),
        add={CLICKERS: new_clicks, LINKS: new_links},
    )


def _materialize_new_rows(store: Store, table: Table, df: DataFrame) -> DataFrame:
    if table in store and table.bucket_by:
        df = find_new_rows(store, table, materialize(df, f"delivered-{table.name}"))
    elif table in store:
        df = df.join(store.read(table), df.columns, "left_anti")
    return materialize(df, f"new-{table.name}")
