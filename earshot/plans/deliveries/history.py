"""Stored play history, and aggregates that let the nightly and retention jobs avoid scanning it.

Plays are partitioned by day, so expired days can be dropped without rewriting the rest. Counts by
song and user are sorted by song, so a credit correction reads only that song's rows. Counts by user
are the source of the user dictionary. All tables are updated together by appending signed deltas.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.fields import parse_day
from earshot.operators.plays import (
    count_by_artist,
    deduplicate_credits,
    drop_incomplete,
)
from earshot.operators.sizing import estimate_grouping_partitions
from earshot.operators.skew import pre_aggregate, join_skewed
from earshot.plans.deliveries.tables import make_sum_merger
from earshot.sources import feeds
from earshot.sources.inputs import Inputs
from earshot.sources.lookups import rows_around
from earshot.sources.scratch import materialize
from earshot.sources.store import Store, Table

STORE_FOLDER = "store"


def _merge_net_counts(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda deltas: make_sum_merger(*keys)(deltas).filter(F.col("play_cnt") != 0)


# The play log, partitioned by `play_day`: `play_date` if it is a valid date, otherwise null.
PLAYS = Table(feeds.ACTIVITY.table, partition_by="play_day")
CREDITS = Table(feeds.SONG_ARTIST.table)
# Counts of complete play records, attributed once to each distinct artist of the song.
RESTATED_COUNTS = Table(
    "restated_play_counts", _merge_net_counts("user_key", "artist_id")
)
# Counts of complete play records, whether or not the song has an artist.
SONG_PLAYS = Table(
    "song_plays",
    _merge_net_counts("song_id", "user_key"),
    sort_by=("song_id", "user_key"),
)
# Counts of all rows with a non-null user_key.
USER_PLAYS = Table("user_plays", _merge_net_counts("user_key"))


def build_initial_tables(store: Store, inputs: Inputs) -> dict[Table, DataFrame]:
    """Build the tables to initialize `store`, from its own plays and credits or else `inputs`."""
    if SONG_PLAYS in store:
        return {}
    activity = store.read(PLAYS) if PLAYS in store else inputs.activity
    credits = store.read(CREDITS) if CREDITS in store else inputs.song_artist
    return {
        PLAYS: add_play_day(activity),
        CREDITS: credits,
        **compute_count_deltas(activity, credits),
    }


def add_play_day(activity: DataFrame) -> DataFrame:
    """Add the `play_day` partition column so that `activity` matches the `PLAYS` schema."""
    play_date = F.col("play_date")
    return activity.withColumn(
        "play_day", F.when(parse_day(play_date).isNotNull(), play_date)
    )


def compute_count_deltas(
    activity: DataFrame, credits: DataFrame, sign: int = 1
) -> dict[Table, DataFrame]:
    """Compute each count table's delta for `activity`; a `sign` of -1 subtracts the plays.

    The per-song counts have almost as many rows as the plays, so they are aggregated in the same
    shuffle that sorts them for storage. The other counts are computed directly from the plays.
    """
    user_counts = activity.filter(F.isnotnull("user_key")).groupBy("user_key")
    user_counts = materialize(
        user_counts.agg((sign * F.count("*")).alias("play_cnt")), "user-plays"
    )
    plays = drop_incomplete(activity).select(*SONG_PLAYS.sort_by)
    partial_counts = pre_aggregate(
        plays.withColumn("play_cnt", F.lit(sign)), "play_cnt"
    )
    row_counts = user_counts.select("user_key", F.abs("play_cnt").alias("row_cnt"))
    artist_counts = count_by_artist(plays, credits, users=row_counts)
    return {
        SONG_PLAYS: SONG_PLAYS.merge(
            partial_counts.repartitionByRange(*SONG_PLAYS.sort_by)
        ),
        USER_PLAYS: user_counts,
        RESTATED_COUNTS: artist_counts.withColumn("play_cnt", sign * F.col("play_cnt")),
    }


def encode_restated_counts(store: Store, users: DataFrame) -> DataFrame:
    """Read `RESTATED_COUNTS`, replacing user_key with the user_id from the dictionary `users`.

    The merge and the join share one shuffle. Skew is bounded because each stored part has at most
    one row per artist for any user.
    """
    unmerged = store.read_unmerged(RESTATED_COUNTS)
    counts = RESTATED_COUNTS.merge(
        unmerged.repartition(estimate_grouping_partitions(unmerged, users), "user_key")
    )
    return counts.join(users, "user_key").drop("user_key")


def restatement(store: Store, delivered_credits: DataFrame) -> DataFrame:
    """Return signed (user_key, artist_id, play_cnt) deltas from applying `delivered_credits`.

    Only songs whose artists actually change are looked up, and the raw plays are never read.
    """
    old_credits = deduplicate_credits(store.read(CREDITS)).join(
        delivered_credits, "song_id", "left_semi"
    )
    signed_credits = delivered_credits.selectExpr("*", "1 AS sign").union(
        old_credits.selectExpr("*", "-1")
    )
    net_changes = signed_credits.groupBy("song_id", "artist_id").agg(
        F.sum("sign").alias("sign")
    )
    corrections = materialize(net_changes.filter(F.col("sign") != 0), "corrections")
    plays = rows_around(store, SONG_PLAYS, corrections.select("song_id"))
    affected_plays = join_skewed(plays, corrections, "song_id")
    return affected_plays.selectExpr(
        "user_key", "artist_id", "sign * play_cnt AS play_cnt"
    )
