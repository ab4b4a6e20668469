"""Play and click statistics that do not require a model."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.fields import parse_day, parse_epoch_seconds
from earshot.operators.bloom import prefilter_by_keys
from earshot.operators.clicks import (
    clicks_with_artists,
    distinct_links,
    notified_artists,
    valid_clicks,
)
from earshot.operators.codes import build_user_codes
from earshot.operators.ordering import top_k_per_group
from earshot.operators.plays import (
    count_by_artist,
    count_credits,
    deduplicate_credits,
    drop_incomplete,
    prefilter_by_artists,
)
from earshot.operators.sizing import is_broadcastable
from earshot.operators.skew import join_and_reduce
from earshot.sources.scratch import materialize

# 2^13 HyperLogLog registers give a 1.1% standard error and at most 8 KB per sketch.
_SKETCH_BITS = 13


def favourite_artists(play_counts: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's `k` most played artists.

    Output columns: (user_key, rank, artist_id, play_cnt, play_share).
    """
    top_artists = top_k_per_group(
        play_counts, ["user_key"], [F.desc("play_cnt"), "artist_id"], k
    )
    totals = play_counts.groupBy("user_key").agg(F.sum("play_cnt").alias("total"))
    share = F.col("play_cnt") / F.col("total")
    return top_artists.join(totals, "user_key").select(
        "user_key", "rank", "artist_id", "play_cnt", share.alias("play_share")
    )


def unmapped_songs(activity: DataFrame, song_artist: DataFrame) -> DataFrame:
    """Return (song_id, reason, play_cnt, listener_cnt) for played songs that have no artist.

    If the credits are too large to broadcast, plays are prefiltered to the unmapped songs to avoid
    shuffling all other plays.
    """
    credit_flags = song_artist.groupBy("song_id").agg(
        (F.count("artist_id") > 0).alias("has_artist")
    )
    plays = drop_incomplete(activity).selectExpr("user_key", "song_id", "1 AS play_cnt")
    if not is_broadcastable(credit_flags):
        played_songs = plays.select("song_id").distinct()
        unmapped_songs = played_songs.join(
            credit_flags.filter("has_artist"), "song_id", "left_anti"
        )
        plays = prefilter_by_keys(plays, materialize(unmapped_songs, "unmapped-songs"))
    group_cols = ["song_id", "user_key", "has_artist"]
    pairs = join_and_reduce(
        plays, credit_flags, "song_id", group_cols, "play_cnt", how="left"
    )
    unmapped_pairs = pairs.filter("has_artist IS NOT TRUE")
    reason = F.when(F.isnull("has_artist"), "no_credit").otherwise("null_artist")
    return unmapped_pairs.groupBy("song_id", reason.alias("reason")).agg(
        F.sum("play_cnt").alias("play_cnt"), F.count("*").alias("listener_cnt")
    )


def estimate_artist_reach(activity: DataFrame, song_artist: DataFrame) -> DataFrame:
    """Return (artist_id, play_cnt, listener_estimate) over the training rows.

    Plays are aggregated to one HyperLogLog sketch per song before joining the credits, so popular
    songs do not skew the join. Keys are hashed first because the sketch ignores empty strings.
    """
    songs = drop_incomplete(activity).groupBy("song_id")
    songs = songs.agg(
        F.count("*").alias("play_cnt"),
        F.hll_sketch_agg(F.xxhash64("user_key"), _SKETCH_BITS).alias("sketch"),
    )
    return (
        songs.join(count_credits(song_artist), "song_id")
        .groupBy("artist_id")
        .agg(
            F.sum(F.col("play_cnt") * F.col("credit_cnt")).alias("play_cnt"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listener_estimate"),
        )
    )


def count_hourly_artist_plays(activity: DataFrame, song_artist: DataFrame) -> DataFrame:
    """Return (artist_id, hour_start, play_cnt) by play time, with `hour_start` in epoch seconds.

    Plays are pre-aggregated by song and hour, so a popular song joins only one row per hour.
    """
    plays = get_timestamped_plays(activity)
    hour_start = (F.col("played_at") - F.col("played_at") % 3600).alias("hour_start")
    by_song = plays.groupBy("song_id", hour_start).count()
    by_artist = by_song.join(deduplicate_credits(song_artist), "song_id")
    return by_artist.groupBy("artist_id", "hour_start").agg(
        F.sum("count").alias("play_cnt")
    )


def daily_artist_listening(activity: DataFrame, song_artist: DataFrame) -> DataFrame:
    """Return (artist_id, play_day, play_cnt, listener_cnt, new_listener_cnt) by device date."""
    daily_counts = _count_daily_users(
        _count_daily_user_plays(activity, song_artist),
        "artist_id",
        "play_day",
        "play_cnt",
    )
    return daily_counts.toDF(
        "artist_id", "play_day", "play_cnt", "listener_cnt", "new_listener_cnt"
    )


def aggregate_daily_notification_clicks(clicks: DataFrame) -> DataFrame:
    """Return (notification_id, click_day, click_cnt, user_cnt, new_user_cnt, total_user_cnt)."""
    user_days = get_dated_clicks(clicks).groupBy(
        "notification_id", "user_key", "click_day"
    )
    user_days = user_days.agg(F.count("*").alias("click_cnt"))
    daily_counts = _count_daily_users(
        user_days, "notification_id", "click_day", "click_cnt"
    )
    running_window = Window.partitionBy("notification_id").orderBy("click_day")
    return daily_counts.withColumn(
        "total_user_cnt", F.sum("new_user_cnt").over(running_window)
    )


def plays_around_clicks(
    activity: DataFrame,
    song_artist: DataFrame,
    clicks: DataFrame,
    notification_artist: DataFrame,
    days: int = 3,
) -> DataFrame:
    """Return (notification_id, artist_id, clicker_cnt, before_cnt, after_cnt).

    Counts the clickers' plays of the artist in the `days` before and after the day of their first
    click on the notification. Plays are pre-aggregated by day, so each user-artist pair joins few
    rows.
    """
    first_clicks = get_dated_clicks(clicks).groupBy("notification_id", "user_key")
    first_clicks = first_clicks.agg(F.min("click_day").alias("click_day"))
    links = distinct_links(notification_artist)
    daily_plays = _count_daily_user_plays(
        *prefilter_by_artists(activity, song_artist, notified_artists(links))
    )
    day_offset = F.datediff("play_day", "click_day")
    clicker_plays = clicks_with_artists(first_clicks, links).join(
        daily_plays, ["user_key", "artist_id"]
    )
    play_totals = clicker_plays.groupBy("notification_id", "artist_id").agg(
        F.sum(F.when(day_offset.between(-days, -1), F.col("play_cnt"))).alias(
            "before_cnt"
        ),
        F.sum(F.when(day_offset.between(1, days), F.col("play_cnt"))).alias(
            "after_cnt"
        ),
    )
    clicker_counts = first_clicks.groupBy("notification_id").agg(
        F.count("*").alias("clicker_cnt")
    )
    clicked_links = links.join(clicker_counts, "notification_id")
    return clicked_links.join(
        play_totals, ["notification_id", "artist_id"], "left"
    ).fillna(0, ["before_cnt", "after_cnt"])


def find_lapsed_listeners(
    activity: DataFrame,
    song_artist: DataFrame,
    notification_artist: DataFrame,
    cutoff_date: date,
    min_plays: int = 5,
) -> DataFrame:
    """Return (artist_id, user_key, play_cnt, last_play_day) for notified artists' lapsed listeners.

    This win-back audience consists of users with at least `min_plays` plays of the artist, all
    before `cutoff_date`.
    """
    daily_plays = _count_daily_user_plays(
        *prefilter_by_artists(
            activity, song_artist, notified_artists(notification_artist)
        )
    )
    pairs = daily_plays.groupBy("artist_id", "user_key").agg(
        F.sum("play_cnt").alias("play_cnt"), F.max("play_day").alias("last_play_day")
    )
    return pairs.filter(
        (F.col("play_cnt") >= min_plays) & (F.col("last_play_day") < cutoff_date)
    )


def listening_sessions(
    activity: DataFrame, song_artist: DataFrame, gap: int = 1800
) -> DataFrame:
    """Group plays into sessions of (user_key, session_start, session_end, play_cnt, artist_cnt).

    Times are in epoch seconds. A session ends after more than `gap` seconds of inactivity, so a
    time bucket of that length never spans two sessions. Plays are therefore pre-aggregated to one
    row per user and bucket, which keeps each user's window partition small even for hot keys.
    """
    plays = get_timestamped_plays(activity).withColumn(
        "spell", F.floor(F.col("played_at") / max(gap, 1))
    )
    user_codes = build_user_codes(plays, count_credits(song_artist))
    plays = user_codes.encode(plays)
    buckets = plays.groupBy("user_key", "spell").agg(
        F.min("played_at").alias("first"),
        F.max("played_at").alias("last"),
        F.count("*").alias("play_cnt"),
    )
    user_window = Window.partitionBy("user_key").orderBy("spell")
    continues_session = F.col("first") - F.lag("last").over(user_window) <= gap
    new_session_start = F.when(continues_session, None).otherwise(F.col("first"))
    buckets = buckets.withColumn("opening", new_session_start)
    buckets = buckets.withColumn("session_start", F.max("opening").over(user_window))
    buckets = materialize(buckets, "spells")
    session_keys = ["user_key", "session_start"]
    bucket_artists = count_by_artist(plays.drop("played_at"), song_artist).drop(
        "play_cnt"
    )
    session_artists = bucket_artists.join(buckets, ["user_key", "spell"]).groupBy(
        *session_keys
    )
    sessions = buckets.groupBy(*session_keys).agg(
        F.max("last").alias("session_end"), F.sum("play_cnt").alias("play_cnt")
    )
    artist_counts = session_artists.agg(
        F.count_distinct("artist_id").alias("artist_cnt")
    )
    return user_codes.decode(
        sessions.join(artist_counts, session_keys, "left").fillna(0, "artist_cnt")
    )


def get_timestamped_plays(activity: DataFrame) -> DataFrame:
    """Return (user_key, song_id, played_at) for plays with a user, a song and a valid timestamp."""
    played_at = parse_epoch_seconds(F.col("played_at")).alias("played_at")
    plays = drop_incomplete(activity, need_times=False).select(
        "user_key", "song_id", played_at
    )
    return plays.filter(F.isnotnull("played_at"))


def get_dated_clicks(clicks: DataFrame) -> DataFrame:
    """Return (notification_id, user_key, click_day) for valid clicks with a parseable date."""
    click_day = parse_day(F.col("click_date")).alias("click_day")
    dated_clicks = valid_clicks(clicks).select("notification_id", "user_key", click_day)
    return dated_clicks.filter(F.isnotnull("click_day"))


def _count_daily_user_plays(activity: DataFrame, song_artist: DataFrame) -> DataFrame:
    """Return (user_key, play_day, artist_id, play_cnt) for plays with a valid date."""
    play_day = parse_day(F.col("play_date")).alias("play_day")
    plays = drop_incomplete(activity, need_times=False).select(
        "user_key", "song_id", play_day
    )
    return count_by_artist(plays.filter(F.isnotnull("play_day")), song_artist)


def _count_daily_users(
    user_days: DataFrame, group_col: str, day_col: str, count_col: str
) -> DataFrame:
    """Return (`group_col`, `day_col`, `count_col`, user_cnt, new_user_cnt).

    Each window partition holds only one row per day.
    """
    first_day = F.min(day_col).over(Window.partitionBy(group_col, "user_key"))
    flagged = user_days.withColumn("is_new", F.col(day_col) == first_day)
    return flagged.groupBy(group_col, day_col).agg(
        F.sum(count_col).alias(count_col),
        F.count("*").alias("user_cnt"),
        F.count_if("is_new").alias("new_user_cnt"),
    )
