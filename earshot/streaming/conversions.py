"""Streaming conversion tracking: match clicks to subsequent plays of the notification's artist.

Either side can arrive first and arbitrarily late, so a stream-stream join would have to keep every
play in state indefinitely. Because the window spans whole days, only a user's first play of an
artist on each day is needed. Those plays and the distinct clicks are stored in tables partitioned
by day, and each batch reads only the partitions it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earshot.concurrency import map_concurrently
from earshot.operators.bloom import might_contain
from earshot.operators.clicks import clicks_with_artists, distinct_links
from earshot.operators.codes import build_user_codes
from earshot.operators.listening import get_dated_clicks, get_timestamped_plays
from earshot.operators.plays import filter_credits_by_artists, deduplicate_credits
from earshot.operators.sizing import is_broadcastable
from earshot.operators.skew import join_and_reduce
from earshot.sources.feeds import ACTIVITY, NOTIFICATION_CLICKS
from earshot.sources.inputs import Inputs
from earshot.sources.scratch import materialize
from earshot.sources.store import Store, Table
from earshot.streaming.sinks import TriggerConfig, start_store_sink

# Attribution window: a play matches on the day of the click or the next day, in UTC.
WINDOW_DAYS = 2
# A batch with more distinct days than this skips partition pruning and scans the full tables.
_MAX_LISTED_DAYS = 1_000


def _merge_earliest_matches(matches: DataFrame) -> DataFrame:
    grouped = matches.groupBy("notification_id", "user_key", "click_day", "artist_id")
    return grouped.agg(F.min("first_played_at").alias("first_played_at"))


MATCHES = Table("matches", _merge_earliest_matches)
_FIRST_PLAYS = Table("first_plays", partition_by="day")
_CLICKS = Table("clicks", partition_by="day")


def match_clicks_to_plays(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain `MATCHES` (notification_id, user_key, click_day, artist_id, first_played_at)."""
    inputs = Inputs(spark, input_folder)
    links = distinct_links(inputs.notification_artist)
    credits = deduplicate_credits(filter_credits_by_artists(inputs.song_artist, links))

    def write_batch(store: Store, batch_df: DataFrame, commit_properties: dict) -> None:
        new_plays, new_clicks = map_concurrently(
            spark,
            lambda df: materialize(df, "arrivals"),
            [_get_first_plays(batch_df, credits), _get_daily_clicks(batch_df, links)],
        )
        matches = _match_clicks_to_plays(new_clicks, new_plays)
        if _CLICKS in store:
            existing_plays = _filter_to_window(store.read(_FIRST_PLAYS), new_clicks, +1)
            existing_clicks = _filter_to_window(store.read(_CLICKS), new_plays, -1)
            matches = matches.union(_match_clicks_to_plays(new_clicks, existing_plays))
            matches = matches.union(_match_clicks_to_plays(existing_clicks, new_plays))
        appends = {
            _FIRST_PLAYS: new_plays,
            _CLICKS: new_clicks,
            MATCHES: _merge_earliest_matches(matches),
        }
        store.commit(add=appends, properties=commit_properties)

    events = get_timestamped_plays(inputs.stream(ACTIVITY, pace.max_files)).unionByName(
        get_dated_clicks(inputs.stream(NOTIFICATION_CLICKS, pace.max_files)),
        allowMissingColumns=True,
    )
    return start_store_sink(events, store_folder, pace, write_batch)


def _get_first_plays(events: DataFrame, credits: DataFrame) -> DataFrame:
    """Return (user_key, artist_id, day, first_played_at), with `day` in days since the epoch."""
    plays = events.filter(F.isnotnull("song_id")).selectExpr(
        "user_key",
        "song_id",
        "int(played_at div 86400) AS day",
        "played_at AS first_played_at",
    )
    group_cols = ["user_key", "artist_id", "day"]
    user_codes = build_user_codes(plays, credits)
    first_plays = join_and_reduce(
        user_codes.encode(plays),
        credits,
        "song_id",
        group_cols,
        "first_played_at",
        F.min,
    )
    return user_codes.decode(first_plays)


def _get_daily_clicks(events: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct (notification_id, user_key, day, artist_id) clicks."""
    clicks = events.filter(F.isnotnull("notification_id")).select(
        "notification_id", "user_key", F.unix_date("click_day").alias("day")
    )
    return clicks_with_artists(clicks.distinct(), links)


def _match_clicks_to_plays(clicks: DataFrame, plays: DataFrame) -> DataFrame:
    window_days = F.sequence("day", F.col("day") + WINDOW_DAYS - 1)
    click_windows = clicks.withColumn("click_day", F.date_from_unix_date("day"))
    click_windows = click_windows.withColumn("day", F.explode(window_days))
    join_keys = ["user_key", "artist_id", "day"]
    if not (is_broadcastable(clicks) or is_broadcastable(plays)):
        # Few plays follow a click, so a Bloom filter drops most of them before the shuffle.
        plays = plays.filter(might_contain(click_windows.select(*join_keys)))
    return click_windows.join(plays, join_keys).select(
        "notification_id", "user_key", "click_day", "artist_id", "first_played_at"
    )


def _filter_to_window(
    existing_df: DataFrame, new_df: DataFrame, direction: int
) -> DataFrame:
    """Prune `existing_df` to the window after (+1) or before (-1) each day in `new_df`."""
    days = new_df.select("day").distinct().take(_MAX_LISTED_DAYS + 1)
    if len(days) > _MAX_LISTED_DAYS:
        return existing_df
    window_days = {
        row.day + direction * offset for row in days for offset in range(WINDOW_DAYS)
    }
    return existing_df.filter(F.col("day").isin(sorted(window_days)))
