"""Build notification audiences and estimate their click rates.

There is no notification delivery log, so these rates are offline estimates: the fraction of a
target audience that clicked, between 0 and 1.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.clicks import distinct_clickers, distinct_links, valid_clicks
from earshot.operators.listening import get_timestamped_plays
from earshot.operators.ordering import top_k_per_group
from earshot.operators.plays import count_by_artist, prefilter_by_artists
from earshot.operators.reports import add_ctr
from earshot.operators.skew import join_skewed


def join_audiences_to_notifications(
    audiences: DataFrame, notification_artist: DataFrame
) -> DataFrame:
    """Join each row of an artist's audience to each of that artist's notifications."""
    return join_skewed(audiences, distinct_links(notification_artist), "artist_id")


def compute_audience_response(
    audiences: DataFrame, clicks: DataFrame, notification_artist: DataFrame
) -> DataFrame:
    """Return (notification_id, audience_cnt, clicked_cnt, outside_cnt, ctr) per linked notification.

    A notification's audience is the union of its artists' (artist_id, user_key) `audiences`.
    `clicked_cnt` counts clickers in that audience and `outside_cnt` counts all other clickers.
    `ctr` is null if the audience is empty.
    """
    key_columns = ["notification_id", "user_key"]
    members = join_audiences_to_notifications(audiences, notification_artist).select(
        *key_columns
    )
    members_and_clicks = members.withColumn("member", F.lit(True)).union(
        valid_clicks(clicks).select(*key_columns, F.lit(False))
    )
    user_flags = members_and_clicks.groupBy(*key_columns).agg(
        F.bool_or("member").alias("member"),
        F.bool_or(~F.col("member")).alias("clicked"),
    )
    counts = user_flags.groupBy("notification_id").agg(
        F.count_if("member").alias("audience_cnt"),
        F.count_if(F.col("member") & F.col("clicked")).alias("clicked_cnt"),
        F.count_if(~F.col("member")).alias("outside_cnt"),
    )
    notifications = (
        distinct_links(notification_artist).select("notification_id").distinct()
    )
    report = notifications.join(counts, "notification_id", "left")
    return add_ctr(report.fillna(0, counts.columns[1:]), base="audience_cnt")


def targeted_ctr(
    audiences: DataFrame, clicks: DataFrame, notification_artist: DataFrame
) -> DataFrame:
    """Return (notification_id, audience_cnt, clicked_cnt, ctr), excluding empty audiences."""
    response = compute_audience_response(audiences, clicks, notification_artist)
    return response.filter(F.col("audience_cnt") > 0).drop("outside_cnt")


def build_send_lists(audiences: DataFrame, notification_artist: DataFrame) -> DataFrame:
    """Return (notification_id, user_key, artist_id, score), one row per notification and recipient.

    If a user is in the scored `audiences` of several artists, the highest-scoring artist is kept.
    """
    recipients = join_audiences_to_notifications(
        audiences.select("user_key", "artist_id", "score"), notification_artist
    )
    top_artist = F.min_by("artist_id", F.struct(-F.col("score"), "artist_id"))
    return recipients.groupBy("notification_id", "user_key").agg(
        top_artist.alias("artist_id"), F.max("score").alias("score")
    )


def cap_per_user(send_lists: DataFrame, max_per_user: int) -> DataFrame:
    """Keep each user's top `max_per_user` rows by score, breaking ties by lowest notification id."""
    order = [F.desc("score"), "notification_id"]
    return top_k_per_group(send_lists, ["user_key"], order, max_per_user).select(
        *send_lists.columns
    )


def compare_strategies(
    audiences: Mapping[str, DataFrame],
    clicks: DataFrame,
    notification_artist: DataFrame,
) -> DataFrame:
    """Return (strategy, sent_cnt, clicked_cnt, ctr, recall) per strategy over all notifications.

    `audiences` is keyed by strategy name. `sent_cnt` is the number of pushes a strategy would send,
    and `recall` is the fraction of all clicks on linked notifications that its audiences cover.
    """

    def summarize_strategy(strategy: str) -> DataFrame:
        return compute_audience_response(
            audiences[strategy], clicks, notification_artist
        ).select(
            F.lit(strategy).alias("strategy"),
            F.expr("coalesce(sum(audience_cnt), 0) AS sent_cnt"),
            F.expr("coalesce(sum(clicked_cnt), 0) AS clicked_cnt"),
            F.expr("try_divide(sum(clicked_cnt), sum(audience_cnt)) AS ctr"),
            F.expr(
                "try_divide(sum(clicked_cnt), sum(clicked_cnt + outside_cnt)) AS recall"
            ),
        )

    return reduce(DataFrame.union, map(summarize_strategy, audiences))


def find_best_send_hours(
    activity: DataFrame, song_artist: DataFrame, notification_artist: DataFrame
) -> DataFrame:
    """Return (notification_id, send_hour, listener_cnt) with each notification's best UTC hour.

    The best hour of day has the most distinct users playing the notification's artists; ties go to
    the earliest hour. Counting users rather than plays stops one hot key from dominating.
    """
    send_hour = F.expr("int(played_at div 3600 % 24) AS send_hour")
    plays = get_timestamped_plays(activity).select("user_key", "song_id", send_hour)
    hourly_plays = count_by_artist(
        *prefilter_by_artists(plays, song_artist, notification_artist)
    )
    hourly_listeners = join_audiences_to_notifications(
        hourly_plays.drop("play_cnt"), notification_artist
    )
    counts = hourly_listeners.groupBy("notification_id", "send_hour").agg(
        F.count_distinct("user_key").alias("listener_cnt")
    )
    order = [F.desc("listener_cnt"), "send_hour"]
    return top_k_per_group(counts, ["notification_id"], order, 1).drop("rank")


def compute_cluster_click_rates(
    members: DataFrame, clicks: DataFrame, notification_artist: DataFrame
) -> DataFrame:
    """Return (cluster_id, notification_id, artist_id, audience_cnt, clicked_cnt, ctr).

    `members` is a materialized (user_key, cluster_id, artist_id) table that assigns each user to
    one cluster and each cluster to one target artist. The result has a row for each cluster and
    each of its artist's notifications.
    """
    sizes = members.groupBy("cluster_id", "artist_id").agg(
        F.count("*").alias("audience_cnt")
    )
    grouped_clicks = members.join(distinct_clickers(clicks), "user_key").groupBy(
        "cluster_id", "notification_id"
    )
    report = sizes.join(distinct_links(notification_artist), "artist_id").join(
        grouped_clicks.agg(F.count("*").alias("clicked_cnt")),
        ["cluster_id", "notification_id"],
        "left",
    )
    return add_ctr(report.fillna(0, ["clicked_cnt"]), base="audience_cnt")
