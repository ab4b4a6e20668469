"""Attribute notification clicks to artists. Click dates are ignored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.sizing import estimate_grouping_partitions, input_bytes
from earshot.operators.skew import pre_aggregate, join_and_reduce, join_skewed

# Bytes of click log per hash bucket when assigning user ids.
_NUMBERED_BYTES = 8 * 1024 * 1024


def distinct_links(notification_artist: DataFrame) -> DataFrame:
    """Return the distinct (notification_id, artist_id) pairs, dropping rows with nulls."""
    return notification_artist.dropna().distinct()


def notified_artists(notification_artist: DataFrame) -> DataFrame:
    """Return the distinct non-null artist ids, including from rows with a null notification id."""
    return notification_artist.select("artist_id").dropna().distinct()


def valid_clicks(clicks: DataFrame) -> DataFrame:
    """Return the clicks with a non-null notification and user, keeping duplicates."""
    return clicks.filter(
        F.col("notification_id").isNotNull() & F.col("user_key").isNotNull()
    )


def distinct_clickers(clicks: DataFrame) -> DataFrame:
    """Return the distinct (notification_id, user_key) pairs among valid clicks."""
    return valid_clicks(clicks).select("notification_id", "user_key").distinct()


def partition_clicks_by_user(clicks: DataFrame) -> DataFrame:
    """Return (notification_id, user_key), partially deduplicated and partitioned by user.

    Full deduplication and joins on the user then need no further shuffle. Duplicates are
    pre-aggregated map-side, so a hot user contributes at most one row per notification at a time.
    """
    pairs = valid_clicks(clicks).selectExpr(
        "notification_id", "user_key", "1 AS click_cnt"
    )
    pre_aggregated = pre_aggregate(pairs, "click_cnt", key="user_key").drop("click_cnt")
    return pre_aggregated.repartition(estimate_grouping_partitions(clicks), "user_key")


def clicks_with_artists(clicks: DataFrame, notification_artist: DataFrame) -> DataFrame:
    """Join each click to every artist of its notification. Duplicates on either side multiply."""
    return join_skewed(clicks, notification_artist.dropna(), "notification_id")


def evaluation_rows(clicks: DataFrame, notification_artist: DataFrame) -> DataFrame:
    """Return (notification_id, user_key, artist_id) per click and artist, keeping duplicates."""
    pairs = valid_clicks(clicks).select("notification_id", "user_key")
    return clicks_with_artists(pairs, notification_artist)


def distinct_clicks(clicks: DataFrame, notification_artist: DataFrame) -> DataFrame:
    """Return the click triples (distinct evaluation rows), at most one per user and link."""
    links = distinct_links(notification_artist)
    return join_skewed(distinct_clickers(clicks), links, "notification_id", like=clicks)


def click_counts(clicks: DataFrame, notification_artist: DataFrame) -> DataFrame:
    """Count evaluation rows per user and artist, returning (user_key, artist_id, click_cnt)."""
    return join_and_reduce(
        valid_clicks(clicks).selectExpr(
            "notification_id", "user_key", "1 AS click_cnt"
        ),
        notification_artist.dropna().groupBy("notification_id", "artist_id").count(),
        key="notification_id",
        by=["user_key", "artist_id"],
        value="click_cnt",
        weight="count",
    )


def click_counts_with_user_ids(
    clicks: DataFrame, notification_artist: DataFrame
) -> DataFrame:
    """Like `click_counts`, but replace `user_key` with a `user_id` that needs no dictionary.

    Users are hashed into buckets and numbered within each, so ids form long contiguous ranges.
    """
    num_buckets = min(input_bytes(clicks) // _NUMBERED_BYTES + 1, 2**20)
    counts = valid_clicks(clicks).groupBy("notification_id", "user_key").count()
    bucketed = counts.withColumn(
        "lot", F.pmod(F.xxhash64("user_key"), F.lit(num_buckets))
    )
    rank_in_bucket = F.dense_rank().over(Window.partitionBy("lot").orderBy("user_key"))
    with_ids = bucketed.withColumn(
        "user_id", F.shiftleft("lot", 32) + rank_in_bucket
    ).drop("user_key")
    links = notification_artist.dropna().groupBy("notification_id", "artist_id")
    joined = join_skewed(
        with_ids, links.agg(F.count("*").alias("links")), "notification_id"
    )
    click_cnt = F.sum(F.col("count") * F.col("links")).alias("click_cnt")
    return joined.groupBy("lot", "user_id", "artist_id").agg(click_cnt).drop("lot")


def clicked_pairs(clicks: DataFrame, notification_artist: DataFrame) -> DataFrame:
    """Return each distinct (user_key, artist_id) with a click on an artist's notification."""
    return click_counts(clicks, notification_artist).drop("click_cnt")


def candidate_pairs(df: DataFrame, user_col: str = "user_key") -> DataFrame:
    """Aggregate evaluation rows or click triples so that each pair is scored only once.

    Returns (`user_col`, artist_id, click_cnt).
    """
    return df.groupBy(user_col, "artist_id").agg(F.count("*").alias("click_cnt"))
