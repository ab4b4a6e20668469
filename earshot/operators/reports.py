"""Build the click reports.

In the notification and cluster reports, `ctr` is the clicked audience size divided by the predicted
audience size, where the predicted audience is the subset of the clicked audience that the model can
score. It is therefore never below 1 and measures how much of an audience the model misses. For
click rates between 0 and 1, see `earshot.operators.targeting`.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.model import FactorModel
from earshot.operators.audiences import cluster_by_clicks
from earshot.operators.clicks import (
    partition_clicks_by_user,
    distinct_clicks,
    distinct_links,
)
from earshot.operators.scoring import with_scores
from earshot.operators.sizing import is_broadcastable
from earshot.sources.scratch import materialize


def add_ctr(
    df: DataFrame, clicks_col: str = "clicked_cnt", base: str = "predicted_cnt"
) -> DataFrame:
    """Add `ctr` as the unrounded ratio of `clicks_col` to `base`, or null where `base` is 0."""
    return df.withColumn("ctr", F.try_divide(clicks_col, base))


def sort_by_ctr(report: DataFrame) -> DataFrame:
    """Sort by `ctr` descending, breaking ties on the remaining columns."""
    return report.orderBy(
        F.desc("ctr"), *(name for name in report.columns if name != "ctr")
    )


def compute_audience_sizes(scored: DataFrame, **conditions: Column) -> DataFrame:
    """Aggregate pairs with `click_cnt` and `score` to (artist_id, clicked_cnt, predicted_cnt, ...).

    Both sizes are computed in a single pass, without collecting user lists. Each keyword argument
    adds a column counting the clicks that satisfy its condition.
    """
    conditions = {
        "clicked_cnt": F.lit(True),
        "predicted_cnt": F.isnotnull("score"),
        **conditions,
    }
    return scored.groupBy("artist_id").agg(
        *(
            F.sum(F.when(condition, F.col("click_cnt")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )


def compute_audience_sizes_from_triples(
    model: FactorModel, triples: DataFrame, **conditions: Column
) -> DataFrame:
    """Compute audience sizes from click triples; two notifications for one artist count twice."""
    pairs = triples.select("user_key", "artist_id", F.lit(1).alias("click_cnt"))
    return compute_audience_sizes(with_scores(model, pairs), **conditions)


def compute_audience_sizes_from_clicks(
    model: FactorModel, clicks: DataFrame, notification_artist: DataFrame
) -> DataFrame:
    """Compute audience sizes from a click log, shuffling it once if the links can be broadcast.

    A large catalogue is first filtered to the notified artists, so its size adds no shuffle.
    """
    if not is_broadcastable(model.artist_factors):
        notified_factors = materialize(
            model.factors_of(notification_artist), "notified-artists"
        )
        model = replace(model, artist_factors=notified_factors)
    if is_broadcastable(distinct_links(notification_artist)) and not is_broadcastable(
        model.users
    ):
        clicks = partition_clicks_by_user(clicks)
    return compute_audience_sizes_from_triples(
        model, distinct_clicks(clicks, notification_artist)
    )


def sum_audience_sizes(*sizes: DataFrame) -> DataFrame:
    """Sum the results of `compute_audience_sizes` over disjoint sets of clicks."""
    combined = sizes[0]
    for df in sizes[1:]:
        combined = combined.unionByName(df)
    return combined.groupBy("artist_id").agg(
        F.sum("clicked_cnt").alias("clicked_cnt"),
        F.sum("predicted_cnt").alias("predicted_cnt"),
    )


def build_notification_report(
    sizes: DataFrame, notification_artist: DataFrame
) -> DataFrame:
    """Return (notification_id, cluster_id, clicked_cnt, predicted_cnt, ctr).

    `cluster_id` is the artist id. Every row of `notification_artist`, clicked or not, gets its
    artist's metrics, provided that the model can score at least one click on that artist.
    """
    joined = notification_artist.join(
        sizes.filter(F.col("predicted_cnt") > 0), "artist_id"
    )
    cluster_id = F.col("artist_id").alias("cluster_id")
    return add_ctr(
        joined.select("notification_id", cluster_id, "clicked_cnt", "predicted_cnt")
    )


def build_cluster_report(
    model: FactorModel, evaluation: DataFrame, user_col: str = "user_key"
) -> DataFrame:
    """Return (cluster_id, clicked_cnt, predicted_cnt, ctr) per cluster of artists.

    A cluster holds artists with identical clicked audiences. `evaluation` has one (user_id,
    artist_id) row per click, and users are looked up in the model by `user_col`. The model scores
    the same users for every known artist in a cluster and none for unknown artists, so the counts
    are aggregated with max.
    """
    pairs = evaluation.groupBy(*dict.fromkeys(["user_id", user_col]), "artist_id")
    pairs = materialize(pairs.agg(F.count("*").alias("click_cnt")), "click-counts")
    clusters = cluster_by_clicks(pairs).select("artist_id", "cluster_id")
    scored = with_scores(model, pairs.select(user_col, "artist_id", "click_cnt"))
    sizes = compute_audience_sizes(scored).join(clusters, "artist_id")
    per_cluster = sizes.groupBy("cluster_id").agg(
        F.max("clicked_cnt").alias("clicked_cnt"),
        F.max("predicted_cnt").alias("predicted_cnt"),
    )
    return add_ctr(per_cluster.filter(F.col("predicted_cnt") > 0))
