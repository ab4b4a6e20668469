"""Queries for audience membership and audience overlap between artists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import overlap, similarity
from earshot.operators.audiences import (
    build_audience_lists,
    cluster_artists,
    cluster_audiences,
    cluster_by_clicks,
)
from earshot.operators.clicks import (
    candidate_pairs,
    click_counts,
    distinct_clicks,
    distinct_links,
    click_counts_with_user_ids,
)
from earshot.operators.dictionary import build_user_dictionary
from earshot.operators.plays import get_distinct_listeners, prefilter_by_artists
from earshot.operators.scoring import score_pairs
from earshot.plans.audiences import jobs
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.scratch import materialize, scratch_path


def clicked_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids of each artist's clicking users and of the notifications linked to it."""
    inputs = Inputs(spark, sf_dir)
    users = build_user_dictionary(plays=inputs.activity, clicks=inputs.clicks)
    pairs = candidate_pairs(distinct_clicks(inputs.clicks, inputs.notification_artist))
    notifications = distinct_links(inputs.notification_artist).groupBy("artist_id")
    notifications = notifications.agg(
        F.sort_array(F.collect_list("notification_id")).alias("notification_ids")
    )
    audiences = build_audience_lists(pairs.join(users, "user_key"))
    return audiences.withColumn("clicked_cnt", F.size("user_ids").cast("bigint")).join(
        notifications, "artist_id"
    )


def predicted_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids of each artist's clicking users that the saved model can score."""
    inputs = Inputs(spark, sf_dir)
    pairs = candidate_pairs(distinct_clicks(inputs.clicks, inputs.notification_artist))
    audiences = build_audience_lists(score_pairs(load_model(spark, sf_dir), pairs))
    return audiences.withColumn("predicted_cnt", F.size("user_ids").cast("bigint"))


def clicked_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster artists that have identical per-user click counts."""
    inputs = Inputs(spark, sf_dir)
    pairs = click_counts_with_user_ids(inputs.clicks, inputs.notification_artist)
    pairs = materialize(pairs, "click-counts")
    assignments = cluster_by_clicks(pairs)
    sizes = cluster_audiences(pairs, assignments).groupBy("cluster_id")
    sizes = sizes.agg(
        F.sum("click_cnt").alias("clicked_cnt"), F.count("*").alias("user_cnt")
    )
    return cluster_artists(assignments).join(sizes, "cluster_id")


def predicted_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster artists that have identical lists of scored users, and include each cluster's list."""
    inputs = Inputs(spark, sf_dir)
    pairs = click_counts(inputs.clicks, inputs.notification_artist)
    scored = score_pairs(load_model(spark, sf_dir), pairs)
    scored = materialize(
        scored.select("artist_id", "user_id", "click_cnt"), "scored-clicks"
    )
    assignments = cluster_by_clicks(scored)
    audiences = build_audience_lists(
        cluster_audiences(scored, assignments), "cluster_id"
    )
    return cluster_artists(assignments).join(audiences, "cluster_id")


def export_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each artist's clicked audience, flagging users who are also in the predicted one."""
    return jobs.export_audiences(
        spark, sf_dir, sf_dir, scratch_path(spark, "audiences")
    )


def audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute listener overlap between artists with notifications, to find competing campaigns."""
    inputs = Inputs(spark, sf_dir)
    filtered_inputs = prefilter_by_artists(
        inputs.activity, inputs.song_artist, inputs.notification_artist
    )
    return overlap.audience_overlap(get_distinct_listeners(*filtered_inputs))


def merge_similar_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transitively cluster artists sharing half their listeners, so they can use one audience."""
    inputs = Inputs(spark, sf_dir)
    return similarity.merge_similar_audiences(
        get_distinct_listeners(inputs.activity, inputs.song_artist)
    )


def approx_similar_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of artists with nearly identical listener sets across the whole catalogue.

    A few false negatives would be acceptable, but the result is exact: the exact search costs
    little more than building the listener sets, which a sketch would also need.
    """
    inputs = Inputs(spark, sf_dir)
    return similarity.similar_audiences(
        get_distinct_listeners(inputs.activity, inputs.song_artist)
    )
