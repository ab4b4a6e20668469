"""Queries for notification targeting strategies and their click-through rates (CTR)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators import targeting, tastes
from earshot.operators.clicks import clicked_pairs, distinct_links, notified_artists
from earshot.operators.distributions import score_histogram, score_quantiles
from earshot.operators.listening import favourite_artists
from earshot.operators.ordering import add_running_totals
from earshot.operators.plays import (
    get_distinct_listeners,
    prefilter_by_artists,
    play_counts,
)
from earshot.operators.reports import add_ctr
from earshot.operators.top_k import top_artists, top_users
from earshot.plans.targeting import jobs
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.scratch import materialize, scratch_path

THRESHOLD_PERCENTS = (50, 90, 99)


def targeted_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each notification's CTR when targeting the top 100 users of each of its artists."""
    model = load_model(spark, sf_dir)
    inputs = Inputs(spark, sf_dir)
    links = inputs.notification_artist
    audiences = top_users(model.known_users, model.factors_of(links), k=100)
    return targeting.targeted_ctr(audiences, inputs.clicks, links)


def listener_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each notification's baseline CTR, targeting all listeners of its artists."""
    inputs = Inputs(spark, sf_dir)
    links = inputs.notification_artist
    audiences = get_distinct_listeners(
        *prefilter_by_artists(inputs.activity, inputs.song_artist, links)
    )
    return targeting.compute_audience_response(audiences, inputs.clicks, links)


def notification_send_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each notification's send list from the top-scoring 1% of users per artist."""
    return jobs.write_send_lists(
        spark, sf_dir, sf_dir, scratch_path(spark, "send-lists")
    )


def capped_send_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the send lists with each user capped at their three top-scoring notifications."""
    output_dir = scratch_path(spark, "send-lists")
    return jobs.write_send_lists(spark, sf_dir, sf_dir, output_dir, most_per_user=3)


def best_send_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the hour of day when the most users play each notification's artists."""
    inputs = Inputs(spark, sf_dir)
    return targeting.find_best_send_hours(
        inputs.activity, inputs.song_artist, inputs.notification_artist
    )


def strategy_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare four targeting strategies by send volume, CTR and clicks captured."""
    model = load_model(spark, sf_dir)
    inputs = Inputs(spark, sf_dir)
    links = distinct_links(inputs.notification_artist)
    users = model.known_users
    artists = model.factors_of(links)
    user_artist_plays = play_counts(
        *prefilter_by_artists(inputs.activity, inputs.song_artist, links)
    )
    user_artist_plays = materialize(user_artist_plays, "play-counts")
    audiences = {
        "all_listeners": user_artist_plays,
        "favourite_artist": favourite_artists(user_artist_plays, k=1),
        "top_100_users": top_users(users, artists, k=100),
        "best_scoring_artist": top_artists(users, artists, k=1),
    }
    return targeting.compare_strategies(audiences, inputs.clicks, links)


def single_artist_cluster_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute CTR when each user is targeted only for their top-scoring notified artist."""
    return jobs.target_by_artist(spark, sf_dir, sf_dir, scratch_path(spark, "clusters"))


def taste_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each user to one of ten taste clusters, with their distance from its centroid."""
    assignments, _ = tastes.cluster_users_by_taste(
        load_model(spark, sf_dir).user_factors
    )
    return assignments


def taste_cluster_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute CTR when each taste cluster is targeted only for its best-matching artist."""
    return jobs.target_by_taste(spark, sf_dir, sf_dir, scratch_path(spark, "clusters"))


def learned_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model and return the top 100 users per notified artist and whether they clicked."""
    return jobs.learn_audiences(spark, sf_dir, scratch_path(spark, "audiences"))


def click_share_by_score_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cumulative reach and CTR per 0.1-wide score band, for choosing a send threshold."""
    model = load_model(spark, sf_dir)
    inputs = Inputs(spark, sf_dir)
    links = inputs.notification_artist
    clicked = clicked_pairs(inputs.clicks, links)
    bands = score_histogram(model.known_users, model.factors_of(links), clicked)
    cumulative_columns = {"reach_cnt": "pair_cnt", "reach_clicked_cnt": "clicked_cnt"}
    bands = add_running_totals(bands, [F.desc("band")], cumulative_columns)
    return add_ctr(bands, "reach_clicked_cnt", "reach_cnt")


def approx_score_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the score thresholds for the top 50%, 10% and 1% of users per notified artist."""
    model = load_model(spark, sf_dir)
    artists = model.factors_of(
        notified_artists(Inputs(spark, sf_dir).notification_artist)
    )
    quantiles = score_quantiles(
        model.user_factors, artists, [p / 100 for p in THRESHOLD_PERCENTS]
    )
    thresholds = F.map_from_arrays(F.lit(list(THRESHOLD_PERCENTS)), "cuts")
    exploded = quantiles.select(
        "artist_id", "user_cnt", F.explode(thresholds).alias("percent", "threshold")
    )
    return exploded.select("artist_id", "percent", "user_cnt", "threshold")
