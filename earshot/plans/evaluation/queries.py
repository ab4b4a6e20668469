"""Queries that evaluate the saved model against the click log."""

from pyspark.sql import DataFrame, SparkSession

from earshot.model import ALSSettings
from earshot.operators import diagnostics, propensity
from earshot.operators.clicks import click_counts, clicked_pairs, distinct_clicks
from earshot.operators.distributions import score_auc
from earshot.operators.plays import prefilter_by_artists, play_counts
from earshot.operators.reports import compute_audience_sizes, add_ctr
from earshot.operators.scoring import (
    exceeds_min_score,
    score_pairs,
    sort_by_artist_user,
    with_scores,
)
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model


def score_clicked_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each click triple covered by the model, sorted by artist and user."""
    inputs = Inputs(spark, sf_dir)
    triples = distinct_clicks(inputs.clicks, inputs.notification_artist)
    scored = score_pairs(load_model(spark, sf_dir), triples)
    return sort_by_artist_user(scored.select("artist_id", "user_id", "score"))


def positive_prediction_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total, scored and positively scored clicks per artist, and add the CTR."""
    inputs = Inputs(spark, sf_dir)
    pairs = click_counts(inputs.clicks, inputs.notification_artist)
    sizes = compute_audience_sizes(
        with_scores(load_model(spark, sf_dir), pairs),
        positive_cnt=exceeds_min_score(0.0),
    )
    return add_ctr(sizes, base="positive_cnt")


def cold_start_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down unscored click triples per artist: unknown user, no user vector, unknown artist."""
    inputs = Inputs(spark, sf_dir)
    triples = distinct_clicks(inputs.clicks, inputs.notification_artist)
    return diagnostics.cold_start_report(load_model(spark, sf_dir), triples)


def click_auc_by_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the AUC of the scores for clickers versus non-clickers, per notified artist."""
    model = load_model(spark, sf_dir)
    inputs = Inputs(spark, sf_dir)
    links = inputs.notification_artist
    clicked = clicked_pairs(inputs.clicks, links)
    return score_auc(model.known_users, model.factors_of(links), clicked)
