"""The main job, whose training and reporting stages can run together or separately."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from earshot.model import FactorModel, ALSSettings
from earshot.operators.clicks import candidate_pairs, distinct_clicks
from earshot.operators.dictionary import build_user_dictionary
from earshot.operators.intervals import ctr_intervals
from earshot.operators.reports import (
    compute_audience_sizes_from_clicks,
    build_notification_report,
    sort_by_ctr,
)
from earshot.operators.scoring import with_scores
from earshot.plans.models.jobs import train_model
from earshot.sources import files
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.outputs import write_csv
from earshot.sources.scratch import frees_scratch

# Start points: train and then report, or only report.
FROM_TRAINING = 1
FROM_SAVED_MODEL = 2

# Subfolders of the output folder.
MODEL_FOLDER = "model"
REPORT_FOLDER = "ctr"


@frees_scratch
def run_campaign(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    start_point: int = FROM_TRAINING,
    *,
    model_folder: str | None = None,
    settings: ALSSettings = ALSSettings(),
    overwrite: bool = False,
    separate_dictionaries: bool = False,
    text_notification_id: bool = True,
) -> DataFrame | None:
    """Train and save a model, then write and return the notification report.

    Start point 2 resumes from the saved model without reading plays or modifying the model; any
    higher value is a no-op that returns None. `model_folder` defaults to ``model`` under
    `output_folder`, and an existing model is replaced only if `overwrite` is set. The report always
    overwrites ``ctr``. For CSV input, notification ids are compared as strings, so 007 differs from
    7; disable `text_notification_id` to parse them as integers, as in typed tables.
    """
    if start_point > FROM_SAVED_MODEL:
        return None
    model_folder = model_folder or files.join_path(output_folder, MODEL_FOLDER)
    if start_point <= FROM_TRAINING:
        train_model(spark, input_folder, model_folder, settings, overwrite)
    inputs = Inputs(spark, input_folder, text_notification_id)
    report = notification_ctr(
        load_model(spark, model_folder),
        inputs.clicks,
        inputs.notification_artist,
        separate_dictionaries,
    )
    return write_ctr_report(report, output_folder)


def notification_ctr(
    model: FactorModel,
    clicks: DataFrame,
    notification_artist: DataFrame,
    separate_dictionaries: bool = False,
) -> DataFrame:
    """Compute the CTR for each notification and artist.

    Returns (notification_id, cluster_id, clicked_cnt, predicted_cnt, ctr). With
    `separate_dictionaries`, clickers get new ids instead of those in the model's dictionary, so the
    most active clicker is scored as the most active listener. Use this only to reconcile with
    legacy reports that were generated this way.
    """
    if separate_dictionaries:
        model = replace(
            model,
            users=build_user_dictionary(clicks=clicks).select("user_id", "user_key"),
        )
    audience_sizes = compute_audience_sizes_from_clicks(
        model, clicks, notification_artist
    )
    return build_notification_report(audience_sizes, notification_artist)


def report_intervals(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    seed: int = 42,
    level: float = 0.95,
) -> DataFrame:
    """Bootstrap a confidence interval for each artist's CTR and rank by the lower bound.

    Users are resampled, so small audiences get wide intervals and do not rank first by chance.
    Returns (cluster_id, clicked_cnt, predicted_cnt, ctr, ctr_low, ctr_high). The bounds are
    deterministic for a given `seed`.
    """
    inputs = Inputs(spark, input_folder)
    pairs = candidate_pairs(distinct_clicks(inputs.clicks, inputs.notification_artist))
    return ctr_intervals(
        with_scores(load_model(spark, model_folder), pairs), seed, level
    )


def write_ctr_report(report: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite the report under `output_folder` with headerless CSV, sorted by descending CTR."""
    return write_csv(sort_by_ctr(report), files.join_path(output_folder, REPORT_FOLDER))
