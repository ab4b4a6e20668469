"""Queries for the main job's report in each run mode, and for its per-stage row counts."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import diagnostics
from earshot.plans.campaign.jobs import FROM_SAVED_MODEL, report_intervals, run_campaign
from earshot.sources.delivery import unpack_delivery
from earshot.sources.inputs import Inputs
from earshot.sources.scratch import scratch_path


def notification_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on plays and report the ratio of clicked to predicted audience size per notification."""
    return run_campaign(spark, sf_dir, scratch_path(spark, "campaign"))


def notification_ctr_from_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the CTR report from the saved model, without reading plays or training."""
    output_folder = scratch_path(spark, "campaign")
    return run_campaign(
        spark, sf_dir, output_folder, FROM_SAVED_MODEL, model_folder=sf_dir
    )


def notification_ctr_from_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full job on the delivery's raw CSV folders, including malformed lines and bad ids."""
    return run_campaign(
        spark, unpack_delivery(spark, sf_dir), scratch_path(spark, "campaign")
    )


def notification_ctr_separate_dictionaries(
    spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Build the report with separate listener and clicker ids, to reconcile with legacy reports."""
    return run_campaign(
        spark, sf_dir, scratch_path(spark, "campaign"), separate_dictionaries=True
    )


def ctr_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each artist's CTR and 95% interval using the saved model, by descending lower bound."""
    return report_intervals(spark, sf_dir, sf_dir)


def stage_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return (stage, row_cnt), showing where the main job's joins fan out and filters drop rows."""
    inputs = Inputs(spark, sf_dir)
    return diagnostics.stage_row_counts(
        inputs.activity, inputs.song_artist, inputs.clicks, inputs.notification_artist
    )
