"""Queries that return the output of each step of the staged job."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import dictionary
from earshot.operators.clicks import evaluation_rows
from earshot.operators.ordering import preview
from earshot.plans.staging import jobs
from earshot.sources.inputs import Inputs
from earshot.sources.scratch import scratch_path


def user_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every user a dense id: listeners ordered by play count, then click-only users."""
    inputs = Inputs(spark, sf_dir)
    return dictionary.build_user_dictionary(plays=inputs.activity, clicks=inputs.clicks)


def prepare_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staged training table, with one row per play and credited artist."""
    return jobs.prepare(spark, sf_dir, scratch_path(spark, "staging"), mode=1).rows


def prepare_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the staged evaluation table, with one row per click and notification artist."""
    staging_folder = scratch_path(spark, "staging")
    jobs.stage_dictionary(Inputs(spark, sf_dir), staging_folder)
    return jobs.prepare(spark, sf_dir, staging_folder, mode=2).rows


def preview_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 100 evaluation rows sorted by artist and user, for spot-checking a run."""
    inputs = Inputs(spark, sf_dir)
    users = dictionary.build_user_dictionary(
        plays=inputs.activity, clicks=inputs.clicks
    )
    df = evaluation_rows(inputs.clicks, inputs.notification_artist)
    df = dictionary.encode_users(df, users, log=inputs.clicks)
    df = df.select("artist_id", "user_id", "user_key", "notification_id")
    return preview(df, ["artist_id", "user_id", "notification_id"], 100)


def cluster_ctr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all three steps and return the CTR per cluster of artists with identical audiences.

    CTR is the clicked audience size divided by the predicted audience size.
    """
    staging_folder = scratch_path(spark, "staging")
    for mode in (1, 2):
        jobs.prepare(spark, sf_dir, staging_folder, mode)
    return jobs.report_clusters(spark, staging_folder, scratch_path(spark, "clusters"))


def cluster_ctr_columnar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the cluster report from tables staged as Parquet, reading back only the id columns."""
    staging_folder = scratch_path(spark, "staging")
    for mode in (1, 2):
        jobs.prepare(spark, sf_dir, staging_folder, mode, columnar=True)
    return jobs.report_clusters(spark, staging_folder, scratch_path(spark, "clusters"))


def cluster_ctr_separate_dictionaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the cluster report with separate listener and clicker ids, to match legacy reports."""
    staging_folder = scratch_path(spark, "staging")
    for mode in (1, 2):
        jobs.prepare(spark, sf_dir, staging_folder, mode, separate_dictionaries=True)
    return jobs.report_clusters(spark, staging_folder, scratch_path(spark, "clusters"))
