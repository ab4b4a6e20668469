"""Queries that expose models as tables and compare their hyperparameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.model import PREFERENCE_SETTINGS
from earshot.operators.diagnostics import model_entries, model_vectors
from earshot.operators.training import fold_in
from earshot.plans.recommendations.jobs import compare_models
from earshot.plans.staging.jobs import STAGED_SETTINGS
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.scratch import scratch_path

# 2024-03-22 00:00 UTC: the final week of the four-week log is the holdout set.
HOLDOUT_START = 1_711_065_600


def fold_in_new_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute factor vectors for listeners missing from the saved model, without retraining."""
    inputs = Inputs(spark, sf_dir)
    return fold_in(load_model(spark, sf_dir), inputs.activity, inputs.song_artist)
