"""Click-through rates and training data derived from the notification send log."""

from pyspark.sql import DataFrame, SparkSession
from earshot.sources.inputs import Inputs
from earshot.sources.scratch import scratch_path
