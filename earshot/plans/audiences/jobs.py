"""Export audiences as flat files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.operators.clicks import candidate_pairs, distinct_clicks
from earshot.operators.scoring import with_scores
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.outputs import write_csv
from earshot.sources.scratch import frees_scratch

_MEMBERS_SCHEMA = "cluster_id bigint, user_key string not null, notification_cnt bigint, predicted boolean"


@frees_scratch
def export_audiences(
    spark: SparkSession, input_folder: str, model_folder: str, export_folder: str
) -> DataFrame:
    """Overwrite `export_folder` with one CSV row per member of each artist's clicked audience.

    Returns the rows read back from the export: (cluster_id, user_key, notification_cnt, predicted).
    Unlike one array per artist, this format scales to audiences of any size.
    """
    inputs = Inputs(spark, input_folder)
    pairs = candidate_pairs(distinct_clicks(inputs.clicks, inputs.notification_artist))
    members = with_scores(load_model(spark, model_folder), pairs).select(
        F.col("artist_id").alias("cluster_id"),
        "user_key",
        F.col("click_cnt").alias("notification_cnt"),
        F.isnotnull("score").alias("predicted"),
    )
    return write_csv(members, export_folder, StructType.fromDDL(_MEMBERS_SCHEMA))
