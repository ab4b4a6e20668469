"""Jobs that select and persist the recipients of each notification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.model import PREFERENCE_SETTINGS, ALSSettings
from earshot.operators import targeting
from earshot.operators.bloom import prefilter_by_keys
from earshot.operators.clicks import clicked_pairs, distinct_links, notified_artists
from earshot.operators.evaluation import with_hits
from earshot.operators.sizing import parallelism
from earshot.operators.skew import join_skewed
from earshot.operators.tastes import cluster_users_by_taste
from earshot.operators.top_k import top_artists, select_top_percent_users, top_users
from earshot.plans.campaign.jobs import MODEL_FOLDER, write_ctr_report
from earshot.plans.models.jobs import train_model
from earshot.sources import files
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.scratch import frees_scratch, materialize
from earshot.sources.store import Store, Table

# Cluster assignment per user: (user_id, user_key, cluster_id, artist_id).
MEMBERS = Table("members")
# Ranked audience per artist: (artist_id, rank, user_key, score, clicked).
AUDIENCES = Table("audiences")


@frees_scratch
def write_send_lists(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    lists_folder: str,
    percent: float = 1,
    most_per_user: int | None = None,
) -> DataFrame:
    """Write each notification's recipients: the top `percent` of users for each of its artists.

    The same users score highly for many artists, so `most_per_user` sets a frequency cap.
    Overwrites `lists_folder` with Parquet partitioned by notification_id, so that each list can be
    read independently. Returns (notification_id, user_key, artist_id, score).
    """
    model = load_model(spark, model_folder)
    links = distinct_links(Inputs(spark, input_folder).notification_artist)
    audiences = select_top_percent_users(
        model.known_users, model.factors_of(links), percent
    )
    send_lists = targeting.build_send_lists(audiences, links)
    if most_per_user is not None:
        send_lists = targeting.cap_per_user(send_lists, most_per_user)
    # Range partitioning keeps a small list in one file and spreads a large one over many tasks.
    partitioned = send_lists.repartitionByRange(
        parallelism(spark), "notification_id", "user_key"
    )
    writer = partitioned.write.partitionBy("notification_id").option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").parquet(str(lists_folder))
    return (
        spark.read.schema(send_lists.schema)
        .parquet(str(lists_folder))
        .select(*send_lists.columns)
    )


def target_by_artist(
    spark: SparkSession, input_folder: str, model_folder: str, store_folder: str
) -> DataFrame:
    """Assign each user to the cluster of their top-scoring notified artist and write `MEMBERS`.

    Returns (notification_id, cluster_id, audience_cnt, clicked_cnt, ctr).
    """
    model = load_model(spark, model_folder)
    inputs = Inputs(spark, input_folder)
    links = distinct_links(inputs.notification_artist)
    top_artist = top_artists(model.known_users, model.factors_of(links), k=1)
    members = _store_members(
        top_artist.withColumn("cluster_id", F.col("artist_id")), store_folder
    )
    rates = targeting.compute_cluster_click_rates(members, inputs.clicks, links)
    return rates.select(
        "notification_id", "cluster_id", "audience_cnt", "clicked_cnt", "ctr"
    )


def target_by_taste(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    store_folder: str,
    k: int = 10,
) -> DataFrame:
    """Cluster users by taste, select each centroid's top notified artist, and write `MEMBERS`.

    Returns (cluster_id, notification_id, artist_id, audience_cnt, clicked_cnt, ctr).
    """
    model = load_model(spark, model_folder)
    inputs = Inputs(spark, input_folder)
    links = distinct_links(inputs.notification_artist)
    members, centroids = cluster_users_by_taste(model.user_factors, k)
    centroids_as_users = centroids.withColumn("user_id", F.col("cluster_id"))
    artists = top_artists(centroids_as_users, model.factors_of(links), k=1)
    artists = materialize(artists.select("cluster_id", "artist_id"), "cluster-artists")
    members = join_skewed(members, artists, "cluster_id", "left")
    members = _store_members(members.join(model.users, "user_id", "left"), store_folder)
    return targeting.compute_cluster_click_rates(members, inputs.clicks, links)


@frees_scratch
def learn_audiences(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: ALSSettings = PREFERENCE_SETTINGS,
    k: int = 100,
    overwrite: bool = False,
) -> DataFrame:
    """Train a preference model on plays only and select the top `k` users per notified artist.

    Writes ``model``, the ``audiences`` store and the ``ctr`` CSV report of (notification_id,
    audience_cnt, clicked_cnt, ctr) under `output_folder`. Returns `AUDIENCES`.
    """
    inputs = Inputs(spark, input_folder)
    model_folder = files.join_path(output_folder, MODEL_FOLDER)
    clicks = inputs.clicks
    links = inputs.notification_artist
    model = train_model(spark, input_folder, model_folder, settings, overwrite).model
    ranked_users = top_users(
        model.known_users, model.factors_of(notified_artists(links)), k
    )
    ranked_users = materialize(ranked_users.drop("user_id"), "best-users")
    # Only clicks by audience members are needed below, so filter out the rest during the scan.
    clicks = prefilter_by_keys(clicks, ranked_users.select("user_key"))
    audiences = with_hits(ranked_users, clicked_pairs(clicks, links), "clicked")
    store = Store(spark, files.join_path(output_folder, "audiences"))
    store.commit({AUDIENCES: audiences})
    write_ctr_report(
        targeting.targeted_ctr(store.read(AUDIENCES), clicks, links), output_folder
    )
    return store.read(AUDIENCES)


def _store_members(members: DataFrame, store_folder: str) -> DataFrame:
    store = Store(members.sparkSession, store_folder)
    store.commit(
        {MEMBERS: members.select("user_id", "user_key", "cluster_id", "artist_id")}
    )
    return store.read(MEMBERS)
