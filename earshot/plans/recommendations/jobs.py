"""Entry points that run top-k queries against a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.model import FactorModel
from earshot.operators.plays import count_listeners, get_distinct_listeners
from earshot.operators.top_k import approx_top_artists, top_artists, top_users
from earshot.sources.inputs import Inputs
from earshot.sources.models import load_model
from earshot.sources.scratch import materialize

# When comparing two models, scores that match to this many decimal places are treated as ties.
_DRIFT_DECIMALS = 9


def top_users_for_artists(
    spark: SparkSession, model_folder: str, artists: DataFrame, k: int = 5
) -> DataFrame:
    """Find the top `k` users for each artist_id in `artists`.

    Returns (artist_id, rank, user_id, user_key, score). Artists without a vector produce no rows,
    and users missing from the dictionary have a null user_key.
    """
    model = load_model(spark, model_folder)
    ranked_users = top_users(model.user_factors, model.factors_of(artists), k)
    with_user_keys = ranked_users.join(model.users, "user_id", "left")
    return with_user_keys.select("artist_id", "rank", "user_id", "user_key", "score")


def top_artists_for_users(
    spark: SparkSession, model_folder: str, k: int = 5, tolerance: float | None = None
) -> DataFrame:
    """Find the top `k` artists for every user, including artists they have already played.

    If `tolerance` is set, an approximate index search replaces scoring all pairs. It may miss an
    artist that outscores a user's last result by at most that fraction.
    Returns (user_id, rank, artist_id, score).
    """
    model = load_model(spark, model_folder)
    if tolerance is not None:
        return approx_top_artists(
            model.user_factors, model.artist_factors, k, tolerance
        )
    return top_artists(model.user_factors, model.artist_factors, k)


def recommend_with_fallback(
    model: FactorModel, inputs: Inputs, k: int = 5
) -> DataFrame:
    """Return (user_key, rank, artist_id, score, source) for every user with a play or click.

    Users with a vector get the model's top artists; all others fall back to the artists with the
    most listeners.
    """
    user_keys = inputs.activity.select("user_key").union(
        inputs.clicks.select("user_key")
    )
    users = user_keys.dropna().distinct().join(model.known_users, "user_key", "left")
    users = materialize(users, "seen-users")
    model_recs = top_artists(
        users.filter(F.isnotnull("features")), model.artist_factors, k
    )
    listener_counts = count_listeners(
        get_distinct_listeners(inputs.activity, inputs.song_artist)
    )
    popular_ids = [
        row.artist_id
        for row in listener_counts.orderBy(F.desc("listener_cnt"), "artist_id").take(k)
    ]
    fallback_recs = users.filter(F.isnull("features")).select(
        "user_key", F.posexplode(F.lit(popular_ids).cast("array<bigint>"))
    )
    return model_recs.select(
        "user_key", "rank", "artist_id", "score", F.lit("model").alias("source")
    ).union(
        fallback_recs.select(
            "user_key", F.col("pos") + 1, "col", F.lit(None), F.lit("popular")
        )
    )


def compare_models(
    spark: SparkSession, live_folder: str, new_folder: str, k: int = 5
) -> DataFrame:
    """Count how many of each user's top `k` artists would change if a new model were deployed.

    Returns (user_key, saved_artist_ids, refreshed_artist_ids, changed_cnt) for the users that both
    models can score, with each list in rank order. Neither model is modified.
    """

    def collect_top_artists(folder: str, output_col: str) -> DataFrame:
        model = load_model(spark, folder)
        recs = top_artists(
            model.known_users, model.artist_factors, k, decimals=_DRIFT_DECIMALS
        )
        ranked_ids = F.sort_array(F.collect_list(F.struct("rank", "artist_id")))[
            "artist_id"
        ]
        recs_by_user = recs.groupBy("user_key").agg(ranked_ids.alias(output_col))
        all_users = model.known_users.select("user_key").join(
            recs_by_user, "user_key", "left"
        )
        return all_users.withColumn(output_col, F.coalesce(output_col, F.array()))

    live_col = "saved_artist_ids"
    new_col = "refreshed_artist_ids"
    joined = collect_top_artists(live_folder, live_col).join(
        collect_top_artists(new_folder, new_col), "user_key"
    )
    return joined.withColumn(
        "changed_cnt", F.size(F.array_except(new_col, live_col)).cast("bigint")
    )
