"""Diagnostic tables for a run: row counts per stage, cold-start reasons and model contents."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.model import FactorModel
from earshot.operators.clicks import click_counts, distinct_clicks
from earshot.operators.plays import (
    drop_incomplete,
    get_distinct_listeners,
    filter_valid_credits,
)
from earshot.operators.reports import compute_audience_sizes_from_triples
from earshot.operators.skew import join_skewed
from earshot.sources.scratch import materialize


def stage_row_counts(
    activity: DataFrame,
    song_artist: DataFrame,
    clicks: DataFrame,
    notification_artist: DataFrame,
) -> DataFrame:
    """Return (stage, row_cnt) for the nine stages of the main job, without training a model."""
    row_count = F.count("*")
    credit_counts = (
        filter_valid_credits(song_artist)
        .groupBy("song_id")
        .agg(row_count.alias("credit_cnt"))
    )
    song_counts = (
        drop_incomplete(activity)
        .groupBy("song_id")
        .count()
        .join(credit_counts, "song_id", "left")
    )
    pairs = materialize(get_distinct_listeners(activity, song_artist), "listeners")
    trained_users = pairs.select(
        "user_key", F.lit(True).alias("trained_user")
    ).distinct()
    trained_artists = pairs.select(
        "artist_id", F.lit(True).alias("trained_artist")
    ).distinct()
    triples = distinct_clicks(clicks, notification_artist)
    triples = join_skewed(triples, trained_artists, "artist_id", "left").join(
        trained_users, "user_key", "left"
    )
    stage_counts = [
        _count_stage_rows(activity, plays=row_count),
        _count_stage_rows(
            song_counts,
            complete_plays=F.sum("count"),
            credited_plays=F.sum(F.when(F.isnotnull("credit_cnt"), F.col("count"))),
            training_rows=F.sum(F.col("count") * F.col("credit_cnt")),
        ),
        _count_stage_rows(pairs, training_pairs=row_count),
        _count_stage_rows(clicks, click_rows=row_count),
        _count_stage_rows(
            click_counts(clicks, notification_artist),
            evaluation_rows=F.sum("click_cnt"),
        ),
        _count_stage_rows(
            triples,
            click_triples=row_count,
            predicted_triples=F.count_if(
                F.col("trained_user") & F.col("trained_artist")
            ),
        ),
    ]
    return reduce(DataFrame.union, stage_counts)


def cold_start_report(model: FactorModel, triples: DataFrame) -> DataFrame:
    """Count each artist's click triples by the first reason the model cannot score them.

    `coverage` is the fraction of triples that the model can score.
    """
    reasons = {
        "unknown_user_cnt": F.isnull("user_id"),
        "no_vector_cnt": F.isnotnull("user_id") & ~F.col("has_user_vector"),
        "unknown_artist_cnt": F.col("has_user_vector") & ~F.col("has_artist_vector"),
    }
    coverage = (F.col("predicted_cnt") / F.col("clicked_cnt")).alias("coverage")
    audience_sizes = compute_audience_sizes_from_triples(model, triples, **reasons)
    return audience_sizes.select(
        "artist_id", "clicked_cnt", *reasons, "predicted_cnt", coverage
    )


def model_entries(model: FactorModel) -> DataFrame:
    """Return (side, id, user_key, features, status) for all users and artists in a model.

    The status is `no_vector` or `no_key` for users present in only one of the two user tables.
    """
    status = F.when(F.isnull("features"), "no_vector").when(
        F.isnull("user_key"), "no_key"
    )
    users = model.users.join(model.user_factors, "user_id", "full").select(
        F.lit("user"), "user_id", "user_key", "features", status.otherwise("ok")
    )
    artists = model.artist_factors.select(
        F.lit("artist"), "artist_id", F.lit(None), "features", F.lit("ok")
    )
    return users.union(artists).toDF("side", "id", "user_key", "features", "status")


def model_vectors(model: FactorModel, pairs: DataFrame, agg_expr: Column) -> DataFrame:
    """Return (side, entity, `agg_expr`, features) for each user and artist in `pairs`.

    `pairs` holds play counts. `entity` is the user key or artist id, and `agg_expr` is an aliased
    aggregate over that entity's pairs.
    """

    def build_side(
        side: str, id_column: str, entity: Column, vectors: DataFrame
    ) -> DataFrame:
        aggregated = pairs.groupBy(id_column).agg(agg_expr)
        return vectors.join(aggregated, id_column).select(
            F.lit(side).alias("side"),
            entity.alias("entity"),
            aggregated.columns[-1],
            "features",
        )

    return build_side("user", "user_id", F.col("user_key"), model.known_users).union(
        build_side(
            "artist",
            "artist_id",
            F.col("artist_id").cast("string"),
            model.artist_factors,
        )
    )


def _count_stage_rows(df: DataFrame, **stages: Column) -> DataFrame:
    totals = df.agg(
        *(F.coalesce(total, F.lit(0)).alias(stage) for stage, total in stages.items())
    )
    return totals.unpivot([], list(stages), "stage", "row_cnt")
