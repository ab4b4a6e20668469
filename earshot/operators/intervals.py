"""Confidence intervals for the report's ratios, using a Poisson bootstrap over users.

Each resample gives every user a Poisson weight with mean 1. For a given artist, users with the same
click count and scored/unscored status are interchangeable, and the weights of n such users sum to a
single Poisson variable with mean n. One aggregation therefore counts the users in each group, and
resamples are drawn from those counts, so their cost does not grow with audience size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.reports import add_ctr
from earshot.operators.sizing import repartition_for_compute

_INTERVAL_SCHEMA = "cluster_id long, clicked_cnt long, predicted_cnt long, ctr_low double, ctr_high double"


def ctr_intervals(
    scored: DataFrame, seed: int = 42, level: float = 0.95, resamples: int = 4000
) -> DataFrame:
    """Return each artist's CTR with its confidence interval, sorted by `ctr_low` descending.

    Output columns: (cluster_id, clicked_cnt, predicted_cnt, ctr, ctr_low, ctr_high).

    `scored` has one row per user and artist_id, with `click_cnt` and a nullable `score`. Artists
    and resamples without a scored click are excluded. The bounds depend only on `seed`, the
    artist's id and its counts, never on row order.
    """
    if not 0 < level < 1 or resamples < 100:
        raise ValueError(
            "level must lie between 0 and 1, and resamples be at least 100"
        )
    predicted = F.when(F.isnotnull("score"), F.col("click_cnt")).otherwise(0)
    group_cols = F.col("click_cnt").alias("clicked"), predicted.alias("predicted")
    user_groups = scored.groupBy("artist_id", *group_cols).agg(
        F.count("*").alias("users")
    )
    # An artist with c clicks has fewer than 2 * sqrt(c) user groups.
    artists = repartition_for_compute(user_groups, "artist_id").groupBy(
        F.col("artist_id").alias("cluster_id")
    )
    artists = artists.agg(
        F.sum(F.col("users") * F.col("clicked")).alias("clicked_cnt"),
        F.sum(F.col("users") * F.col("predicted")).alias("predicted_cnt"),
        F.sort_array(F.collect_list(F.array("clicked", "predicted", "users"))).alias(
            "kinds"
        ),
    )
    add_bounds = partial(_add_confidence_bounds, seed, level, resamples)
    intervals = artists.filter(F.col("predicted_cnt") > 0).mapInArrow(
        add_bounds, _INTERVAL_SCHEMA
    )
    report = add_ctr(intervals).select(
        *intervals.columns[:3], "ctr", "ctr_low", "ctr_high"
    )
    return report.orderBy(F.desc("ctr_low"), F.desc("ctr"), "cluster_id")


def _add_confidence_bounds(
    seed: int, level: float, resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    probabilities = [(1 - level) / 2, (1 + level) / 2]
    for batch in batches:
        bounds = np.zeros((2, batch.num_rows))
        for row_idx, artist in enumerate(batch.to_pylist()):
            clicked, predicted, user_counts = np.array(artist["kinds"]).T
            rng = np.random.default_rng([seed % 2**64, artist["cluster_id"] % 2**64])
            weights = rng.poisson(user_counts, (resamples, len(user_counts)))
            weights = weights[weights @ predicted > 0]
            ratios = (weights @ clicked) / (weights @ predicted)
            bounds[:, row_idx] = np.quantile(
                ratios, probabilities, method="inverted_cdf"
            )
        low, high = map(pa.array, bounds)
        counts = batch.drop_columns("kinds")
        yield counts.append_column("ctr_low", low).append_column("ctr_high", high)
