"""Score distributions over all users: quantiles, histograms and ROC AUC.

`users` is a table of (user_id, features, ...) and `artists` one of (artist_id, features).
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from earshot.functions.vectors import dot, rowwise_dot
from earshot.operators.catalogue import BlockPair, Catalogue
from earshot.operators.sizing import parallelism
from earshot.operators.skew import join_skewed
from earshot.sources.scratch import materialize

# Maximum rank error of a quantile, as a fraction of all scores.
RANK_ERROR = 0.001
# Each compression adds up to a quarter of that error; a summary is compressed at most four times.
SUMMARY_POINTS = 4_000
# Fan-in of the tree merge; three levels cover sixteen million tasks.
MERGE_WIDTH = 256
# Target number of clicker scores per row, and per task (64 MB).
SCORES_PER_PIECE = 250_000
SCORES_PER_BLOCK = 8_000_000

# Sorted scores and the number of users each represents, packed as float64 and int64.
_SUMMARY_SCHEMA = "scores binary, weights binary"


def score_quantiles(
    users: DataFrame, artists: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return approximate score quantiles per artist as (artist_id, user_cnt, cuts).

    For each probability p, `cuts` holds one of the artist's n scores: at least pn scores are at or
    below it, and fewer than (p + `RANK_ERROR`)n are below it. Each user block is compressed to
    evenly spaced order statistics, and these summaries are combined with a tree merge.
    """

    def summarise_block(pair: BlockPair) -> Iterator[dict]:
        weights = np.ones(len(pair.users.vectors), np.int64)
        for artist_id, scores in _scores_by_artist(pair):
            yield {
                "artist_id": [artist_id],
                **_pack_summary(_compress_summary(np.sort(scores), weights)),
            }

    def merge_summaries(summaries: pa.Table) -> pa.Table:
        keys = {name: summaries[name][:1] for name in ("artist_id", "branch")}
        return pa.table(
            {
                **keys,
                **_pack_summary(_compress_summary(*_merge_packed_summaries(summaries))),
            }
        )

    def compute_quantiles(summaries: pa.Table) -> pa.Table:
        scores, weights = _merge_packed_summaries(summaries)
        cum_weights = np.cumsum(weights)
        quantiles = scores[
            np.searchsorted(cum_weights, np.multiply(probabilities, cum_weights[-1]))
        ]
        return pa.table(
            {
                "artist_id": summaries["artist_id"][:1],
                "user_cnt": cum_weights[-1:],
                "cuts": [quantiles],
            }
        )

    schema = StructType.fromDDL(f"artist_id bigint, {_SUMMARY_SCHEMA}")
    summaries = Catalogue(artists).scan(
        users.select("user_id", "features"), summarise_block, schema
    )
    summaries = summaries.withColumn("branch", F.spark_partition_id().cast("bigint"))
    num_branches = parallelism(users.sparkSession)
    while num_branches > MERGE_WIDTH:
        num_branches = math.ceil(num_branches / MERGE_WIDTH)
        grouped = summaries.withColumn("branch", F.col("branch") % num_branches)
        summaries = grouped.groupBy("artist_id", "branch").applyInArrow(
            merge_summaries, f"artist_id bigint, branch bigint, {_SUMMARY_SCHEMA}"
        )
    return summaries.groupBy("artist_id").applyInArrow(
        compute_quantiles, "artist_id bigint, user_cnt bigint, cuts array<double>"
    )


def score_histogram(
    users: DataFrame,
    artists: DataFrame,
    clicked_pairs: DataFrame,
    bands_per_unit: int = 10,
) -> DataFrame:
    """Return the score histogram of all user-artist pairs as (band, pair_cnt, clicked_cnt).

    A pair's band (histogram bin) is floor(score * `bands_per_unit`). `clicked_cnt` counts the pairs
    that appear in `clicked_pairs`.
    """

    def compute_block_histogram(pair: BlockPair) -> Iterator[dict]:
        histograms = [
            _count_bands(np.floor(scores * bands_per_unit))
            for _, scores in _scores_by_artist(pair)
        ]
        bands, pair_counts = (np.concatenate(column) for column in zip(*histograms))
        yield {"band": bands, "pair_cnt": pair_counts, "clicked_cnt": 0 * pair_counts}
        user_idx, artist_idx = pair.marked
        scores = rowwise_dot(
            pair.users.vectors[user_idx], pair.artists.vectors[artist_idx]
        )
        bands, click_counts = np.unique(
            np.floor(scores * bands_per_unit), return_counts=True
        )
        yield {"band": bands, "pair_cnt": 0 * click_counts, "clicked_cnt": click_counts}

    schema = StructType.fromDDL("band double, pair_cnt bigint, clicked_cnt bigint")
    counts = Catalogue(artists).scan(
        users, compute_block_histogram, schema, clicked_pairs
    )
    return counts.groupBy(F.floor("band").alias("band")).agg(
        F.sum("pair_cnt").alias("pair_cnt"), F.sum("clicked_cnt").alias("clicked_cnt")
    )


def score_auc(
    users: DataFrame, artists: DataFrame, clicked_pairs: DataFrame
) -> DataFrame:
    """Return the exact ROC AUC per artist as (artist_id, clicker_cnt, other_cnt, auc).

    The AUC is the fraction of (clicker, non-clicker) pairs in which the clicker scores higher, with
    ties counting half, or null if there are no such pairs. Clickers are few, so their scores are
    sent to the user blocks in bounded chunks. Each block counts the users that each clicker
    outscores, and only one sum per chunk and block is shuffled. Comparisons among the n clickers
    themselves always contribute n * n / 2 wins, which are subtracted.
    """
    with_artist = join_skewed(
        clicked_pairs, artists.toDF("artist_id", "artist"), "artist_id"
    )
    pairs = with_artist.join(
        users, [name for name in clicked_pairs.columns if name != "artist_id"]
    )
    rank = artists.agg(F.max(F.size("features"))).first()[0] or 0
    scores = pairs.select(
        "artist_id", "user_id", dot("features", "artist", rank).alias("score")
    )
    scores = materialize(scores, "clicker-scores")
    counts = scores.groupBy("artist_id").agg(F.count("*").alias("clicker_cnt"))
    counts = materialize(counts, "clicker-counts")
    chunk_id = F.pmod(
        F.xxhash64("user_id"), F.ceil(F.col("clicker_cnt") / SCORES_PER_PIECE)
    )
    chunks = (
        join_skewed(scores, counts, "artist_id")
        .groupBy("artist_id", chunk_id.alias("piece"))
        .agg(F.sort_array(F.collect_list("score")).alias("scores"))
        .join(artists, "artist_id")
        .withColumns(
            {"owner": F.col("artist_id"), "artist_id": F.xxhash64("artist_id", "piece")}
        )
    )
    catalogue = Catalogue(chunks, math.ceil(scores.count() / SCORES_PER_BLOCK))
    schema = StructType.fromDDL("artist_id bigint, wins double")
    wins = catalogue.scan(users.select("user_id", "features"), _count_wins, schema)
    wins = wins.groupBy("artist_id").agg(F.sum("wins").alias("wins"))
    totals = artists.join(counts, "artist_id", "left").join(wins, "artist_id", "left")
    clicker_cnt = F.coalesce("clicker_cnt", F.lit(0))
    other_cnt = users.count() - clicker_cnt
    positives = clicker_cnt.cast("double")
    auc = F.try_divide(F.col("wins") - positives * positives / 2, positives * other_cnt)
    return totals.select(
        "artist_id",
        clicker_cnt.alias("clicker_cnt"),
        other_cnt.alias("other_cnt"),
        auc.alias("auc"),
    )


def _count_wins(pair: BlockPair) -> Iterator[dict]:
    artist_ids = pair.artists.rows["owner"].to_numpy()
    wins = []
    for chunk, vector in zip(pair.artists.rows["scores"], pair.artists.vectors):
        sorted_scores, clicker_scores = (
            np.sort(rowwise_dot(pair.users.vectors, vector)),
            chunk.values.to_numpy(),
        )
        wins.append(
            sum(
                sorted_scores.searchsorted(clicker_scores, side).sum()
                for side in ("left", "right")
            )
        )
    yield {"artist_id": artist_ids, "wins": np.array(wins) / 2}


def _scores_by_artist(pair: BlockPair) -> Iterator[tuple[int, np.ndarray]]:
    for artist_id, vector in zip(
        pair.artists.rows["artist_id"].to_pylist(), pair.artists.vectors
    ):
        yield artist_id, rowwise_dot(pair.users.vectors, vector)


def _count_bands(bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct integers in `bands` and their counts; a narrow range avoids a sort."""
    min_band = bands.min()
    if bands.max() - min_band > len(bands):
        return np.unique(bands, return_counts=True)
    counts = np.bincount((bands - min_band).astype(np.int64))
    nonzero_idx = np.flatnonzero(counts)
    return nonzero_idx + min_band, counts[nonzero_idx]


def _compress_summary(
    scores: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Downsample sorted scores to evenly spaced ranks.

    The weight of each dropped score is added to the next retained score.
    """
    if len(scores) <= SUMMARY_POINTS:
        return scores, weights
    cum_weights = np.cumsum(weights)
    target_ranks = np.arange(1, SUMMARY_POINTS + 1) * cum_weights[-1] // SUMMARY_POINTS
    sample_idx = np.unique(np.searchsorted(cum_weights, target_ranks))
    return scores[sample_idx], np.diff(cum_weights[sample_idx], prepend=0)


def _pack_summary(summary: tuple[np.ndarray, np.ndarray]) -> dict:
    """Serialize sorted scores and their weights into a single row."""
    return {
        "scores": [summary[0].tobytes()],
        "weights": [summary[1].astype(np.int64).tobytes()],
    }


def _merge_packed_summaries(summaries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize all rows of `summaries` and merge them into sorted scores and their weights."""
    scores = np.frombuffer(b"".join(summaries["scores"].to_pylist()), np.float64)
    weights = np.frombuffer(b"".join(summaries["weights"].to_pylist()), np.int64)
    order = np.argsort(scores, kind="stable")
    return scores[order], weights[order]
