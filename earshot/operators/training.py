"""Train ALS factor models from play counts."""

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.model import FactorModel, ALSSettings
from earshot.operators.bloom import prefilter_by_keys
from earshot.operators.dictionary import build_user_dictionary
from earshot.operators.layouts import PairLayouts
from earshot.operators.least_squares import alternate, solve_factors
from earshot.operators.plays import filter_credits_by_artists, play_counts
from earshot.operators.sizing import is_broadcastable
from earshot.operators.skew import repeat_rows
from earshot.sources.scratch import materialize

logger = logging.getLogger(__name__)


class Trainer:
    """Fits models like `train_als`, but builds the pair layouts once and reuses them across fits."""

    def __init__(self, users: DataFrame, pairs: DataFrame):
        self._users = users
        self._layouts = PairLayouts(pairs)

    def fit(self, settings: ALSSettings) -> FactorModel:
        """Fit a model with `settings`. This method is thread-safe."""
        logger.info("training: %s", settings)
        factor_dfs = alternate(
            self._layouts, _init_random_factors(self._layouts.pairs, settings), settings
        )
        user_factors, artist_factors = (
            df.withColumn("features", F.col("features").cast("array<float>"))
            for df in factor_dfs
        )
        return FactorModel(self._users, user_factors, artist_factors, settings)


def encode_play_counts(
    activity: DataFrame, song_artist: DataFrame, need_times: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the user dictionary for `activity` and materialized (user_id, artist_id, play_cnt)."""
    users = build_user_dictionary(plays=activity).drop("source")
    pairs = play_counts(activity, song_artist, need_times, users).drop("user_key")
    return users.select("user_id", "user_key"), materialize(pairs, "play-counts")


def build_constant_ratings(pairs: DataFrame, value: float = 1.0) -> DataFrame:
    """Explode `pairs` into one (user_id, artist_id, rating) row per play, each rated `value`."""
    plays = repeat_rows(pairs.select("user_id", "artist_id", "play_cnt"), "play_cnt")
    return plays.withColumn("rating", F.lit(float(value)))


def train_als(
    users: DataFrame, pairs: DataFrame, settings: ALSSettings = ALSSettings()
) -> FactorModel:
    """Fit a model to materialized (user_id, artist_id, play_cnt) rows, with dictionary `users`.

    Initialization depends only on the seed and artist ids, and `alternate` uses the counts at any
    data size. A seed therefore gives the same model on any cluster, up to floating-point error.
    """
    return Trainer(users, pairs).fit(settings)


def warm_start(
    users: DataFrame, pairs: DataFrame, artist_factors: DataFrame, settings: ALSSettings
) -> FactorModel:
    """Like `train_als`, but from the given artist vectors; artists without one start at zero."""
    artists = (
        pairs.select("artist_id").distinct().join(artist_factors, "artist_id", "left")
    )
    saved_features = F.col("features").cast("array<double>")
    zeros = F.lit([0.0] * settings.rank)
    initial_factors = artists.withColumn("features", F.coalesce(saved_features, zeros))
    return FactorModel(
        users, *alternate(PairLayouts(pairs), initial_factors, settings), settings
    )


def fold_in(
    model: FactorModel, activity: DataFrame, song_artist: DataFrame
) -> DataFrame:
    """Compute factors for listeners who have none, holding the artist factors fixed.

    Returns (user_key, rating_cnt, features). If the credits are too large to broadcast, known
    users' plays are filtered out during the scan, before the shuffle join.
    """
    credits = filter_credits_by_artists(song_artist, model.artist_factors)
    if not is_broadcastable(credits):
        active_users = activity.select("user_key").distinct()
        unknown_users = active_users.join(model.known_users, "user_key", "left_anti")
        activity = prefilter_by_keys(
            activity, materialize(unknown_users, "unknown-users")
        )
    pairs = play_counts(activity, credits)
    new_user_pairs = pairs.join(model.known_users, "user_key", "left_anti")
    settings = model.settings or ALSSettings(rank=model.rank)
    return solve_factors(new_user_pairs, "user_key", model.artist_factors, settings)


def materialize_model(model: FactorModel) -> FactorModel:
    """Return a copy of `model` with its factors materialized in scratch space for reuse."""
    return replace(
        model,
        user_factors=materialize(model.user_factors, "user-factors"),
        artist_factors=materialize(model.artist_factors, "artist-factors"),
    )


def _init_random_factors(pairs: DataFrame, settings: ALSSettings) -> DataFrame:
    """Small positive artist vectors that depend only on the seed and the id."""
    hashes = (
        F.hash(F.lit(settings.seed), F.lit(i), "artist_id")
        for i in range(settings.rank)
    )
    features = F.array(
        *((hash_col / 2**32 + 0.5) / math.sqrt(settings.rank) for hash_col in hashes)
    )
    return pairs.select("artist_id").distinct().withColumn("features", features)
