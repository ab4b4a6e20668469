"""The user-artist matrix factorization model and its training settings."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ALSSettings:
    """Hyperparameters for alternating least squares (ALS).

    With explicit feedback, each play is one rating with value `rating`. The defaults match the
    notification report, which only checks whether a pair can be scored: constant ratings and strong
    regularisation shrink all scores toward zero. Use `PREFERENCE_SETTINGS` for ranking.

    With implicit feedback, each user-artist pair has target 1 if played and 0 otherwise, with weight
    ``1 + confidence * plays``.

    In both modes, `regularisation` is scaled by the number of ratings of each user or artist.
    """

    rank: int = 5
    iterations: int = 10
    regularisation: float = 10.0
    rating: float = 1.0
    implicit: bool = False
    confidence: float = 1.0
    seed: int = 42

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1 or self.regularisation <= 0:
            raise ValueError("rank, iterations and regularisation must be positive")


# Presets for ranking the artists a user likes and the artists a user has not yet discovered.
PREFERENCE_SETTINGS = ALSSettings(implicit=True, regularisation=0.1)
DISCOVERY_SETTINGS = ALSSettings(implicit=True, rank=10, regularisation=0.3)


@dataclass(frozen=True)
class FactorModel:
    """The user mapping and factor tables, each unique by id, and the training settings if known.

    The score of a user-artist pair is the dot product of their `features`. A user may appear in the
    mapping without a factor vector, and vice versa.
    """

    users: DataFrame
    """The user id mapping: (user_id, user_key)."""
    user_factors: DataFrame
    """(user_id, features)."""
    artist_factors: DataFrame
    """(artist_id, features)."""
    settings: ALSSettings | None = None

    @cached_property
    def rank(self) -> int:
        """The number of latent factors."""
        if self.settings is not None:
            return self.settings.rank
        for factors in (self.artist_factors, self.user_factors):
            for (length,) in factors.select(F.size("features")).take(1):
                return length
        return ALSSettings.rank

    @property
    def known_users(self) -> DataFrame:
        """(user_id, user_key, features) for users with both a key and a factor vector."""
        return self.users.join(self.user_factors, "user_id")

    def factors_of(self, artists: DataFrame) -> DataFrame:
        """Return (artist_id, features) for the `artists` that have a factor vector."""
        return self.artist_factors.join(
            artists.select("artist_id"), "artist_id", "left_semi"
        )
