"""Numeric surrogate keys that replace user keys while plays are shuffled.

The user key makes up most of a play row and compresses poorly. Plays that must be shuffled to join
with their credits therefore carry a hash code instead, and keys are restored after aggregation. The
hash is first checked for collisions across all input keys, so no two users share a code. Codes use
only as many bytes as the user count requires, because leading zeros compress well.
"""

import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.sizing import is_broadcastable
from earshot.sources.scratch import materialize


@dataclass(frozen=True)
class UserCodes:
    """Hash encoding of the distinct `user_key` values in `keys`. A no-op if `keys` is None."""

    keys: DataFrame | None = None
    seed: int = 0
    bits: int = 64

    @property
    def owners(self) -> DataFrame | None:
        """Lookup table of `keys`, with the code in `user_key` and the original key in `_key`."""
        if self.keys is None:
            return None
        return self.encode(self.keys.withColumn("_key", F.col("user_key")))

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace `user_key` with its code. Each key must be null or present in `keys`."""
        if self.keys is None:
            return rows
        code = F.shiftrightunsigned(_code(self.seed), 64 - self.bits)
        return rows.withColumn("user_key", F.when(F.isnotnull("user_key"), code))

    def decode(self, rows: DataFrame) -> DataFrame:
        """Reverse `encode`. The join does not handle skew, so aggregate duplicate rows first."""
        if self.keys is None:
            return rows
        joined = rows.join(self.owners.select("user_key", "_key"), "user_key", "left")
        return self.restore(joined).select(*rows.columns)

    def restore(self, rows: DataFrame) -> DataFrame:
        """Reverse `encode` for rows already joined to `owners`."""
        if self.keys is None:
            return rows
        return rows.withColumn("user_key", F.col("_key")).drop("_key")


def build_user_codes(
    rows: DataFrame, lookup: DataFrame, distinct: bool = False
) -> UserCodes:
    """Build codes for the users in `rows` if keys are strings and joining `lookup` needs a shuffle.

    If `distinct` is set, `rows` must be a materialized table with one row per user, such as a
    dictionary, and is used as `keys`. Otherwise `keys` holds each user's row count in `row_cnt`.
    """
    if dict(rows.dtypes).get("user_key") != "string" or rows.isStreaming:
        return UserCodes()
    if is_broadcastable(lookup):
        return UserCodes()
    if distinct:
        keys = rows.select("user_key", *rows.drop("user_key").columns).dropna(
            subset="user_key"
        )
    else:
        keys = materialize(
            rows.groupBy("user_key").agg(F.count("*").alias("row_cnt")), "user-keys"
        )
    # Use enough bits to keep the collision probability per seed at or below 1/8.
    num_bits = min(8 * math.ceil((2 * keys.count().bit_length() + 2) / 8), 64)
    return next(
        filter(
            _is_collision_free, (UserCodes(keys, seed, num_bits) for seed in count())
        )
    )


def _code(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "user_key")


def _is_collision_free(codes: UserCodes) -> bool:
    return codes.owners.groupBy("user_key").count().filter(F.col("count") > 1).isEmpty()
