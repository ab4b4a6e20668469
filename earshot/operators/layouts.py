"""Cached layouts of the training pairs, built once and reused across models.

Building a layout shuffles all pairs, which training iterations never do, and is independent of the
model settings. A hyperparameter search can therefore share layouts, including between candidates
trained concurrently.
"""

import threading
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.concurrency import map_concurrently
from earshot.operators.routing import RoutedPairs
from earshot.operators.sizing import repartition_for_compute
from earshot.sources.scratch import materialize

Layout = TypeVar("Layout")


class PairLayouts:
    """Lazily built layouts of a materialized table of distinct (user_id, artist_id, play_cnt).

    Layouts are stored in scratch space, so do not reuse an instance across `short_lived` blocks.
    """

    def __init__(self, pairs: DataFrame):
        self.pairs = pairs
        self._made = {}
        self._lock = threading.Lock()

    def histories(self) -> DataFrame:
        """Return one (user_id, artist_id, play_cnt) row per user, the last two as arrays."""
        return self._once(_histories)

    def routes(self) -> list[RoutedPairs]:
        """Return the pairs partitioned into blocks by user, and into blocks by artist."""
        return self._once(_routes)

    def _once(self, build_layout: Callable[[DataFrame], Layout]) -> Layout:
        with self._lock:
            if build_layout not in self._made:
                self._made[build_layout] = build_layout(self.pairs)
            return self._made[build_layout]


def _histories(pairs: DataFrame) -> DataFrame:
    plays = F.collect_list(F.struct("artist_id", "play_cnt")).alias("plays")
    grouped = repartition_for_compute(pairs, "user_id").groupBy("user_id").agg(plays)
    return materialize(
        grouped.select("user_id", "plays.artist_id", "plays.play_cnt"), "histories"
    )


def _routes(pairs: DataFrame) -> list[RoutedPairs]:
    sides = [("user_id", "artist_id"), ("artist_id", "user_id")]
    return map_concurrently(
        pairs.sparkSession, lambda id_cols: RoutedPairs(pairs, *id_cols), sides
    )
