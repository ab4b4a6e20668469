"""Score every user against a set of artists without materializing the cross join.

Spark distributes blocks of users and artists, and a numpy kernel reduces the scores of each block
pair to a small result, such as a top-k, histogram or summary. A small artist set is sent to every
task in full, so users are scanned only once. A larger set is split into blocks, which are paired
with the user blocks in a shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.functions.vectors import flatten, rebatch, to_matrix
from earshot.operators.sizing import repartition_for_compute
from earshot.operators.skew import join_skewed
from earshot.sources.scratch import materialize

ARTISTS_PER_BLOCK = 200_000
USERS_PER_BLOCK = 250_000


class VectorBlock(NamedTuple):
    """The vectors and remaining columns of a block of users or artists, sorted by id."""

    rows: pa.Table
    vectors: np.ndarray


class BlockPair(NamedTuple):
    """The input to a kernel. `marked` holds (user, artist) row indices, sorted by user."""

    users: VectorBlock
    artists: VectorBlock
    marked: tuple[np.ndarray, np.ndarray] | None


Kernel = Callable[[BlockPair], Iterable[dict]]


class Catalogue:
    """A table of (artist_id, features, ...) to score users against. `artist_id` must be unique.

    If the other columns are large, set `min_blocks` to force a split into at least that many blocks.
    """

    def __init__(self, artists: DataFrame, min_blocks: int = 1):
        self._min_blocks = min_blocks
        head = (
            artists.limit(ARTISTS_PER_BLOCK + 1).toArrow() if min_blocks <= 1 else None
        )
        fits_one_block = head is not None and head.num_rows <= ARTISTS_PER_BLOCK
        self._artists: pa.Table | DataFrame = (
            head if fits_one_block else materialize(artists, "catalogue")
        )

    @property
    def is_split(self) -> bool:
        """Whether each user is scored in multiple kernel calls, whose results must be merged."""
        return isinstance(self._artists, DataFrame)

    def scan(
        self,
        users: DataFrame,
        kernel: Kernel,
        schema: StructType,
        marked: DataFrame | None = None,
    ) -> DataFrame:
        """Run `kernel` over all block pairs. It must yield dicts keyed by the columns of `schema`.

        `users` has (user_id, features, ...). `marked` lists distinct pairs to flag for the kernel,
        identified by `artist_id` and one column of `users`.
        """
        run_kernel = _wrap_kernel(kernel, to_arrow_schema(schema))
        if self.is_split:
            return self._scan_split(users, run_kernel, schema, marked)
        if self._artists.num_rows == 0:
            return users.sparkSession.createDataFrame([], schema)
        return self._scan_whole(users, run_kernel, schema, marked)

    def _scan_whole(
        self,
        users: DataFrame,
        run_kernel: Callable,
        schema: StructType,
        marked: DataFrame | None,
    ) -> DataFrame:
        if marked is None:
            users = repartition_for_compute(users, "user_id")
        else:
            artist_ids = users.sparkSession.createDataFrame(
                self._artists.select(["artist_id"])
            )
            users = _attach_marked_artists(
                users, marked.join(F.broadcast(artist_ids), "artist_id", "left_semi")
            )
        artists = self._artists
        block_size = USERS_PER_BLOCK

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in rebatch(batches, block_size):
                yield from run_kernel(table, artists)

        return users.mapInArrow(scan_partition, schema)

    def _scan_split(
        self,
        users: DataFrame,
        run_kernel: Callable,
        schema: StructType,
        marked: DataFrame | None,
    ) -> DataFrame:
        num_user_blocks = max(1, math.ceil(users.count() / USERS_PER_BLOCK))
        num_artist_blocks = max(
            self._min_blocks, math.ceil(self._artists.count() / ARTISTS_PER_BLOCK)
        )
        user_block_id = F.pmod(F.hash("user_id"), F.lit(num_user_blocks))
        artist_block_id = F.pmod(F.hash("artist_id"), F.lit(num_artist_blocks))
        users = users.withColumn("_user_block", user_block_id).withColumn(
            "_artist_block",
            F.explode(F.sequence(F.lit(0), F.lit(num_artist_blocks - 1))),
        )
        artists = self._artists.withColumn("_artist_block", artist_block_id).withColumn(
            "_user_block", F.explode(F.sequence(F.lit(0), F.lit(num_user_blocks - 1)))
        )
        if marked is not None:
            matched = join_skewed(
                marked, self._artists.select("artist_id"), "artist_id", "left_semi"
            )
            users = _attach_marked_artists(
                users, matched.withColumn("_artist_block", artist_block_id)
            )
        group_keys = ["_user_block", "_artist_block"]
        user_columns = [name for name in users.columns if name not in group_keys]
        artist_columns = self._artists.columns

        def scan_block_pair(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(list(batches))
            user_rows = rows.filter(rows["user_id"].is_valid()).select(user_columns)
            yield from run_kernel(
                user_rows, rows.filter(rows["user_id"].is_null()).select(artist_columns)
            )

        # Use a union because a cogroup would hold a block pair's entire output in memory.
        combined = users.unionByName(artists, allowMissingColumns=True)
        return combined.groupBy(*group_keys).applyInArrow(scan_block_pair, schema)


def _attach_marked_artists(users: DataFrame, marked: DataFrame) -> DataFrame:
    """Add each user's marked artist ids as an array column, bounded by the size of one block."""
    join_keys = [name for name in marked.columns if name != "artist_id"]
    by_user = repartition_for_compute(marked, *join_keys, beside=users).groupBy(
        *join_keys
    )
    marked_lists = by_user.agg(F.collect_list("artist_id").alias("_marked"))
    # A broadcast join would limit the kernel's parallelism to the number of user file splits.
    return users.join(marked_lists.hint("shuffle_merge"), join_keys, "left")


def _wrap_kernel(kernel: Kernel, schema: pa.Schema) -> Callable:
    def run_kernel(
        user_rows: pa.Table, artist_rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        if user_rows.num_rows == 0 or artist_rows.num_rows == 0:
            return
        users = _to_vector_block(user_rows, "user_id")
        artists = _to_vector_block(artist_rows, "artist_id")
        marked = None
        if "_marked" in users.rows.column_names:
            user_indices, artist_ids = flatten(users.rows["_marked"])
            marked = user_indices, np.searchsorted(
                artists.rows["artist_id"].to_numpy(), artist_ids
            )
            users = users._replace(rows=users.rows.drop_columns("_marked"))
        for columns in kernel(BlockPair(users, artists, marked)):
            yield from pa.table(columns).select(schema.names).cast(schema).to_batches()

    return run_kernel


def _to_vector_block(rows: pa.Table, id_column: str) -> VectorBlock:
    rows = rows.sort_by(id_column)
    return VectorBlock(rows.drop_columns("features"), to_matrix(rows["features"]))
