"""Exact top-k maximum inner product search using dual-tree traversal of cover trees.

Queries and data are partitioned into the same top-level cells, whose centres are spread over the
data. Each cell is split into blocks of bounded size, so that duplicate vectors do not skew tasks,
and each block gets its own tree. A query block first searches the most promising data block, which
gives every query a lower bound on its kth best score. It is then shuffled only to the cells whose
covering radius allows a better score. Pruning is effective on clustered data; on uniformly
distributed vectors no exact index can prune, and every pair is scored.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import concat_ranges
from earshot.llm.corpus import deduplicate_by_key, store
from earshot.llm.cover_tree import (
    ROUNDING_MARGIN,
    OVERFLOW_SCORE,
    CoverTree,
    build_cover_tree,
    deserialize_tree,
    kth_best_scores,
    search,
    select_centres,
    serialize_tree,
)
from earshot.operators.ordering import top_k_per_group
from earshot.operators.sizing import parallelism

# The top-level index is sent to every task, so the number of cells is capped.
MAX_CELLS = 1024
# Rows sampled per cell to select the centres. The centres affect performance, not the result.
_SAMPLE_PER_CELL = 16
_QUERY_LEAF, _DATA_LEAF = 64, 256


class _CellIndex(NamedTuple):
    """The top-level index: each cell's centre, covering radius and number of blocks."""

    centres: np.ndarray
    radii: np.ndarray
    pieces: np.ndarray


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component x to floor(scale * x) as a double, or null if x is null or not finite."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        # Doubles of magnitude 2**53 or more are already integers, and floor is limited to 64 bits.
        floored = F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double"))
        return floored.when(F.abs(scaled) < math.inf, scaled)

    return F.transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` inner products, ranked from 1.

    Both inputs need a `vec_id` and an integer-valued `vector` (see `quantize`); other columns are
    ignored. Ties are broken by the smaller vec_id, and a query with fewer than `k` candidates
    returns all of them. With `skip_own_id`, the data row with the query's id is excluded.
    `block_rows` bounds task memory and does not affect the result.

    Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped. Vectors
    of any length are accepted; an error is raised only if a returned score would overflow 64 bits.
    Rows are deduplicated by id, keeping the smallest vector. If either input is empty, the result
    is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _clean_vectors(queries)
    data = _clean_vectors(data)
    if not (n_rows := data.count()):
        schema = "query_id long, rank int, vec_id long, score long"
        return data.sparkSession.createDataFrame([], schema)
    n_cells = min(math.ceil(2 * n_rows / block_rows), MAX_CELLS)
    sample = (
        data.orderBy(F.xxhash64("vec_id")).limit(n_cells * _SAMPLE_PER_CELL).toArrow()
    )
    centres = select_centres(
        _to_padded_matrix(sample["vector"].combine_chunks()), n_cells
    )
    data_trees, cells = _build_index(data, centres, block_rows, _DATA_LEAF)
    query_trees, _ = _build_index(queries, centres, block_rows, _QUERY_LEAF)

    visits = plan_visits(query_trees, data_trees, cells, k, skip_own_id)
    candidates = _colocate_with_data(visits, data_trees, cells).mapInArrow(
        partial(_search_blocks, k, skip_own_id),
        "query_id long, vec_id long, score long",
    )
    ranked = top_k_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    score = F.when(F.abs("score") < OVERFLOW_SCORE, F.col("score"))
    score = score.otherwise(
        F.raise_error("one of the best scores does not fit 64 bits")
    )
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def plan_visits(
    query_trees: DataFrame,
    data_trees: DataFrame,
    cells: _CellIndex,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Pair each query tree and its current kth scores with each data block that may improve them."""
    similarity = np.where(cells.pieces > 0, cells.centres @ cells.centres.T, -np.inf)
    seed_cell = F.get(F.lit(similarity.argmax(axis=1).tolist()), "cell")
    seeds = query_trees.select(seed_cell.alias("cell"), F.lit(0).alias("piece"), "tree")
    schema = "tree binary, floors array<long>, open array<int>"
    find_candidates = partial(_find_candidate_cells, cells, k, skip_own_id)
    seeded = _colocate_with_data(seeds, data_trees, cells).mapInArrow(
        find_candidates, schema
    )
    visits = store(seeded, "seeded").withColumn("cell", F.explode("open"))
    block_ids = F.sequence(F.lit(0), F.get(F.lit(cells.pieces.tolist()), "cell") - 1)
    return visits.select("cell", F.explode(block_ids).alias("piece"), "tree", "floors")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector_type = (
        "array<double>"
        if dict(vectors.dtypes)["vector"] == "array<double>"
        else "array<long>"
    )
    typed = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast(vector_type).alias("vector"),
    )
    return deduplicate_by_key(typed, "vec_id", "vector").filter(
        F.forall("vector", F.isnotnull)
    )


def _build_index(
    rows: DataFrame, centres: np.ndarray, block_rows: int, leaf_size: int
) -> tuple[DataFrame, _CellIndex]:
    """Assign rows to their nearest centre; return (cell, piece, tree) per block and the cell index."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _resize_to_width(
                _to_padded_matrix(batch["vector"]), centres.shape[1]
            )
            nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
            yield batch.append_column("cell", pa.array(nearest, pa.int32()))

    def index_block(block: pa.Table) -> pa.Table:
        points = _to_padded_matrix(block["vector"].combine_chunks())
        width = max(points.shape[1], centres.shape[1])
        centre = centres[[block["cell"][0].as_py()]]
        residuals = _resize_to_width(points, width) - _resize_to_width(centre, width)
        tree = serialize_tree(
            build_cover_tree(block["vec_id"].to_numpy(), points, leaf_size)
        )
        tree_row = (
            block.select(["cell", "piece"]).slice(0, 1).append_column("tree", [[tree]])
        )
        return tree_row.append_column(
            "radius", [[np.linalg.norm(residuals, axis=1).max()]]
        )

    assigned = store(
        rows.mapInArrow(assign_cells, f"{rows.schema.toDDL()}, cell int"), "placed"
    )
    sizes = np.zeros(len(centres))
    radii = np.zeros(len(centres))
    for cell, size in assigned.groupBy("cell").count().collect():
        sizes[cell] = size
    pieces = np.ceil(sizes / block_rows).astype(int)
    block_id = F.pmod(F.xxhash64("vec_id"), F.get(F.lit(pieces.tolist()), "cell")).cast(
        "int"
    )
    partitioned = assigned.withColumn("piece", block_id).repartition(
        _num_partitions(rows, pieces), "cell", "piece"
    )
    schema = "cell int, piece int, tree binary, radius double"
    trees = store(
        partitioned.groupBy("cell", "piece").applyInArrow(index_block, schema), "trees"
    )
    for cell, radius in trees.groupBy("cell").agg(F.max("radius")).collect():
        radii[cell] = radius
    return trees.drop("radius"), _CellIndex(centres, radii, pieces)


def _num_partitions(df: DataFrame, pieces: np.ndarray) -> int:
    return int(np.clip(pieces.sum(), 1, 4 * parallelism(df.sparkSession)))


def _colocate_with_data(
    visits: DataFrame, data_trees: DataFrame, cells: _CellIndex
) -> DataFrame:
    """Partition and sort so that each data block is followed by the query blocks that search it."""
    query_blocks = visits.selectExpr("*", "true AS asks")
    combined = data_trees.selectExpr("*", "false AS asks").unionByName(
        query_blocks, allowMissingColumns=True
    )
    partitioned = combined.repartition(
        _num_partitions(combined, cells.pieces), "cell", "piece"
    )
    return partitioned.sortWithinPartitions("cell", "piece", "asks")


def _pair_visits_with_trees(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, CoverTree | None]]:
    """Yield each visit with its data tree, or with None if no id hashed to that block."""
    block_key = data_tree = None
    for batch in batches:
        for row in batch.to_pylist():
            if row["asks"]:
                yield row, (
                    data_tree if block_key == (row["cell"], row["piece"]) else None
                )
            else:
                block_key = (row["cell"], row["piece"])
                data_tree = deserialize_tree(row["tree"])


def _find_candidate_cells(
    cells: _CellIndex, k: int, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    padded_radii = cells.radii + ROUNDING_MARGIN * (
        cells.radii + np.linalg.norm(cells.centres, axis=1)
    )
    for visit, data_tree in _pair_visits_with_trees(batches):
        query_tree = deserialize_tree(visit["tree"])
        lower_bounds = kth_best_scores(query_tree, data_tree, k, skip_own_id)
        points = query_tree.points.astype(np.float64)
        upper_bounds = (
            _resize_to_width(points, cells.centres.shape[1]) @ cells.centres.T
        )
        upper_bounds += np.linalg.norm(points, axis=1)[:, None] * padded_radii
        is_candidate = (
            np.maximum(upper_bounds, -OVERFLOW_SCORE) >= lower_bounds[:, None]
        ).any(axis=0)
        is_candidate &= cells.pieces > 0
        candidate_cells = pa.array(
            [np.flatnonzero(is_candidate).tolist()], pa.list_(pa.int32())
        )
        yield pa.record_batch(
            {"tree": [visit["tree"]], "floors": [lower_bounds], "open": candidate_cells}
        )


def _search_blocks(
    k: int, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for visit, data_tree in _pair_visits_with_trees(batches):
        if data_tree is not None:
            lower_bounds = np.array(visit["floors"], np.int64)
            *columns, _ = search(
                deserialize_tree(visit["tree"]), data_tree, k, skip_own_id, lower_bounds
            )
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors as the rows of a zero-padded matrix, preserving their dtype."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    points = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    points.flat[concat_ranges(np.arange(len(lengths)) * points.shape[1], lengths)] = (
        values
    )
    return points


def _resize_to_width(points: np.ndarray, width: int) -> np.ndarray:
    padding = max(width - points.shape[1], 0)
    return np.pad(points[:, :width].astype(np.float64), ((0, 0), (0, padding)))
