"""Jaccard similarity self-join over word shingles, using a MinHash LSH forest.

Exact duplicates are first collapsed into one representative. The forest's nodes determine which
representatives are candidates for a link; a document with many neighbours also uses shorter
prefixes. Nodes are never expanded into pairs. Instead they group documents into families, which are
split into blocks of bounded size. A tile is a pair of blocks that belong to the same family or
share a node. One task traverses a tile's tries bottom-up and verifies each candidate exactly. Every
pair belongs to just one tile, so links are never shuffled.

Members of a core of near duplicates (`near_copies`) need no tiles among themselves, so the cost of
such a group is linear in its size. Only pairs that the similarity bound cannot decide are compared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import (
    to_byte_buffers,
    from_byte_buffers,
    run_start_indices,
    slice_batches,
    align_batches_to_groups,
)
from earshot.llm.corpus import deduplicate_by_key, store, select_texts
from earshot.llm.lsh_forest import (
    LABEL_TYPE,
    LSHForest,
    find_links,
    shingle_hashes,
    minhash_signatures,
)
from earshot.llm.near_copies import find_core_members
from earshot.llm.words import mix64
from earshot.operators.bloom import might_contain
from earshot.operators.components import connected_components
from earshot.operators.sizing import parallelism
from earshot.operators.skew import join_skewed

# A block holds about `block_documents` documents of this many shingles, or fewer longer ones.
_SHINGLES_PER_DOCUMENT = 1024
_SKETCH_SCHEMA = (
    "doc_id long, digest long, checksum long, n_shingles long, signature binary"
)


def jaccard_join(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_documents: int = 256
) -> DataFrame:
    """Return (doc_id, class_id, n_links): each document's class and number of similar documents.

    Two documents are linked if the Jaccard similarity of their shingle sets reaches the forest's
    threshold. Words are lowercased and split on whitespace. A class is a connected component of the
    links, identified by its smallest doc_id. There are no false positives. A link exactly at the
    threshold is found with the forest's target recall, and more similar pairs with far higher
    recall. `block_documents` bounds a task's memory and never changes the result.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts are
    duplicates of each other. Rows with a null doc_id are dropped, duplicate doc_ids keep the row
    with the smallest text, and other columns are ignored. Very long texts are compared in full.
    Empty input returns no rows.
    """
    texts = select_texts(deduplicate_by_key(docs))
    sketches, representatives = _build_sketches(texts, forest)
    members, sets = _find_candidates(texts, representatives, forest)
    core_members = find_core_members(members, sets, forest.threshold).withColumn(
        "in_core", F.lit(True)
    )
    members = store(
        members.join(core_members, "doc_id", "left").fillna({"in_core": False}),
        "families",
    )
    tiles = _tiles(members, sets, block_documents)
    partial_counts = tiles.mapInArrow(
        partial(_count_links, forest), "doc_id long, links long, root long"
    )
    partial_counts = store(
        partial_counts.unionByName(_count_core_links(members.filter("in_core"))),
        "links",
    )
    roots = connected_components(partial_counts.select("doc_id", "root")).toDF(
        "doc_id", "root"
    )
    link_counts = partial_counts.groupBy("doc_id").agg(F.sum("links").alias("links"))
    classes = (
        representatives.join(link_counts, "doc_id", "left")
        .join(roots, "doc_id", "left")
        .select(
            "content",
            F.coalesce("root", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    content_keys = sketches.select("doc_id", "content")
    members = join_skewed(content_keys, store(classes, "classes"), "content")
    return members.select("doc_id", "class_id", "n_links")


def find_similar_pairs(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_documents: int = 256
) -> DataFrame:
    """Return (left_id, right_id, similarity) for each link of `jaccard_join`, smaller id first.

    Exact duplicates are represented by their smallest doc_id. A group of n near duplicates has
    about n * n / 2 links, so prefer `jaccard_join` unless you need the individual pairs.
    """
    texts = select_texts(deduplicate_by_key(docs))
    members, sets = _find_candidates(texts, _build_sketches(texts, forest)[1], forest)
    tiles = _tiles(members.withColumn("in_core", F.lit(False)), sets, block_documents)
    schema = "left_id long, right_id long, similarity double"
    return tiles.mapInArrow(partial(_list_links, forest), schema)


def _build_sketches(texts: DataFrame, forest: LSHForest) -> tuple[DataFrame, DataFrame]:
    """Return each document's `content` key and signature, and one representative row per key.

    A representative's `copies` column is the number of documents with that key.
    """
    raw_sketches = texts.mapInArrow(partial(_sketch_batches, forest), _SKETCH_SCHEMA)
    content_key = F.concat_ws(":", F.hex("digest"), F.hex("checksum"))
    sketches = store(
        raw_sketches.withColumn("content", content_key).drop("digest", "checksum"),
        "sketches",
    )
    content_groups = sketches.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return sketches, store(
        content_groups.join(sketches.drop("content"), "doc_id"), "representatives"
    )


def _find_candidates(
    texts: DataFrame, representatives: DataFrame, forest: LSHForest
) -> tuple[DataFrame, DataFrame]:
    """Return the family members from `_assign_families` and their shingle sets.

    Each member has its shortest `prefix` and all `nodes` down to that prefix. The second DataFrame
    holds the distinct `shingles` of these documents; no other text is shuffled.
    """
    prefix = F.lit(forest.sure_prefix())
    nodes = F.col("nodes")
    for shorter_prefix, neighbour_limit in forest.shorter_prefixes().items():
        exceeds_limit = F.col("neighbours") > neighbour_limit
        prefix = F.when(exceeds_limit, shorter_prefix).otherwise(prefix)
        nodes = F.concat(
            nodes,
            F.when(exceeds_limit, _prefix_node_keys(forest, shorter_prefix)).otherwise(
                F.array()
            ),
        )
    members = _assign_families(representatives, forest).join(
        representatives.drop("content"), "doc_id"
    )
    members = store(members.withColumns({"prefix": prefix, "nodes": nodes}), "members")
    candidate_texts = texts.filter(might_contain(members.select("doc_id")))
    sets = candidate_texts.mapInArrow(
        partial(_add_shingles, forest), "doc_id long, shingles binary"
    )
    return members, store(sets, "shingle-sets")


def _prefix_node_keys(forest: LSHForest, prefix: int) -> Column:
    """Return one node key per tree, hashed from that tree's first `prefix` labels in `signature`."""
    label_bytes = LABEL_TYPE.itemsize
    starts = range(
        1, forest.trees * forest.depth * label_bytes, forest.depth * label_bytes
    )
    key_exprs = (
        f"xxhash64({start}, substring(signature, {start}, {prefix * label_bytes}))"
        for start in starts
    )
    return F.expr(f"array({', '.join(key_exprs)})")


def _assign_families(representatives: DataFrame, forest: LSHForest) -> DataFrame:
    """Return (doc_id, leader, neighbours, nodes) for documents sharing a node at `sure_prefix()`.

    `leader` identifies the family and is the smallest doc_id within two hops over shared nodes. The
    second hop merges in the few outliers of a large group, which would otherwise each form a family.
    """
    node_key = F.explode(_prefix_node_keys(forest, forest.sure_prefix())).alias("node")
    doc_nodes = representatives.select("doc_id", node_key)
    node_stats = doc_nodes.groupBy("node").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    shared_nodes = join_skewed(
        doc_nodes, store(node_stats.filter(F.col("size") > 1), "forks"), "node"
    )
    members = shared_nodes.groupBy("doc_id").agg(
        F.min("leader").alias("leader"),
        (F.max("size") - 1).alias("neighbours"),
        F.collect_list("node").alias("nodes"),
    )
    members = store(members, "neighbours")
    doc_nodes = members.select("doc_id", "leader", F.explode("nodes").alias("node"))
    leader_ranges = doc_nodes.groupBy("node").agg(
        F.min("leader").alias("first"), F.max("leader").alias("last")
    )
    multi_leader_nodes = store(
        leader_ranges.filter(F.col("first") < F.col("last")), "contested-nodes"
    )
    to_reassign = join_skewed(doc_nodes, multi_leader_nodes, "node").filter(
        F.col("first") < F.col("leader")
    )
    new_leaders = to_reassign.groupBy("doc_id").agg(F.min("first").alias("first"))
    joined = members.join(new_leaders, "doc_id", "left")
    return joined.withColumn("leader", F.coalesce("first", "leader")).drop("first")


def _count_core_links(core_members: DataFrame) -> DataFrame:
    """Return (doc_id, links, root), linking each core member to all others and their duplicates."""
    core_members = core_members.select("doc_id", "leader", "copies")
    aggregates = F.sum("copies").alias("all"), F.min("doc_id").alias("root")
    with_totals = join_skewed(
        core_members, core_members.groupBy("leader").agg(*aggregates), "leader"
    )
    return with_totals.select(
        "doc_id", (F.col("all") - F.col("copies")).alias("links"), "root"
    )


def _tiles(members: DataFrame, sets: DataFrame, block_documents: int) -> DataFrame:
    """Replicate each member's shingles to every tile in which it may have a link to verify.

    A family's core blocks are numbered last and are never paired with each other.
    """
    weight = F.greatest(F.col("n_shingles") / _SHINGLES_PER_DOCUMENT, F.lit(1))
    in_core = F.col("in_core")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, weight).otherwise(0)) / block_documents
        ).cast("int")

    block_counts = count_blocks(~in_core).alias("loose"), count_blocks(in_core).alias(
        "close"
    )
    block_counts = store(members.groupBy("leader").agg(*block_counts), "splits")
    n_non_core_blocks = F.col("loose")
    n_core_blocks = F.col("close")
    doc_hash = F.hash("doc_id")
    block_index = F.when(
        in_core, n_non_core_blocks + F.pmod(doc_hash, n_core_blocks)
    ).otherwise(F.pmod(doc_hash, n_non_core_blocks))
    doc_blocks = join_skewed(members, block_counts, "leader").withColumn(
        "block", F.xxhash64("leader", block_index)
    )
    doc_blocks = store(doc_blocks, "placed")
    repeated_leader = F.array_repeat(
        "leader",
        F.when(in_core, n_non_core_blocks).otherwise(n_non_core_blocks + n_core_blocks),
    )
    same_family_blocks = F.transform(
        repeated_leader, lambda leader, index: F.xxhash64(leader, index)
    )
    partner_blocks = F.concat(
        same_family_blocks, F.coalesce("abroad", F.array())
    ).alias("partners")
    assignments = doc_blocks.join(
        _find_cross_family_blocks(doc_blocks), "doc_id", "left"
    )
    assignments = assignments.select(
        "doc_id", "copies", "signature", "prefix", "block", partner_blocks
    )
    assignments = store(assignments.filter(F.size("partners") > 0), "seats")
    replicated = sets.join(assignments, "doc_id").withColumn(
        "partner", F.explode("partners")
    )
    tile_key = F.xxhash64(F.least("block", "partner"), F.greatest("block", "partner"))
    side = F.when(F.col("block") < F.col("partner"), -1).when(
        F.col("block") > F.col("partner"), 1
    )
    tile_rows = replicated.withColumns({"tile": tile_key, "side": side.otherwise(0)})
    tile_rows = tile_rows.select(
        "tile", "side", "doc_id", "copies", "signature", "prefix", "shingles"
    )
    n_partitions = parallelism(sets.sparkSession)
    return tile_rows.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", "doc_id"
    )


def _find_cross_family_blocks(doc_blocks: DataFrame) -> DataFrame:
    """Return (doc_id, abroad), listing other families' blocks that share a node with the document.

    Families are joined before their blocks, so a node never pairs a family with itself.
    """
    doc_nodes = doc_blocks.select(
        "doc_id", "leader", "block", F.explode("nodes").alias("node")
    )
    node_blocks = doc_nodes.selectExpr(
        "node", "leader AS host", "xxhash64(node, leader) AS stay", "block"
    )
    node_blocks = store(node_blocks.distinct(), "hosts")
    other_families = join_skewed(
        doc_nodes, node_blocks.drop("block").distinct(), "node"
    ).filter("host != leader")
    other_blocks = join_skewed(
        other_families.select("doc_id", "stay"),
        node_blocks.select("stay", "block"),
        "stay",
    )
    return other_blocks.groupBy("doc_id").agg(F.collect_set("block").alias("abroad"))


def _sketch_batches(
    forest: LSHForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = shingle_hashes(batch["text"], forest.shingle_words)
        signatures = minhash_signatures(shingles, offsets, forest)
        byte_offsets = np.arange(len(signatures) + 1) * signatures[0].nbytes
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": np.add.reduceat(shingles, offsets[:-1]).view(np.int64),
                "checksum": np.add.reduceat(mix64(shingles), offsets[:-1]).view(
                    np.int64
                ),
                "n_shingles": np.diff(offsets),
                "signature": from_byte_buffers(
                    signatures.view(np.uint8).ravel(), byte_offsets, pa.binary()
                ),
            }
        )


def _add_shingles(
    forest: LSHForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = shingle_hashes(batch["text"], forest.shingle_words)
        sorted_shingles = [np.sort(row) for row in np.split(shingles, offsets[1:-1])]
        packed = pa.array(
            [row[run_start_indices(row)].tobytes() for row in sorted_shingles],
            pa.binary(),
        )
        yield batch.drop_columns("text").append_column("shingles", packed)


def _verify_candidate_pairs(
    forest: LSHForest, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left row, right row and similarity of each link within the tiles of `batch`."""
    data, offsets = to_byte_buffers(batch["shingles"])
    shingles = data.view(np.uint64)
    offsets = offsets // 8
    signatures = (
        to_byte_buffers(batch["signature"])[0]
        .view(LABEL_TYPE)
        .reshape(batch.num_rows, -1)
    )
    sides = batch["side"].to_numpy()
    prefixes = batch["prefix"].to_numpy()
    sizes = np.diff(offsets)
    starts = run_start_indices(batch["tile"].to_numpy())
    links = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
        tile_sides = sides[start:stop]
        tile_sizes = sizes[start:stop]
        # Side 0 marks a block paired with itself. A pair's size ratio bounds its similarity.
        candidate_mask = np.triu(tile_sides[:, None] == -tile_sides, 1)
        candidate_mask &= (
            np.minimum.outer(tile_sizes, tile_sizes)
            / np.maximum.outer(tile_sizes, tile_sizes)
            >= forest.threshold
        )
        if candidate_mask.any():
            tile_arrays = (
                signatures[start:stop],
                prefixes[start:stop],
                shingles[offsets[start] : offsets[stop]],
            )
            left, right, similarity = find_links(
                *tile_arrays, tile_sizes, candidate_mask, forest
            )
            links.append((start + left, start + right, similarity))
    return tuple(map(np.concatenate, zip(*links)))


def _count_links(
    forest: LSHForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (doc_id, links, root) for each linked document in each tile.

    `links` includes duplicates, and `root` is the smallest doc_id reachable within the tile.
    """
    for batch in align_batches_to_groups(slice_batches(batches, "shingles"), "tile"):
        left, right, _ = _verify_candidate_pairs(forest, batch)
        sources = np.concatenate([left, right])
        targets = np.concatenate([right, left])
        link_counts = np.bincount(
            sources, batch["copies"].to_numpy()[targets], batch.num_rows
        )
        root = np.arange(batch.num_rows)
        while (root[left] != root[right]).any():
            np.minimum.at(root, sources, root[targets])
            root = root[root]
        ids = batch["doc_id"].to_numpy()
        has_links = link_counts > 0
        yield pa.record_batch(
            [
                ids[has_links],
                link_counts[has_links].astype(np.int64),
                ids[root[has_links]],
            ],
            names=["doc_id", "links", "root"],
        )


def _list_links(
    forest: LSHForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(slice_batches(batches, "shingles"), "tile"):
        left, right, similarity = _verify_candidate_pairs(forest, batch)
        ids = batch["doc_id"].to_numpy()
        names = ["left_id", "right_id", "similarity"]
        yield pa.record_batch([ids[left], ids[right], similarity], names=names)
