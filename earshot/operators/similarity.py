"""Exact similarity join of artists' listener sets across the whole catalogue.

Similarity is the Jaccard index of two listener sets. Comparing all artists that share a user would
be quadratic in the hottest key, such as the one shared by all signed-out listeners. Identical
listener sets are therefore deduplicated first, and the rest are joined only on their lowest-degree
listeners (prefix filtering; Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008).

A few heavy (high-degree) listeners can still dominate the audiences of many small artists, so
candidate pairs are generated from light (low-degree) listeners only. Similarity due to heavy
listeners alone depends only on an audience's size and its heavy listeners. Audiences that match on
both are grouped, and the groups are compared in the same way, level by level, until no heavy
listeners remain.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.audiences import assign_cluster_ids
from earshot.operators.components import connected_components
from earshot.operators.sizing import repartition_for_compute
from earshot.operators.skew import join_skewed
from earshot.sources.scratch import materialize

# A listener in more audiences than this is heavy. The limit grows by _DEGREE_GROWTH per level, which
# guarantees termination even if no audiences are ever grouped. Neither value affects the results.
LIGHT_DEGREE = 128
_DEGREE_GROWTH = 4
# A prefix excludes less than this fraction of the minimum overlap of a similar pair. Values up to 1
# give no false negatives; below 1, one coincidental shared listener no longer yields a candidate.
_LEFT_OUT = 0.8


class _GroupingLevel(NamedTuple):
    """One level's set-to-group assignments and the similar groups that share a light listener."""

    members: DataFrame
    """(member, group, within), where `within` is the similarity between members of the group."""
    links: DataFrame
    """(small, large, similarity)."""


def similar_audiences(listeners: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return (artist_a, artist_b, similarity) for all pairs at or above `threshold`.

    `listeners` must hold distinct (user_key, artist_id) rows. In each pair, artist_a < artist_b.
    """
    pairs = None
    for members, links in reversed(list(_build_grouping_levels(listeners, threshold))):
        if pairs is not None:
            # Take the max: group similarity underestimates pairs that also share light listeners.
            id_columns = links.columns[:2]
            grouped = links.union(pairs).groupBy(
                F.least(*id_columns), F.greatest(*id_columns)
            )
            links = grouped.agg(F.max("similarity")).toDF(*links.columns)
        intra_group = members.filter(
            (F.col("member") != F.col("group")) & (F.col("within") >= threshold)
        )
        links = links.union(intra_group.select("group", "group", "within").distinct())
        links = materialize(links, "similar-audiences")
        members = members.select("group", "member")
        small_expanded = join_skewed(members.toDF("small", "one"), links, "small")
        expanded = join_skewed(
            repartition_for_compute(small_expanded, "one"),
            members.toDF("large", "other"),
            "large",
        )
        deduplicated = expanded.filter(
            (F.col("small") != F.col("large")) | (F.col("one") < F.col("other"))
        )
        pairs = deduplicated.select(
            F.least("one", "other"), F.greatest("one", "other"), "similarity"
        )
    return pairs.toDF("artist_a", "artist_b", "similarity")


def merge_similar_audiences(listeners: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Cluster artists by the connected components of the audience similarity graph.

    `listeners` must hold distinct (user_key, artist_id) rows. Returns (artist_id, cluster_id,
    artist_cnt), where `cluster_id` is the smallest artist id in the cluster.
    """
    levels = list(_build_grouping_levels(listeners, threshold))
    edges = None
    for members, links in reversed(levels):
        links = links.select("small", "large")
        links = materialize(links if edges is None else links.union(edges), "links")
        # All members of a linked group are connected, so a star graph can replace pairwise edges.
        linked_groups = links.select(
            F.explode(F.array("small", "large")).alias("group")
        ).distinct()
        flagged = join_skewed(
            members, linked_groups.withColumn("linked", F.lit(True)), "group", "left"
        )
        connected = flagged.filter(F.col("linked") | (F.col("within") >= threshold))
        star_edges = connected.filter(F.col("member") != F.col("group")).select(
            "member", "group"
        )
        edges = links.union(star_edges)
    roots = connected_components(links).toDF("group", "root")
    with_roots = join_skewed(levels[0].members, roots, "group", "left")
    clusters = with_roots.selectExpr(
        "member AS artist_id", "coalesce(root, group) AS cluster_id"
    )
    clusters = materialize(clusters, "clusters")
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("artist_cnt"))
    return join_skewed(clusters, sizes, "cluster_id").select(
        "artist_id", "cluster_id", "artist_cnt"
    )


def _build_grouping_levels(
    listeners: DataFrame, threshold: float
) -> Iterator[_GroupingLevel]:
    """Yield artists grouped by identical audience, then regroup each level's groups in turn."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and not above 1")
    entries = materialize(listeners, "listeners")
    sizes = None
    max_degree = LIGHT_DEGREE
    while True:
        groups = assign_cluster_ids(entries)
        if sizes is None:
            groups = groups.withColumn("size", F.col("user_cnt"))
        else:
            groups = groups.join(sizes, "artist_id")
        similarity = F.col("user_cnt") / (2 * F.col("size") - F.col("user_cnt"))
        members = groups.select("artist_id", "cluster_id", similarity).toDF(
            "member", "group", "within"
        )
        representatives = groups.filter(
            F.col("artist_id") == F.col("cluster_id")
        ).select("artist_id", "size")
        sets = join_skewed(
            entries.select("artist_id", "user_key"), representatives, "artist_id"
        )
        sets = materialize(
            sets.withColumnRenamed("artist_id", "cluster_id"), "audiences"
        )
        degrees = materialize(
            sets.groupBy("user_key").agg(F.count("*").alias("degree")), "degrees"
        )
        sets = materialize(join_skewed(sets, degrees, "user_key"), "listener-degrees")
        candidates = materialize(
            _generate_candidate_pairs(sets, threshold, max_degree), "candidates"
        )
        yield _GroupingLevel(members, _confirmed(sets, candidates, threshold))

        heavy_entries = sets.filter(F.col("degree") > max_degree).withColumnRenamed(
            "cluster_id", "artist_id"
        )
        heavy_counts = heavy_entries.groupBy("artist_id", "size").count()
        sizes = heavy_counts.filter(F.col("count") / F.col("size") >= threshold).drop(
            "count"
        )
        sizes = materialize(sizes, "mostly-heavy")
        if sizes.isEmpty():
            return
        entries = join_skewed(
            heavy_entries.drop("degree"), sizes.drop("size"), "artist_id", "left_semi"
        )
        entries = materialize(entries, "heavy-listeners")
        max_degree = max_degree * _DEGREE_GROWTH


def _compute_prefix_bounds(
    sets: DataFrame, threshold: float, max_degree: int
) -> DataFrame:
    """Compute each set's light-listener prefix bounds as the smaller and larger side of a pair.

    Listeners are ordered by degree, the number of sets that contain them. `{role}_cut` is the
    highest degree in the prefix and `{role}_rest` is the number of listeners after it. Even a large
    set has few distinct degrees, which keeps the window partitions small.
    """
    suffix_size = F.sum("count").over(
        Window.partitionBy("cluster_id").orderBy(F.desc("degree"))
    )
    histogram = (
        sets.groupBy("cluster_id", "size", "degree")
        .count()
        .withColumn("onward", suffix_size)
    )

    def build_prefix_aggs(role: str, min_overlap: float) -> list[Column]:
        in_prefix = F.col("onward") >= _LEFT_OUT * min_overlap * F.col("size")
        in_prefix &= F.col("degree") <= max_degree
        return [
            F.max(F.when(in_prefix, F.col("degree"))).alias(f"{role}_cut"),
            F.sum(F.when(in_prefix, 0).otherwise(F.col("count"))).alias(f"{role}_rest"),
        ]

    return histogram.groupBy("cluster_id").agg(
        *build_prefix_aggs("small", 2 * threshold / (1 + threshold)),
        *build_prefix_aggs("large", threshold),
    )


def _generate_candidate_pairs(
    sets: DataFrame, threshold: float, max_degree: int
) -> DataFrame:
    """Return (small, large, small_size, large_size) for the pairs that pass the prefix filter."""
    prefixes = materialize(
        _compute_prefix_bounds(sets, threshold, max_degree), "prefixes"
    )
    light_entries = join_skewed(
        sets.filter(F.col("degree") <= max_degree), prefixes, "cluster_id"
    )

    def select_prefix(role: str) -> DataFrame:
        return light_entries.filter(F.col("degree") <= F.col(f"{role}_cut")).select(
            "user_key",
            F.col("cluster_id").alias(role),
            F.col("size").alias(f"{role}_size"),
            f"{role}_cut",
            f"{role}_rest",
        )

    matches = (
        select_prefix("large")
        .join(select_prefix("small"), "user_key")
        .filter(
            F.expr(
                "small_size < large_size OR (small_size = large_size AND small < large)"
            )
            & (F.col("small_size") / F.col("large_size") >= threshold)
        )
    )
    # Any shared listeners not yet counted must come after the prefix that ends first.
    suffix_size = F.expr("if(small_cut <= large_cut, small_rest, large_rest)").alias(
        "unseen"
    )
    overlaps = matches.groupBy(
        "small", "large", "small_size", "large_size", suffix_size
    ).count()
    max_overlap = F.least(F.col("count") + F.col("unseen"), F.col("small_size"))
    return overlaps.filter(_jaccard(max_overlap) >= threshold).drop("count", "unseen")


def _confirmed(sets: DataFrame, candidates: DataFrame, threshold: float) -> DataFrame:
    sets = sets.select("cluster_id", "user_key")
    small_listeners = join_skewed(sets.toDF("small", "user_key"), candidates, "small")
    shared_listeners = small_listeners.join(
        sets.toDF("large", "user_key"), ["large", "user_key"], "left_semi"
    )
    overlaps = shared_listeners.groupBy(*candidates.columns).count()
    pairs = overlaps.select(
        "small", "large", _jaccard(F.col("count")).alias("similarity")
    )
    return pairs.filter(F.col("similarity") >= threshold)


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("small_size") + F.col("large_size") - overlap)
