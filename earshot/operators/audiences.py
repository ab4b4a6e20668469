"""Build audience lists and cluster artists with identical audiences.

Audiences are stored in long format, with one row and a count per artist and user. They are
collected into arrays only when the output requires a list.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.bloom import prefilter_by_keys
from earshot.operators.skew import join_skewed
from earshot.sources.scratch import materialize

# User ids that differ only in this many low bits are collected into the same list chunk.
_CHUNK_BITS = 16
# A Spark bitmap holds 2 ** _BITMAP_BITS bits.
_BITMAP_BITS = 15


def build_audience_lists(pairs: DataFrame, group_col: str = "artist_id") -> DataFrame:
    """Return (`group_col`, user_ids), with ids ascending and each repeated `click_cnt` times.

    Ids are collected and sorted in chunks across tasks, so the final task only concatenates packed
    arrays. Use the long format for audiences too large to fit in one row.
    """
    repeated_ids = F.array_repeat("user_id", F.col("click_cnt").cast("int"))
    chunks = pairs.groupBy(
        group_col, F.shiftright("user_id", _CHUNK_BITS).alias("piece")
    ).agg(F.sort_array(F.flatten(F.collect_list(repeated_ids))).alias("ids"))
    sorted_chunks = F.sort_array(F.collect_list(F.struct("piece", "ids")))
    return chunks.groupBy(group_col).agg(
        F.flatten(sorted_chunks["ids"]).alias("user_ids")
    )


def assign_cluster_ids(audiences: DataFrame) -> DataFrame:
    """Cluster artists by audience, returning (artist_id, cluster_id, artist_cnt, user_cnt).

    A cluster's id is its smallest artist id. `audiences` must be materialized, with one row per
    artist and user. All columns except `artist_id` are compared, including any count column.
    Audiences are matched by a fingerprint that supports partial aggregation, then verified row by
    row. A hash collision triggers a retry with a new seed.
    """
    return _assign_verified_clusters(audiences, _verify_clusters_by_rows)


def cluster_by_clicks(pairs: DataFrame) -> DataFrame:
    """Like `assign_cluster_ids`, for a materialized table of (artist_id, user_id, click_cnt).

    Matches are verified with `build_audience_bitmaps` to avoid reshuffling individual user rows.
    """
    return _assign_verified_clusters(
        pairs.select("artist_id", "user_id", "click_cnt"), _verify_clusters_by_bitmaps
    )


def build_audience_bitmaps(pairs: DataFrame, *group_cols: str) -> DataFrame:
    """Return (`group_cols`, click_cnt, id_range, bitmap), with one bit set per user.

    Each bitmap covers 32,768 consecutive ids, so row size is independent of audience size. Bits are
    set before the shuffle, and shuffle compression removes the runs of zeros.
    """
    id_range = F.shiftright("user_id", _BITMAP_BITS).alias("id_range")
    bitmap = F.bitmap_construct_agg(
        F.col("user_id").bitwiseAND((1 << _BITMAP_BITS) - 1)
    )
    return pairs.groupBy(*group_cols, "click_cnt", id_range).agg(bitmap.alias("bitmap"))


def cluster_artists(members: DataFrame) -> DataFrame:
    """Return (cluster_id, artist_ids), with artist ids in ascending order."""
    artist_ids = F.sort_array(F.collect_list("artist_id"))
    return members.groupBy("cluster_id").agg(artist_ids.alias("artist_ids"))


def cluster_audiences(audiences: DataFrame, members: DataFrame) -> DataFrame:
    """Return one audience per cluster, with `artist_id` replaced by `cluster_id`."""
    representatives = members.filter(F.col("artist_id") == F.col("cluster_id")).select(
        "artist_id"
    )
    rows = join_skewed(audiences, representatives, "artist_id", "left_semi")
    return rows.withColumnRenamed("artist_id", "cluster_id")


def _assign_verified_clusters(
    audiences: DataFrame, verify: Callable[[DataFrame, DataFrame], bool]
) -> DataFrame:
    """Cluster artists by fingerprint, retrying with a new seed until `verify` passes.

    `verify` receives `audiences` and the members of multi-artist clusters, with cluster id and size.
    """
    entry = [name for name in audiences.columns if name != "artist_id"]
    for seed in count():
        fingerprints = audiences.groupBy("artist_id").agg(
            F.count("*").alias("user_cnt"),
            _fingerprint(entry, seed).alias("fingerprint"),
        )
        fingerprints = materialize(fingerprints, "fingerprints")
        clusters = fingerprints.groupBy("fingerprint").agg(
            F.min("artist_id").alias("cluster_id"), F.count("*").alias("artist_cnt")
        )
        members = join_skewed(fingerprints, clusters, "fingerprint").select(
            "artist_id", "cluster_id", "artist_cnt", "user_cnt"
        )
        members = materialize(members, "clusters")
        sharing = members.filter(F.col("artist_cnt") > 1).drop("user_cnt")
        if verify(audiences, sharing):
            return members


def _fingerprint(entry: list[str], seed: int) -> Column:
    return F.bit_xor(F.xxhash64(F.lit(seed), *entry))


def _verify_clusters_by_rows(audiences: DataFrame, sharing: DataFrame) -> bool:
    """Check that every audience row in a cluster occurs once per artist in that cluster."""
    rows = join_skewed(audiences, sharing, "artist_id").drop("artist_id")
    row_counts = rows.groupBy(*rows.columns).count()
    return row_counts.filter(F.col("count") != F.col("artist_cnt")).isEmpty()


def _verify_clusters_by_bitmaps(pairs: DataFrame, sharing: DataFrame) -> bool:
    bitmaps = build_audience_bitmaps(
        prefilter_by_keys(pairs, sharing.select("artist_id")), "artist_id"
    )
    return _verify_clusters_by_rows(bitmaps, sharing)
