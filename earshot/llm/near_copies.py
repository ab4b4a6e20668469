"""Find the core members of large near-duplicate groups, which need no pairwise comparison.

A group's consensus is the set of shingles present in a majority of its members. If two members lack
m and m' of the C consensus shingles and have e and e' extra ones, their Jaccard similarity is at
least (C - m - m') / (C + e + e'). This reaches a threshold t if both satisfy
m + t * e <= (1 - t) * C / 2. Members within that bound form the core: each is compared once with
the consensus, which guarantees that every pair of core members is linked.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.corpus import store
from earshot.operators.ordering import top_k_per_group
from earshot.operators.skew import join_skewed

# Below this size, pairwise comparison is cheaper than finding the group's core.
MIN_GROUP_SIZE = 64
# Members sampled per group for the consensus. The sample affects core size, not correctness.
_CONSENSUS_SAMPLE_SIZE = 9


def find_core_members(
    members: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the doc_id of each core member of the groups in `members`, keyed by `leader`.

    `shingle_sets` holds the distinct `shingles` of each doc_id as packed 64-bit hashes.
    """
    group_sizes = members.groupBy("leader").count()
    large_groups = store(
        group_sizes.filter(F.col("count") >= MIN_GROUP_SIZE).drop("count"),
        "large-groups",
    )
    if large_groups.isEmpty():
        return members.select("doc_id").limit(0)
    candidates = join_skewed(
        members.select("doc_id", "leader"), large_groups, "leader", "left_semi"
    )
    candidates = store(candidates, "crowd")
    sample = top_k_per_group(
        candidates, ["leader"], [F.xxhash64("doc_id")], _CONSENSUS_SAMPLE_SIZE
    )
    grouped = (
        shingle_sets.join(sample, "doc_id")
        .select("leader", "shingles")
        .groupBy("leader")
    )
    consensus = store(
        grouped.applyInArrow(_compute_consensus, "leader long, consensus binary"),
        "consensus",
    )
    joined = join_skewed(
        shingle_sets.join(candidates, "doc_id"), consensus, "leader", like=candidates
    )
    return store(
        joined.mapInArrow(partial(_filter_close_members, threshold), "doc_id long"),
        "cores",
    )


def _compute_consensus(voters: pa.Table) -> pa.Table:
    shingles = np.frombuffer(b"".join(voters["shingles"].to_pylist()), np.uint64)
    shingles, counts = np.unique(shingles, return_counts=True)
    consensus = shingles[2 * counts > voters.num_rows]
    return pa.table(
        {"leader": voters["leader"][:1], "consensus": [consensus.tobytes()]}
    )


def _filter_close_members(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_close(shingles: bytes, consensus: bytes) -> bool:
        member_set = np.frombuffer(shingles, np.uint64)
        consensus_set = np.frombuffer(consensus, np.uint64)
        overlap = len(np.intersect1d(member_set, consensus_set, assume_unique=True))
        distance = (
            len(consensus_set) - overlap + threshold * (len(member_set) - overlap)
        )
        return 2 * distance < (1 - threshold - 1e-9) * len(consensus_set)

    for batch in batches:
        mask = map(
            is_close, batch["shingles"].to_pylist(), batch["consensus"].to_pylist()
        )
        yield batch.select(["doc_id"]).filter(pa.array(mask, pa.bool_()))
