"""Test Karmarkar-Karp shard balancing, co-location of groups and contiguous slot numbering."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from earshot.llm import queries
from earshot.llm.sharding import assign_shards, karmarkar_karp_partition, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def check_placement_and_get_shard_sizes(
    assignments: list, texts: dict[int, str | None]
) -> list[int]:
    """Assert that each document has one valid assignment and return shard sizes, largest first."""
    assert sorted(row.doc_id for row in assignments) == sorted(texts)
    shard_sizes = Counter()
    shard_by_text = {}
    slots_by_shard = defaultdict(list)
    for row in sorted(assignments, key=lambda row: row.doc_id):
        text_bytes = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        assert shard_by_text.setdefault(text_bytes, row.shard) == row.shard
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return sorted(shard_sizes.values(), reverse=True)


def test_karmarkar_karp_on_known_examples():
    # Differencing (8 - 7, 6 - 5, 4 - 1, 3 - 1) leaves an imbalance of 2; greedy largest-first leaves 4.
    sizes = [8, 7, 6, 5, 4]
    assert np.bincount(karmarkar_karp_partition(sizes, 2), sizes).tolist() == [16, 14]
    assert karmarkar_karp_partition([], 3).tolist() == [] and karmarkar_karp_partition(
        [1, 5], 3
    ).tolist() == [1, 0]


@pytest.mark.parametrize("n_parts", [1, 2, 3, 7])
def test_karmarkar_karp_matches_reference_implementation(n_parts):
    rng = random.Random(n_parts)
    for n_items in range(1, 40):
        sizes = [rng.randrange(1, 10**15) for _ in range(n_items)]
        partitions = [[0] * (n_parts - 1) + [size] for size in sizes]
        while len(partitions) > 1:
            *partitions, second, first = sorted(
                partitions, key=lambda sums: sums[-1] - sums[0]
            )
            partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
        part_ids = karmarkar_karp_partition(sizes, n_parts)
        part_sizes = [
            sum(s for s, part_id in zip(sizes, part_ids) if part_id == n)
            for n in range(n_parts)
        ]
        assert part_sizes[::-1] == partitions[0]


def test_shards_are_balanced_with_default_block_size(spark):
    text_expr = "concat(id, repeat('x', pmod(hash(id), 300))) AS text"
    assignments_df = assign_shards(
        spark.range(70_000).selectExpr("id AS doc_id", text_expr), 24
    )
    shard_sizes = [
        size for _, size in assignments_df.groupBy("shard").sum("size").collect()
    ]
    assert len(shard_sizes) == 24 and max(shard_sizes) - min(shard_sizes) <= 2


def test_karmarkar_karp_balances_better_than_greedy():
    rng = random.Random(0)
    sizes = [rng.randrange(10**8, 10**9) for _ in range(500)]
    greedy_sizes = [0] * 6
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(greedy_sizes, greedy_sizes[0] + size)
    assert (
        np.ptp(np.bincount(karmarkar_karp_partition(sizes, 6), sizes))
        < np.ptp(greedy_sizes) / 10
    )


def test_multilevel_partitioning_isolates_skewed_group(spark, large_scale):
    rng = random.Random(1)
    texts = [f"{i}" + "x" * rng.randrange(200) for i in range(12_000)] + [
        "hot" * 40
    ] * 6_000
    docs_df = make_documents_df(spark, enumerate(texts))
    assignments = assign_shards(docs_df, 4, block_items=1024).collect()
    skewed_size, *other_sizes = check_placement_and_get_shard_sizes(
        assignments, dict(enumerate(texts))
    )
    assert skewed_size == 128 * 6_000 and max(other_sizes) - min(
        other_sizes
    ) < 0.001 * max(other_sizes)
    assert_same_rows(
        assign_shards(docs_df.repartition(5), 4, block_items=1024), assignments
    )


def test_handles_edge_case_rows_and_more_shards_than_groups(spark):
    input_rows, texts = make_edge_case_rows(["tie", "tie", "eit"])
    assignments = assign_shards(
        make_documents_df(spark, input_rows, clashing=True), 24
    ).collect()
    assert len(check_placement_and_get_shard_sizes(assignments, texts)) == len(
        {text or "" for text in texts.values()}
    )
    assert assign_shards(make_documents_df(spark, []), 24).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs_df = make_documents_df(
        spark, ((i, "x" * (i % 17)) for i in range(100)), clashing=True
    )
    assignments_df = assign_shards(docs_df, 3, group_by="doc_id")
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    for shard in range(3):
        written_ids = pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "doc_id"
        ].to_pylist()
        expected_df = assignments_df.filter(f"shard = {shard}").sort("slot")
        assert written_ids == [row.doc_id for row in expected_df.collect()]


def test_balanced_shards_query_on_sample_data(spark, sample, sample_texts):
    assignments = queries.balanced_shards(spark, sample).collect()
    shard_sizes = check_placement_and_get_shard_sizes(assignments, sample_texts)
    assert (
        len(shard_sizes) == 24
        and shard_sizes[0] - shard_sizes[-1] < 0.001 * shard_sizes[0]
    )
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
