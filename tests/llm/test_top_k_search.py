"""Test that dual-tree top-k search matches brute force and prunes the search space."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from earshot.llm import cover_tree, queries, statements
from earshot.llm import top_k_search as operator
from earshot.llm.top_k_search import quantize, top_k_search
from tests.compare import assert_same_rows, rows


def brute_force(query_vectors: dict, data_vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data_vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, r + 1, i, -score)
            for r, (score, i) in enumerate(sorted(scores)[:k])
        ]
    return results


def vectors(spark, records):
    return spark.createDataFrame(list(records), "vec_id long, vector array<long>")


def make_clustered_vectors(n: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.integers(-200, 200, (20, 16))
    return centres[rng.integers(0, 20, n)] + rng.integers(0, spread, (n, 16))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-4, 4), min_size=2, max_size=2), min_size=1, max_size=60
    ),
    st.integers(1, 6),
    st.sampled_from([1, 10**8 + 1]),
)
def test_dual_tree_search_matches_brute_force_with_ties_and_large_values(
    points, k, scale
):
    points, ids = np.array(points) * scale, np.arange(len(points))
    trees = cover_tree.build_cover_tree(
        ids[::2], points[::2], 2
    ), cover_tree.build_cover_tree(ids, points, 1)
    trees = [
        cover_tree.deserialize_tree(cover_tree.serialize_tree(tree)) for tree in trees
    ]
    actual = zip(
        *(column.tolist() for column in cover_tree.search(*trees, k, True)[:3])
    )
    data_vectors = dict(enumerate(points.tolist()))
    expected = brute_force(
        {i: data_vectors[i] for i in ids[::2].tolist()}, data_vectors, k
    )
    assert sorted(actual) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )


def test_cover_tree_satisfies_separation_and_covering_invariants():
    tree = cover_tree.build_cover_tree(
        np.arange(2000), make_clustered_vectors(2000, 30), leaf_size=8
    )
    for start, size, radius, first_child, n_children in zip(*tree[2:]):
        point_distances = np.linalg.norm(
            tree.points[start : start + size] - tree.points[start], axis=1
        )
        assert point_distances.max() == pytest.approx(radius)
        if n_children:
            children = slice(first_child, first_child + n_children)
            centres = tree.points[tree.first[children]]
            centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            centre_distances = centre_distances[np.triu_indices(n_children, 1)]
            assert (
                tree.first[first_child] == start and tree.size[children].sum() == size
            )
            assert (
                tree.radius[children].max()
                <= radius / cover_tree.EXPANSION_BASE
                < centre_distances.min()
            )


def test_search_prunes_most_inner_products_on_clustered_data():
    points = make_clustered_vectors(8000, 10)
    ids = np.arange(8000)
    trees = cover_tree.build_cover_tree(
        ids[:400], points[:400], 16
    ), cover_tree.build_cover_tree(ids, points, 64)
    assert cover_tree.search(*trees, 5, True)[3] < 0.2 * 400 * 8000


def test_multi_block_search_handles_duplicate_vectors(spark, large_scale):
    data_vectors = dict(enumerate(make_clustered_vectors(900, 3).tolist()))
    data_vectors |= {i: data_vectors[0] for i in range(0, 900, 3)}
    query_vectors = {i: data_vectors[i] for i in range(0, 900, 7)}
    input_dfs = vectors(spark, query_vectors.items()), vectors(
        spark, data_vectors.items()
    )
    result_df = top_k_search(*input_dfs, 4, block_rows=100)
    assert_same_rows(result_df, brute_force(query_vectors, data_vectors, 4))


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [1, 2],
        2: [3],
        3: [],
        4: [2**31, 0, 5],
        5: [0, 0],
        8: [-1, 2**40],
    }
    invalid_rows = [(6, None), (7, [1, None]), (None, [9]), (1, [1, 2]), (1, [7])]
    df = vectors(spark, [*valid_vectors.items(), *invalid_rows]).selectExpr(
        "*", "1 AS score", "2 AS block"
    )
    assert_same_rows(
        top_k_search(df, df, 10), brute_force(valid_vectors, valid_vectors, 10)
    )
    assert top_k_search(df, df.limit(0), 1).collect() == []
    assert top_k_search(df.limit(0), df, 1).collect() == []


def test_large_norm_vectors_raise_only_when_a_returned_score_overflows(spark):
    embeddings = {
        0: [1.0, 0.0],
        1: [2e7, 0.0],
        2: [0.5, 3e38],
        3: [-3e38, 1.0],
        4: [0.25, 0.25],
    }
    df = spark.createDataFrame(
        embeddings.items(), "vec_id long, embedding array<float>"
    )
    df = df.select("vec_id", quantize("embedding", 256).alias("vector"))
    expected = [
        (0, 1, 1, 256 * 256 * 20_000_000),
        (0, 2, 2, 256 * 128),
        (0, 3, 4, 256 * 64),
    ]
    assert_same_rows(top_k_search(df.filter("vec_id = 0"), df, 3), expected)
    with pytest.raises(SparkRuntimeException, match="does not fit 64 bits"):
        top_k_search(df.filter("vec_id = 0"), df, 4).collect()


def test_most_block_pairs_are_pruned_before_shuffle_on_clustered_data(
    spark, monkeypatch
):
    pair_fractions = []
    original_plan_visits = operator.plan_visits

    def spy_plan_visits(query_trees, data_trees, *args):
        block_pairs_df = original_plan_visits(query_trees, data_trees, *args)
        pair_fractions.append(
            block_pairs_df.count() / query_trees.count() / data_trees.count()
        )
        return block_pairs_df

    monkeypatch.setattr(operator, "plan_visits", spy_plan_visits)
    data_vectors = dict(enumerate(make_clustered_vectors(3000, 10).tolist()))
    query_vectors = {i: data_vectors[i] for i in range(0, 3000, 30)}
    input_dfs = vectors(spark, query_vectors.items()), vectors(
        spark, data_vectors.items()
    )
    assert_same_rows(
        top_k_search(*input_dfs, 5, block_rows=200),
        brute_force(query_vectors, data_vectors, 5),
    )
    assert pair_fractions[0] < 0.2


def test_quantize_maps_non_finite_components_to_null(spark):
    values = [0.5, -0.001, None, float("nan"), float("-inf"), 3e38]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    expected = [128, -1, None, None, None, 256 * float(np.float32(3e38))]
    assert rows(df.select(quantize("embedding", 256))) == [(expected,)]


def test_nearest_embeddings_query_matches_reference_sql(spark, sample, database):
    result_df = queries.nearest_embeddings(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        result_df, database.sql(statements.NEAREST_EMBEDDINGS_SQL).fetchall()
    )
