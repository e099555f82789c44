"""Tests for vantage-point tree search, checked against brute-force k-NN."""

import math

import numpy as np

from tests.helpers import assert_same_rows, get_sample_dir
from tests.llm.corpus import make_df, read_sample_rows, with_conflicting_columns
from tiffinhouse.llm import vantage_tree
from tiffinhouse.llm.neighbours import build_index, nearest_neighbours, compute_recall
from tiffinhouse.llm.queries import nearest_embeddings

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        }
        nearest = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in candidates.items()
        )[:k]
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return results


def make_clustered_vectors(n_rows: int, dims: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(0, 3, (20, dims))[rng.integers(20, size=n_rows)] + rng.normal(
        size=(n_rows, dims)
    )


def test_sample_embeddings_have_high_recall_and_exact_distances(spark):
    vectors = dict(read_sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1"))
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    result_df = nearest_embeddings(spark, get_sample_dir("sf0.1"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    rows = result_df.collect()
    assert len(rows) == len(expected)
    assert len(
        {row[::2] for row in rows} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert all(
        math.isclose(score, math.dist(vectors[a], vectors[b]), rel_tol=1e-14)
        for a, _, b, score in rows
    )


def test_relaxation_of_one_is_exact_across_shards_and_blocks_with_ties(spark):
    points = np.random.default_rng(2).integers(1, 6, (900, 3)).astype(float)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -100))
    vectors_df = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    index_df = build_index(vectors_df, shard_rows=200, leaf_size=4)
    result_df = nearest_neighbours(
        index_df,
        vectors_df.filter("vec_id % 10 = 0"),
        k=7,
        relaxation=1,
        block_bytes=6000,
    )
    assert_same_rows(
        result_df.collect(), brute_force_knn(vectors, range(-100, 800, 10), 7)
    )
    assert index_df.selectExpr("max(size(ids))").first()[0] < 250


def test_default_relaxation_reaches_90_percent_recall_with_pruning(spark):
    vectors_df = make_df(
        spark, enumerate(make_clustered_vectors(8000, 8).tolist()), VECTOR_SCHEMA
    )
    index_df = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    exact_df = nearest_neighbours(index_df, queries_df, relaxation=1)
    assert compute_recall(nearest_neighbours(index_df, queries_df), exact_df) >= 0.9
    assert (
        compute_recall(
            nearest_neighbours(index_df, queries_df, relaxation=50), exact_df
        )
        < 0.9
    )


def test_top_k_shared_across_trees_preserves_recall_and_distance_bound(spark):
    vectors = dict(enumerate(make_clustered_vectors(6000, 8).tolist()))
    vectors_df = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    expected = brute_force_knn(vectors, range(0, 6000, 100), 10)
    single_partition_index_df = build_index(vectors_df, shard_rows=500).coalesce(1)
    rows = sorted(
        nearest_neighbours(
            single_partition_index_df, vectors_df.filter("vec_id % 100 = 0")
        ).collect()
    )
    assert len(
        {row[::2] for row in rows} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert all(
        row.distance <= 1.5 * distance
        for row, (*_, distance) in zip(rows, expected, strict=True)
    )


def test_persisted_index_is_searchable_with_bounded_broadcast_blocks(
    spark, tmp_path, monkeypatch
):
    vectors = dict(
        enumerate(make_clustered_vectors(300, 4).astype(np.float32).tolist())
    )
    vectors_df = make_df(spark, vectors.items(), "vec_id long, embedding array<float>")
    index_path = str(tmp_path / "the trees")
    build_index(vectors_df, index_path, shard_rows=100)
    original_broadcast = spark.sparkContext.broadcast
    broadcast_sizes = []

    def spy_broadcast(block):
        broadcast_sizes.append(sum(array.nbytes for array in block))
        return original_broadcast(block)

    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    result_df = nearest_neighbours(
        spark.read.parquet(index_path), vectors_df, k=1, relaxation=1, block_bytes=6000
    )
    assert_same_rows(result_df.collect(), brute_force_knn(vectors, vectors, 1))
    assert len(broadcast_sizes) == 3 and max(broadcast_sizes) <= 6000


def test_larger_relaxation_compares_fewer_pairs(monkeypatch):
    points = make_clustered_vectors(4000, 8)
    order, radii = vantage_tree.build_tree_layout(points, 16)
    tree = vantage_tree.VantageTree(order, points[order], radii, 16)
    original_offer = vantage_tree.TopKNeighbors.offer
    comparison_counts = []

    def spy_offer(self, query_indices, candidate_ids, candidates):
        comparison_counts[-1] += len(query_indices) * len(candidate_ids)
        original_offer(self, query_indices, candidate_ids, candidates)

    monkeypatch.setattr(vantage_tree.TopKNeighbors, "offer", spy_offer)
    for relaxation in (1, 2):
        comparison_counts.append(0)
        vantage_tree.search_tree(
            tree, vantage_tree.TopKNeighbors(np.arange(50), points[:50], 10), relaxation
        )
    assert (
        comparison_counts[1] < 0.7 * comparison_counts[0]
        and comparison_counts[0] < 0.5 * 50 * 4000
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 2.0],
        3: [1.0, 0.0],
        4: [1.0, 2.0, 3.0],
        5: [1.0, 2.0, 4.0],
        6: [9.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (2, [0.0, 2.0]),
        (2, [5.0, 5.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "shard", "rank", "vector"
    )
    assert_same_rows(
        nearest_neighbours(build_index(vectors_df), vectors_df).collect(),
        brute_force_knn(valid_vectors, valid_vectors, 10),
    )


def test_empty_index_or_empty_queries_return_no_rows(spark):
    single_row_df = make_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert nearest_neighbours(build_index(empty_df), single_row_df).collect() == []
    assert nearest_neighbours(build_index(single_row_df), empty_df).collect() == []
