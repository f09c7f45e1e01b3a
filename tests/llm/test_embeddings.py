"""Test near-duplicate clustering and neighbour search against brute-force cosine similarity."""

import numpy as np
import pytest

from indexwarden.llm import queries
from indexwarden.llm.graph_search import (
    GraphIndexConfig,
    build_index,
    search,
    search_with_recall,
)
from indexwarden.llm.neighbour_descent import (
    NNDescentConfig,
    _NNDescent,
    cluster_near_duplicate_vectors,
)
from indexwarden.llm.pruned_graph import NO_NODE, robust_prune
from tests.llm.corpus import to_multiset, component_members, sample_rows

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_VECTORS = [
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [1e300, 0.0]),
    (3, [1e-300, 1e-301]),
    (4, [0.0, 1.0]),
    (5, None),
    (6, [0.0, -0.0]),
    (7, [1.0, None]),
    (8, [1.0, NAN]),
    (9, [INFINITY, 0.0]),
    (10, []),
    (11, [1.0, 0.0, 0.0]),
    (None, [1.0, 0.0]),
]


def create_embeddings_df(spark, rows):
    rows = list(enumerate(rows.tolist())) if isinstance(rows, np.ndarray) else rows
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.selectExpr("*", "'mine' as node", "'mine' as block", "'mine' as copies")


def pairwise_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def generate_near_threshold_pairs(n_pairs: int, dimension: int) -> np.ndarray:
    """Generate vectors where rows i and i + `n_pairs` have a cosine similarity of 0.901."""
    bases = np.linalg.qr(
        np.random.default_rng(2).standard_normal((n_pairs, dimension, 2))
    ).Q
    return np.vstack([bases[:, :, 0], bases @ [0.901, np.sqrt(1 - 0.901**2)]])


def compute_recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    similarities = pairwise_cosine_similarities(vectors)
    assert all(
        r.score == pytest.approx(similarities[r.query_id, r.vec_id], 1e-12)
        for r in results
    )
    assert to_multiset((r.query_id, r["rank"]) for r in results) == to_multiset(
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    )
    top_k_cutoffs = np.sort(similarities, axis=1)[:, -5]
    return np.mean(
        [row.score >= top_k_cutoffs[row.query_id] - 1e-12 for row in results]
    )


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return random vectors, near-threshold pairs, a large cluster, duplicates and a chain."""
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((900, 32))
    angles = np.linspace(0, 3, 12)[:, None]
    parts = [
        base_vectors,
        base_vectors[:60] + 0.42 * rng.standard_normal((60, 32)),
        base_vectors[60] + 0.1 * rng.standard_normal((300, 32)),
        np.tile(base_vectors[61], (200, 1)),
        np.cos(angles) * base_vectors[62] + np.sin(angles) * base_vectors[63],
    ]
    return rng.permutation(np.vstack(parts))


def test_nn_descent_finds_all_edges_with_small_neighbour_lists_and_leaves(
    spark, vectors
):
    adjacency = pairwise_cosine_similarities(vectors) >= 0.9
    component_ids = list(
        map(min, component_members(len(vectors), np.argwhere(adjacency)))
    )
    config = NNDescentConfig(n_trees=6, leaf_size=64, min_recall=1.0)
    assert to_multiset(
        cluster_near_duplicate_vectors(
            create_embeddings_df(spark, vectors), 0.9, config
        )
    ) == to_multiset(
        (n, adjacency[n].sum(), min_id, n == min_id, 1.0)
        for n, min_id in enumerate(component_ids)
    )


def test_audit_raises_when_recall_is_below_minimum(spark, vectors):
    config = NNDescentConfig(n_trees=1, leaf_size=4, max_passes=0)
    with pytest.raises(RuntimeError, match=r"recall 0\.[0-4]"):
        cluster_near_duplicate_vectors(
            create_embeddings_df(spark, vectors), 0.9, config
        )


def test_allowed_low_recall_is_reported_without_false_positives(spark):
    vectors = generate_near_threshold_pairs(100, 32)
    config = NNDescentConfig(n_trees=1, leaf_size=2, min_recall=0)
    results = cluster_near_duplicate_vectors(
        create_embeddings_df(spark, vectors), 0.9, config
    ).collect()
    true_degrees = (pairwise_cosine_similarities(vectors) >= 0.9).sum(axis=1)
    assert all(row.n_links <= true_degrees[row.vec_id] for row in results)
    assert results[0].audited_recall < 0.5


@pytest.mark.parametrize("group_size", [0, 100])
def test_finds_rare_pairs_missing_from_initial_audit_sample(spark, group_size):
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((2_000, 64))
    cluster = base_vectors[0] + 0.001 * rng.standard_normal((group_size, 64))
    vectors = np.vstack([generate_near_threshold_pairs(15, 64), base_vectors, cluster])
    config = NNDescentConfig(n_trees=1, leaf_size=256, audit_size=20)
    result_df = cluster_near_duplicate_vectors(
        create_embeddings_df(spark, vectors), 0.9, config
    )
    true_degrees = (pairwise_cosine_similarities(vectors) >= 0.9).sum(axis=1)
    assert to_multiset(result_df.select("vec_id", "n_links")) == to_multiset(
        enumerate(true_degrees)
    )


def test_deep_forest_maintains_high_recall(spark):
    embeddings_df = create_embeddings_df(
        spark, generate_near_threshold_pairs(2_100, 128)
    )
    nn_descent = _NNDescent(
        embeddings_df.selectExpr("vec_id as node", "embedding"),
        0.9,
        NNDescentConfig(leaf_size=8),
    )
    assert (
        nn_descent.merged(nn_descent.leaf_lists(forest=0)).where("n_close = 0").count()
        < 0.015 * 4_200
    )


def test_invalid_vectors_have_no_edges(spark):
    result_df = cluster_near_duplicate_vectors(
        create_embeddings_df(spark, EDGE_CASE_VECTORS)
    ).drop("audited_recall")
    clustered_rows = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
    ]
    assert to_multiset(result_df) == to_multiset(
        [*clustered_rows, *((n, 0, n, True) for n in [*range(4, 12), None])]
    )


def test_robust_prune_prefers_diverse_neighbours_and_relaxes_below_max_degree():
    angles = np.array([0, 0.1, 0.12, 1.5, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[4, 3, 2, 1]])
    assert robust_prune(points, np.array([0]), candidates, 3, 1.0).tolist() == [
        [1, 4, NO_NODE]
    ]
    assert robust_prune(points, np.array([0]), candidates, 3, 1.2).tolist() == [
        [1, 4, 3]
    ]


def test_sharded_search_widens_beam_to_reach_target_recall(spark, vectors):
    embeddings_df = create_embeddings_df(spark, vectors)
    index_df = build_index(embeddings_df, GraphIndexConfig(shard_size=600, degree=8))
    assert sorted(n for row in index_df.collect() for n in row.vec_ids) == list(
        range(len(vectors))
    )
    query_df = embeddings_df.where("vec_id % 10 = 0")
    results = search_with_recall(
        index_df, query_df, 5, min_recall=0.98, beam=8
    ).collect()
    assert (
        compute_recall(results, vectors, range(0, len(vectors), 10))
        >= results[0].audited_recall
        >= 0.98
    )


def test_search_breaks_ties_by_lowest_id_and_skips_invalid_vectors(spark):
    embeddings_df = create_embeddings_df(spark, EDGE_CASE_VECTORS)
    result_df = search(
        build_index(embeddings_df, GraphIndexConfig(shard_size=2)), embeddings_df, 5
    )
    expected = {1: [2, 3, 4], 2: [1, 3, 4], 3: [1, 2, 4], 4: [3, 1, 2]}
    assert to_multiset(result_df.drop("score")) == to_multiset(
        (query_id, rank, n)
        for query_id, ids in expected.items()
        for rank, n in enumerate(ids, 1)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_handles_fewer_than_two_valid_vectors(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    assert (
        search_with_recall(build_index(embeddings_df), embeddings_df, 5).collect() == []
    )
    assert to_multiset(cluster_near_duplicate_vectors(embeddings_df)) == to_multiset(
        [(1, 0, 1, True, 1.0)] * len(rows)
    )


def test_nearest_neighbours_query_meets_target_recall_on_sample_data(spark, sample_dir):
    rows = sorted(sample_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    results = queries.nearest_neighbours(spark, sample_dir).collect()
    assert (
        compute_recall(results, np.array([v for _, v in rows]), range(0, len(rows), 50))
        >= 0.95
    )
