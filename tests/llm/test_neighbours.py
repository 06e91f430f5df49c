import numpy as np

from restframe.llm.neighbours import build_index, exact_search, measure_recall, search
from restframe.llm.pruned_graph import (
    NO_NODE,
    GraphConfig,
    beam_search,
    build_graph,
    find_entry_node,
    robust_prune,
)
from tests.llm import plain
from tests.support.tables import collect_sorted


def l2_normalize(points):
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def test_pruning_keeps_nearest_per_direction_and_relaxation_adds_edges():
    angles = np.radians([0, 10, 20, -15, 90])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)

    def prune(relaxation):
        candidates = np.array([[4, 3, 3, 2, 1, 0, NO_NODE]])
        return robust_prune(
            vectors, np.array([0]), candidates, GraphConfig(4, relaxation=relaxation)
        )[0].tolist()

    assert prune(1.0) == [1, 3, NO_NODE, NO_NODE]
    assert prune(1.2) == [1, 3, 4, NO_NODE]


def test_beam_search_traverses_tight_clusters_with_few_expansions():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(
        rng.normal(size=(15, 16)).repeat(100, axis=0)
        + 0.02 * rng.normal(size=(1500, 16))
    )
    edges = build_graph(vectors, GraphConfig(degree=12))
    neighbors, expanded = beam_search(
        vectors, edges, find_entry_node(vectors), vectors[::10], width=20
    )
    assert (neighbors[:, 0] == np.arange(0, 1500, 10)).mean() >= 0.95
    assert edges.shape == (1500, 13) and expanded.shape[1] < 150


def test_recall_across_shards_and_blocks_with_heavily_duplicated_vector(spark):
    points = l2_normalize(np.random.default_rng(0).normal(size=(3000, 32)))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = spark.createDataFrame(
        [*vectors.items(), (7, vectors[7])], "vec_id bigint, embedding array<float>"
    )
    embeddings_df = embeddings_df.selectExpr("*", "'x' AS shard", "'y' AS score")
    index_df = build_index(embeddings_df)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    assert index_df.select("shard").distinct().count() > 1
    assert sorted(
        vec_id for ids in collect_sorted(index_df, "vec_ids") for vec_id in ids
    ) == list(vectors)

    expected = {
        query_id: list(dict(neighbors))
        for query_id, neighbors in plain.find_nearest_neighbors(
            vectors, range(0, 3000, 20), 5
        ).items()
    }
    actual = collect_sorted(
        exact_search(index_df, queries_df, 5, block_rows=60),
        "query_id",
        "rank",
        "vec_id",
    )
    assert actual == [
        (query_id, rank, vec_id)
        for query_id in expected
        for rank, vec_id in enumerate(expected[query_id], 1)
    ]
    assert measure_recall(index_df, queries_df, 5) >= 0.95
    assert collect_sorted(
        search(index_df, embeddings_df.where("vec_id = 6"), 3), "rank", "vec_id"
    ) == [(1, 0), (2, 3), (3, 9)]
