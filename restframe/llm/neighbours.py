"""Approximate nearest neighbour search by cosine similarity, using beam search over one pruned graph per shard.

Inputs need `vec_id` and `embedding`; other columns are ignored. A row is skipped if its id is null, or if
its vector is null, empty, all zeros or contains a null or non-finite value. Duplicate rows count once. Vectors
are only compared with others of the same dimension.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from restframe.llm.pruned_graph import (
    NO_NODE,
    SEARCH_BATCH_SIZE,
    GraphConfig,
    beam_search,
    build_graph,
    find_entry_node,
)
from restframe.llm.ragged import (
    to_blobs,
    to_list_array,
    run_start_mask,
    factorize,
    lengths_to_offsets,
    position_in_run,
    concat_ranges,
)
from restframe.plans.lineage import materialize
from restframe.plans.reduce import top_n_per_key
from restframe.plans.tasks import columns_to_ddl

# Takes a shard's rows, its normalized vectors and normalized queries; returns the candidate nodes for each query.
CandidateSelector = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    config: GraphConfig = GraphConfig(),
    max_shard_values: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """Build an index of all valid vectors. The result can be saved as a table and reused across searches.

    The index has one row per `shard` and `node`, with its `embedding`, `edges` and the `vec_ids` that share the
    vector. Rows are hash-partitioned by id to spread duplicates and dense clusters evenly. Every query searches
    every shard, so shard size grows with the square root of the row count, up to about `max_shard_values` values.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    shard_counts = {
        length: math.ceil(
            n / min(max(32 * math.sqrt(n), 1024), max(max_shard_values // length, 1))
        )
        for length, n in valid_vectors.groupBy("length").count().collect()
    }

    def index_shard(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        points = _to_matrix(rows["embedding"])
        sorted_rows = pa.table(
            {"id": ids, "bytes": to_blobs(points), "row": np.arange(len(ids))}
        )
        sorted_rows = sorted_rows.sort_by([("id", "ascending"), ("bytes", "ascending")])
        nodes = factorize(sorted_rows["bytes"].combine_chunks())
        row_indices = sorted_rows["row"].to_numpy()[np.argsort(nodes, kind="stable")]
        nodes = np.sort(nodes)
        distinct_mask = run_start_mask(nodes, ids[row_indices])
        canonical_rows = row_indices[run_start_mask(nodes)]
        edges = build_graph(
            _l2_normalize(points[canonical_rows]).astype(np.float32), config, seed
        )
        graph_columns = {
            "node": pa.array(np.arange(len(canonical_rows), dtype=np.int32)),
            "vec_ids": to_list_array(
                ids[row_indices[distinct_mask]],
                lengths_to_offsets(np.bincount(nodes[distinct_mask])),
            ),
            "edges": to_list_array(
                edges.ravel(), np.arange(len(edges) + 1) * edges.shape[1]
            ),
        }
        return pa.table(
            {
                name: rows[name].take(canonical_rows)
                for name in ("length", "shard", "embedding")
            }
            | graph_columns
        )

    sharded = valid_vectors.withColumn(
        "shard",
        pmod(xxhash64(lit(seed), "vec_id"), _shard_count_for_length(shard_counts)).cast(
            "int"
        ),
    )
    schema = (
        columns_to_ddl(sharded, "length", "shard", "embedding")
        + ", node int, vec_ids array<bigint>, edges array<int>"
    )
    partitioned = sharded.repartitionById(
        max(shard_counts.values(), default=1), "shard"
    )
    return materialize(
        partitioned.groupBy("shard", "length").applyInArrow(index_shard, schema)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 128,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score` (the exact cosine similarity).
    A query's own id is excluded, and ties are broken by smallest id. Each task searches one shard for about
    `block_rows` queries. A wider `beam` improves recall; use `measure_recall` to evaluate it.
    """
    return _find_top_k(
        index, queries, k, block_rows, partial(_search_graph, max(beam, k + 1))
    )


def exact_search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 20_000
) -> DataFrame:
    """Run a brute-force version of `search` that compares each query with every vector."""
    return _find_top_k(index, queries, k, block_rows, partial(_scan, k + 1))


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int, beam: int = 128
) -> float:
    """Return the recall@k of `search` against `exact_search`, or 1 if there are no true neighbours."""
    approximate = search(index, queries, k, beam).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    joined = exact_search(index, queries, k).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.select(
        col("vec_id").cast("bigint"), "embedding", size("embedding").alias("length")
    )


def _shard_count_for_length(shard_counts: dict[int, int]) -> Column:
    """Look up the shard count for a row's `length`. A dummy entry for length 0 keeps an otherwise empty map typed."""
    return map_from_arrays(lit([0, *shard_counts]), lit([1, *shard_counts.values()]))[
        col("length")
    ]


def _find_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    select_candidates: CandidateSelector,
) -> DataFrame:
    queries = _filter_valid_vectors(queries)
    shard_counts = dict(index.groupBy("length").agg(F.max("shard") + 1).collect())
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)

    def group_by_task(df: DataFrame) -> GroupedData:
        with_task_id = df.withColumn(
            "task", (col("shard") * n_blocks + col("block")).cast("int")
        )
        return with_task_id.repartitionById(
            max(shard_counts.values(), default=1) * n_blocks, "task"
        ).groupBy("task", "length")

    all_shards = explode(sequence(lit(0), _shard_count_for_length(shard_counts) - 1))
    replicated_queries = queries.withColumns(
        {"block": pmod(xxhash64("vec_id"), n_blocks), "shard": all_shards}
    )
    replicated_index = index.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    schema = "query_id bigint, vec_id bigint, score double"
    cogrouped = group_by_task(replicated_index).cogroup(
        group_by_task(replicated_queries)
    )
    shard_results = cogrouped.applyInArrow(
        lambda nodes, block: _search_shard(nodes, block, k, select_candidates), schema
    )
    deduplicated = shard_results.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k = top_n_per_key(deduplicated, ["query_id"], [desc("score"), col("vec_id")], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, select_candidates: CandidateSelector
) -> pa.Table:
    """Return one shard's top `k` ids for each query, scored in double precision on the original vectors."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(nodes) and len(queries):
        nodes = nodes.sort_by("node")
        points = _rescale(_to_matrix(nodes["embedding"]))
        query_vectors = _rescale(_to_matrix(queries["embedding"]))
        norms = np.linalg.norm(points, axis=1)
        query_norms = np.linalg.norm(query_vectors, axis=1)
        query_ids = queries["vec_id"].to_numpy()
        id_lists = nodes["vec_ids"].combine_chunks()
        flat_ids = id_lists.values.to_numpy()
        id_offsets = id_lists.offsets.to_numpy()
        candidates = select_candidates(
            nodes, points / norms[:, None], query_vectors / query_norms[:, None]
        )
        for start in range(0, len(query_vectors), SEARCH_BATCH_SIZE):
            rows, cols = np.nonzero(
                candidates[start : start + SEARCH_BATCH_SIZE] != NO_NODE
            )
            rows, node_ids = start + rows, candidates[start + rows, cols]
            scores = (points[node_ids] * query_vectors[rows]).sum(axis=1) / (
                norms[node_ids] * query_norms[rows]
            )
            # Ids that share a vector tie on score, so take only the smallest k, plus one in case of a self-match.
            counts = np.minimum(id_offsets[node_ids + 1] - id_offsets[node_ids], k + 1)
            ids = flat_ids[concat_ranges(id_offsets[node_ids], counts)]
            rows = np.repeat(rows, counts)
            scores = np.repeat(scores, counts)
            ranked = np.lexsort([ids, -scores, rows])
            ranked = ranked[ids[ranked] != query_ids[rows[ranked]]]
            top_k = ranked[position_in_run(run_start_mask(rows[ranked])) < k]
            results.append((query_ids[rows[top_k]], ids[top_k], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _search_graph(
    width: int, nodes: pa.Table, points: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    points, queries, edges = (
        points.astype(np.float32),
        queries.astype(np.float32),
        _to_matrix(nodes["edges"]),
    )
    entry_node = find_entry_node(points)
    return np.vstack(
        [
            beam_search(points, edges, entry_node, batch, width)[0]
            for batch in _split_queries(queries)
        ]
    )


def _scan(
    width: int, nodes: pa.Table, points: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    rankings = (
        np.argsort(-batch @ points.T, axis=1, kind="stable")
        for batch in _split_queries(queries)
    )
    return np.vstack([ranking[:, :width].copy() for ranking in rankings])


def _split_queries(queries: np.ndarray) -> list[np.ndarray]:
    return np.split(queries, range(SEARCH_BATCH_SIZE, len(queries), SEARCH_BATCH_SIZE))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _rescale(points: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two.

    This preserves cosine similarity and avoids overflow or underflow when computing norms.
    """
    points = points.astype(np.float64)
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    points = _rescale(points)
    return points / np.linalg.norm(points, axis=1, keepdims=True)
