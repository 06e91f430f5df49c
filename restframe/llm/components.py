"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restframe.llm.frames import Columns, map_batches
from restframe.plans.joins import lookup_join
from restframe.plans.lineage import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in `edges` (node, component) to the smallest node reachable from it, as `component`.

    The smallest node of each component is omitted from the result.

    Each task first contracts its partition of about `links_per_task` edges into star graphs. If there are
    multiple partitions, their stars are merged across the cluster by hooking and pointer jumping. To limit skew,
    the root of a large star is only used as a key in joins Spark can split or aggregations with a map-side combine.
    """
    edges = materialize(edges.select("node", "component"))
    num_partitions = max(-(-edges.count() // links_per_task), 1)
    stars = materialize(
        map_batches(
            edges.repartition(num_partitions),
            _contract_partition,
            "node bigint, component bigint",
        )
    )
    converged = num_partitions == 1
    while not converged:
        updated = materialize(_hook_and_jump(stars))
        stars = updated.drop("moved")
        converged = updated.where("moved").isEmpty()
    return stars


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    nodes, endpoints = np.unique(
        np.hstack([np.zeros((2, 0), np.int64), *edge_arrays]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    yield nodes[children], nodes[parent[children]]


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Hook each node's other targets to its parent (its smallest target), and point the node at its grandparent."""
    parents = edges.groupBy("node").agg(F.min("component").alias("target"))
    hooked = lookup_join(edges, parents, ["node"], "inner").where("component != target")
    grandparents = parents.selectExpr("node AS target", "target AS beyond")
    jumped = lookup_join(parents, grandparents, ["target"]).selectExpr(
        "node", "coalesce(beyond, target) AS component", "beyond IS NOT NULL AS moved"
    )
    return jumped.union(hooked.selectExpr("component", "target", "true").distinct())
