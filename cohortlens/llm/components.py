"""Connected components of an edge table, without loading a whole component into any task or the driver.

Two steps alternate until every component is a star around its smallest node (Kiveris et al., 2014). Each task
replaces its edges with their spanning forest, and a join then repoints every edge to the smallest known neighbour
of its root. A high-degree root is only ever used as a join key, so adaptive query execution handles the skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortlens.execution import checkpoint
from cohortlens.llm.batches import Batches, map_batches, rebatch_by_key
from cohortlens.operators.rollup import join_summary, summarise

EDGE_SCHEMA = "node bigint, root bigint"

EDGES_PER_BATCH = 500_000


def spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_batches(batches: Batches) -> Batches:
    for edges in rebatch_by_key(batches, "node", EDGES_PER_BATCH):
        nodes, roots = spanning_forest(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})


def _contract_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(
        map_batches(
            edges.repartition("node").sortWithinPartitions("node"),
            _contract_batches,
            EDGE_SCHEMA,
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    degrees = summarise(
        endpoints, ["id"], {"uses": "count(*)", "is_node": "any(is_node)"}
    )
    return degrees.filter("is_node AND uses > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given undirected edges between ``node`` and ``root``.

    The smallest node has no row of its own. Duplicate edges and self-loops have no effect, and edges with a null
    endpoint are ignored.
    """
    edges = _contract_edges(edges.select("node", "root").dropna())
    while not _is_star_forest(edges):
        next_roots = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("onward")
        )
        joined = join_summary(edges, next_roots, ["root"], "left")
        edges = _contract_edges(
            joined.selectExpr("node", "coalesce(onward, root) AS root")
        )
    return edges
