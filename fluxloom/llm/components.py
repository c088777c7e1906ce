"""Connected components by alternating star contraction (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The edge count never exceeds that of the input, and convergence takes about log(size) iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluxloom.llm.frames import salted_join
from fluxloom.session import checkpoint

EDGE_SCHEMA = "node long, parent long"


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x n edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def edges_to_record_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Convert a 2 x n edge array to a record batch matching `EDGE_SCHEMA`."""
    return pa.record_batch({"node": edges[0], "parent": edges[1]})


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch to stars, carrying over its last node so that all of a node's edges merge in sorted input."""
    carryover = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        edges = np.stack([column.to_numpy() for column in batch.columns])
        stars = contract_to_stars(np.hstack([carryover, edges]))
        is_last_node = stars[0] == edges[0, -1]
        carryover = stars[:, is_last_node]
        yield edges_to_record_batch(stars[:, ~is_last_node])
    yield edges_to_record_batch(carryover)


def _link_to_grandparents(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one (pointer jumping)."""
    grandparents_df = (
        edges_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined_df = salted_join(edges_df, grandparents_df, "parent", salt_by="node")
    return joined_df.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, has_child)"
    )
    role_counts_df = endpoints_df.groupBy("node").agg(
        (F.sum("parents") + F.max("has_child")).alias("roles")
    )
    return role_counts_df.filter("roles > 1").isEmpty()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component, given undirected edges in two long columns.

    Root nodes have no row of their own. To limit skew, edges are contracted before every shuffle, leaving one parent
    per node per batch, and the children of high-degree roots are salted.
    """
    edges_df = checkpoint(edges_df.mapInArrow(_contract_batches, EDGE_SCHEMA))
    while not _has_converged(edges_df):
        sorted_df = (
            _link_to_grandparents(edges_df)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges_df = checkpoint(sorted_df.mapInArrow(_contract_batches, EDGE_SCHEMA))
    return edges_df.toDF("node", "root")
