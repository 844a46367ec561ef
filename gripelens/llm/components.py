"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gripelens.operators.relational import join_lookup
from gripelens.sources.scratch import pin, pin_with_metrics

LINK_SCHEMA = "node bigint, parent bigint"

_BLOCK_LINKS = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id reachable from it.

    ``edges_df`` holds undirected edges in ``LINK_SCHEMA``. The smallest node of each component is
    omitted from the result. Each iteration contracts a partition's edges to stars and then points
    every node at its grandparent, so chains converge in logarithmic steps. Edges are partitioned by
    child node, never by star centre, so a giant component does not create a hot key.
    """
    while True:
        sorted_df = edges_df.repartition("node").sortWithinPartitions("node")
        stars_df = pin(sorted_df.mapInArrow(_contract_links, LINK_SCHEMA))
        endpoints_df = stars_df.selectExpr(
            "stack(2, node, parent, false, parent, NULL, true) AS (node, parent, is_parent)"
        )
        node_states_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("component"),
            (F.min("parent") < F.max("parent")).alias("is_torn"),
            F.max("is_parent").alias("is_parent"),
        )
        children_df, metrics = pin_with_metrics(
            node_states_df.filter("component IS NOT NULL"),
            unsettled="count_if(is_torn OR is_parent)",
        )
        if not metrics["unsettled"]:
            return children_df.select("node", "component")
        grandparents_df = children_df.filter("is_parent").selectExpr(
            "node AS parent", "component"
        )
        edges_df = join_lookup(stars_df, grandparents_df, ["parent"], "left").select(
            "node", F.coalesce("component", "parent").alias("parent")
        )


def with_component(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``component`` column for each ``node``. An isolated node is its own component."""
    joined_df = join_lookup(nodes_df, connected_components(edges_df), ["node"], "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges ``a``-``b`` to one star per component, rooted at its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def build_link_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return the ``star_links`` of edges ``a``-``b`` as a record batch in ``LINK_SCHEMA``."""
    return pa.record_batch(list(star_links(a, b)), names=["node", "parent"])


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges sorted by node, in blocks that keep each node's edges together."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        n_edges += len(batch)
        if n_edges >= _BLOCK_LINKS:
            block = np.hstack(buffer)
            last_node_start = np.searchsorted(block[0], block[0, -1])
            yield build_link_batch(*block[:, :last_node_start])
            buffer, n_edges = [block[:, last_node_start:]], 0
    if buffer:
        yield build_link_batch(*np.hstack(buffer))
