"""Connected components for near-duplicate graphs: many small components and a few huge ones."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from marketmesh.llm.arrays import splitmix64_mix
from marketmesh.llm.tasks import Batches, map_batches
from marketmesh.storage.scratch import MaterializedResult, save

# Approximate number of edges each task contracts in memory, regardless of graph size.
TASK_LINKS = 500_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the index pairs. ``roots`` labels each set by its smallest index."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def with_component_ids(
    nodes_df: DataFrame, node: str, edges: MaterializedResult
) -> DataFrame:
    """Add ``component_id``: the minimum ``first_id`` in each node's connected component.

    ``nodes_df`` has one row per value of the long column named by ``node``, and ``edges`` refers to
    those values in ``src`` and ``dst``. Both sides of the join on ``group`` are materialized, so
    that Spark can either broadcast the component ids or split a skewed partition.
    """
    labels_df = _label_components(edges).withColumnRenamed("node", node)
    members = save(
        nodes_df.join(labels_df, node, "left").withColumn(
            "group", coalesce("group", node)
        )
    )
    component_ids_df = members.rows.groupBy("group").agg(
        F.min("first_id").alias("component_id"), count("*").alias("size")
    )
    component_ids_df = save(component_ids_df.filter("size > 1").drop("size")).rows
    joined_df = members.rows.join(component_ids_df, "group", "left").drop("group")
    return joined_df.withColumn("component_id", coalesce("component_id", "first_id"))


def _label_components(edges: MaterializedResult, depth: int = 0) -> DataFrame:
    """Return ``(node, group)``, where two nodes share a group if and only if they are connected.

    Each task contracts its partition of the edges to one root per local component. A node assigned
    several roots adds edges between them, and this smaller graph is labelled recursively. Roots are
    chosen at random, so even a path shrinks by a constant factor per round. Edges are range
    partitioned, which co-locates a node's neighbours but still splits those of a high-degree node.
    """
    schema = "node long, group long"
    edges_df = edges.rows.select("src", "dst")
    if edges.count <= TASK_LINKS:
        return map_batches(edges_df.coalesce(1), _contract_links, schema, seed=depth)
    symmetric_df = edges_df.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    partitioned_df = symmetric_df.repartitionByRange(
        ceil(2 * edges.count / TASK_LINKS), "src", "dst"
    )
    local_labels_df = save(
        map_batches(partitioned_df, _contract_links, schema, seed=depth)
    ).rows
    roots_df = save(
        local_labels_df.groupBy("node").agg(F.min("group").alias("root"))
    ).rows
    conflicts_df = local_labels_df.join(roots_df, "node").filter(
        col("group") != col("root")
    )
    root_labels_df = _label_components(
        save(conflicts_df.select("group", "root").toDF("src", "dst").distinct()),
        depth + 1,
    )
    joined_df = roots_df.join(
        root_labels_df.withColumnRenamed("node", "root"), "root", "left"
    )
    return save(joined_df.select("node", coalesce("group", "root").alias("group"))).rows


def _contract_links(batches: Batches, seed: int) -> Batches:
    edge_arrays = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.hstack(edge_arrays).ravel()
    hashes = splitmix64_mix(splitmix64_mix(endpoints.view(np.uint64)) + seed)
    _, first_idx, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    nodes = endpoints[first_idx]
    roots = merge_roots(np.arange(len(nodes)), *inverse.reshape(2, -1))
    yield pa.record_batch({"node": nodes, "group": nodes[roots]})
