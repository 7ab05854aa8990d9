"""Butterfly counting. A butterfly is a 4-cycle between two accounts and two products.

Butterflies are the bipartite analogue of triangles. Vertices are numbered in degree order here, so
comparing the vertex numbers of an edge gives the endpoint with the higher priority.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    left,
    lit,
    substr,
    try_divide,
    when,
)

from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.functions.events import sums
from marketmesh.operators import skew
from marketmesh.storage.scratch import save

_WEDGE_ENDPOINTS = ["first", "last"]


def butterfly_counts(edges: DataFrame) -> DataFrame:
    """Return exact ``(id, side, links, butterflies, paths, clustering)`` for every edge endpoint.

    An id has separate ``account`` and ``product`` vertices, and parallel edges are deduplicated.
    ``paths`` counts the three-hop paths that start at the vertex. ``clustering`` is the fraction of
    those paths closed by a fourth edge, or null if there are no paths.
    """
    bipartite_edges = edges.selectExpr(
        "concat('account', src) AS src", "concat('product', dst) AS dst"
    )
    graph = NumberedGraph.of(bipartite_edges.distinct(), by_degree=True)

    counts = _count_butterflies(graph).unionByName(
        _count_two_hop_paths(graph), allowMissingColumns=True
    )
    counts = counts.fillna(0, ["butterflies"])
    totals = counts.groupBy("vertex").agg(*sums("butterflies", "onward", "arcs"))
    # Subtract the degree - 1 paths per neighbour that backtrack through the vertex itself.
    paths = col("onward") - col("arcs") * (col("degree") - 1)
    prefix_length = len("account")
    return graph.vertices.join(totals, "vertex").select(
        substr("id", lit(prefix_length + 1)).alias("id"),
        left("id", lit(prefix_length)).alias("side"),
        col("degree").alias("links"),
        "butterflies",
        paths.alias("paths"),
        try_divide(2 * col("butterflies"), paths).alias("clustering"),
    )


def _arcs(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``(vertex, neighbour)``."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (vertex, neighbour)")


def _find_hot_keys(graph: NumberedGraph, key: str, rows_per_salt: int) -> DataFrame:
    """Find the hot keys for either arc endpoint, using vertex degrees to avoid scanning the arcs."""
    degrees = graph.vertices.select("vertex", "degree").toDF(key, "size")
    return skew.select_largest_keys(degrees, [key], rows_per_salt)


def _count_butterflies(graph: NumberedGraph) -> DataFrame:
    """Return the nonzero butterfly counts per vertex, using vertex priority (Wang et al., 2019).

    A butterfly is a pair of wedges (two-hop paths) with the same endpoints, and is counted only
    from its highest-degree vertex. This bounds the wedges per edge by the smaller endpoint degree,
    so the neighbours of a hub are never paired with each other.

    Wedges are built and shuffled once. The wedges per endpoint pair are also bounded by the smaller
    degree, so only hub-to-hub wedges can cause skew, and those are pre-aggregated before the shuffle.
    """
    is_hub = col("degree") > skew.PIECE_ROWS
    last_leaf, first_hub, hub_count = graph.vertices.agg(
        coalesce(F.max(when(col("degree") == 1, col("vertex"))), lit(-1)),
        F.min(when(is_hub, col("vertex"))),
        count_if(is_hub),
    ).first()
    src, dst = col("src"), col("dst")
    edges = graph.edges.filter((src > last_leaf) & (dst > last_leaf))
    arcs = _arcs(edges)
    is_hub_neighbour = col("neighbour") >= first_hub

    arcs_to_non_hubs = arcs.filter(~is_hub_neighbour) if hub_count else arcs
    hot_keys = _find_hot_keys(graph, "vertex", skew.TILE_ROWS)
    wedge_count = count("*").over(Window.partitionBy(*_WEDGE_ENDPOINTS))
    wedges = _build_wedges(arcs, arcs_to_non_hubs, hot_keys).withColumn(
        "count", wedge_count
    )
    if hub_count > 1:
        hub_edges = edges.filter((src >= first_hub) | (dst >= first_hub))
        arcs_to_hubs = save(_arcs(hub_edges).filter(is_hub_neighbour)).rows
        hub_wedges = _build_wedges(arcs_to_hubs, arcs_to_hubs)
        hub_wedge_counts = save(hub_wedges.groupBy(*_WEDGE_ENDPOINTS).count()).rows
        wedges = wedges.unionByName(hub_wedges.join(hub_wedge_counts, _WEDGE_ENDPOINTS))
    # Endpoints appear in both wedges of a butterfly and centres in only one, so centres weigh double.
    contributions = wedges.filter("count > 1").selectExpr(
        "stack(3, first, 1, vertex, 2, last, 1) AS (vertex, halves)",
        "count - 1 AS partners",
    )
    return contributions.groupBy("vertex").agg(
        expr("sum(halves * partners) div 2 AS butterflies")
    )


def _build_wedges(
    first_arcs: DataFrame, last_arcs: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Join arcs into ``(first, vertex, last)`` wedges where ``first`` has the highest priority."""
    ascending_arcs = first_arcs.filter("neighbour > vertex").toDF("vertex", "first")
    pairs = skew.tiled_join(
        ascending_arcs, last_arcs.toDF("vertex", "last"), ["vertex"], hot_keys
    )
    return pairs.filter(col("last") < col("first"))


def _count_two_hop_paths(graph: NumberedGraph) -> DataFrame:
    """Count the two-hop paths from each arc's neighbour as ``onward``, including backtracking."""
    arcs = _arcs(graph.edges)
    hubs = _find_hot_keys(graph, "neighbour", skew.PIECE_ROWS)

    # Both joins partition the arcs identically, so Spark scans and shuffles them only once.
    def join_neighbour_counts(counts: DataFrame) -> DataFrame:
        return skew.salted_join(
            arcs, counts.toDF("neighbour", "onward"), ["neighbour"], hot=hubs
        )

    excess_degrees = graph.vertices.selectExpr("vertex", "degree - 1")
    two_hop_counts = (
        join_neighbour_counts(excess_degrees).groupBy("vertex").agg(*sums("onward"))
    )
    return join_neighbour_counts(two_hop_counts).selectExpr(
        "vertex", "onward", "1 AS arcs"
    )
