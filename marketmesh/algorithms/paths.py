"""Distances in hops, ignoring edge direction."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, stack, when

from marketmesh.algorithms.adjacency import Adjacency, is_self_message, own
from marketmesh.algorithms.blocks import BlockedGraph
from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.algorithms.reach import estimate_reach
from marketmesh.operators import skew
from marketmesh.operators.graph import EDGE_COLUMNS
from marketmesh.storage.scratch import save

_CHECKPOINT_INTERVAL = 8

# Above this degree, a vertex contributes enough to its neighbours' sketches to be worth broadcasting.
_HUB_DEGREE_THRESHOLD = 256


def shortest_paths(graph: NumberedGraph, origins: Sequence[str]) -> DataFrame:
    """Return ``(origin_id, id, hops, via)`` for each origin and every vertex reachable from it.

    ``via`` is the smallest neighbour one hop closer to the origin. Intended for a few origins.
    """
    single_row = graph.edges.sparkSession.range(1, numPartitions=1)
    origin_ids = single_row.select(
        explode(lit(list(origins)).cast("array<string>")).alias("id")
    )
    origin_rows = origin_ids.selectExpr(
        "id AS origin_id", "id", "0 AS hops", "string(NULL) AS via"
    )
    if not origins:
        return origin_rows
    reached = graph.with_ids(_breadth_first_search(graph, origins))
    return origin_rows.unionByName(graph.with_ids(reached, "finder", "via"))


def _breadth_first_search(graph: NumberedGraph, origins: Sequence[str]) -> DataFrame:
    """Run BFS from all origins simultaneously and return ``(origin_id, vertex, hops, finder)``.

    Per origin, a vertex tracks its ``age`` (steps since discovery) and ``finder`` (its BFS parent).
    In an undirected graph a step can only revisit the last two levels, so earlier levels are
    dropped from the state after each checkpoint.
    """
    age_columns = {f"age_{n}": origin for n, origin in enumerate(origins)}
    min_age = least(*age_columns, lit(None))
    is_self_or_frontier = is_self_message() | (min_age == 0)
    aggregates = [column for age in age_columns for column in _bfs_step_aggregates(age)]

    state = graph.vertices.filter(col("id").isin(*origins)).select(
        "vertex",
        *(
            when(col("id") == origin, 0).alias(age)
            for age, origin in age_columns.items()
        ),
        *(lit(None).cast("long").alias(f"{age}_finder") for age in age_columns),
    )
    checkpoint_paths = []
    with Adjacency(graph) as adjacency:
        for steps in count(_CHECKPOINT_INTERVAL, _CHECKPOINT_INTERVAL):
            for _ in range(_CHECKPOINT_INTERVAL):
                state = (
                    adjacency.send(state)
                    .filter(is_self_or_frontier)
                    .groupBy("vertex")
                    .agg(*aggregates)
                )
            checkpoint = adjacency.keep(
                state.withColumn("steps", lit(steps)), youngest=F.min(min_age)
            )
            checkpoint_paths.append(checkpoint.place.path)
            if checkpoint.measures["youngest"] != 0:
                break
            state = checkpoint.rows.filter(min_age <= 1)

    stack_args = (
        value
        for age in age_columns
        for value in (lit(age_columns[age]), age, f"{age}_finder")
    )
    unpivoted = stack(lit(len(age_columns)), *stack_args).alias(
        "origin_id", "age", "finder"
    )
    return (
        state.sparkSession.read.schema(checkpoint.rows.schema)
        .parquet(*checkpoint_paths)
        .select("vertex", "steps", unpivoted)
        .filter(col("age") < _CHECKPOINT_INTERVAL)
        .selectExpr("origin_id", "vertex", "steps - age AS hops", "finder")
    )


def _bfs_step_aggregates(age: str) -> list[Column]:
    """Build the aggregates for one BFS step from one origin.

    A visited vertex increments its age. A newly reached vertex takes its smallest frontier
    neighbour as its parent.
    """
    parent = F.min(when(col(age) == 0, col("sender")))
    return [
        coalesce(own(age) + 1, when(parent.isNotNull(), 0)).alias(age),
        when(own(age).isNull(), parent)
        .otherwise(own(f"{age}_finder"))
        .alias(f"{age}_finder"),
    ]


def neighbourhoods(
    edges: DataFrame, focus_vertices: DataFrame, radius: int = 2
) -> DataFrame:
    """Return the subgraph induced within ``radius`` hops of each focus, with endpoint distances.

    A few hops touch too little of the graph to justify pre-partitioning it. Hubs are detected once,
    and every join salts them to avoid skew. ``edges`` is read repeatedly, so materialize it first.
    """
    arcs = edges.selectExpr("stack(2, src, dst, dst, src) AS (id, neighbour)")
    hubs = save(skew.find_hot_keys(arcs, ["id"], skew.PIECE_ROWS)).rows
    visited = save(focus_vertices.selectExpr("id AS focus_id", "id", "0 AS hops")).rows
    for hops in range(radius):
        frontier = visited.filter(col("hops") == hops)
        frontier_arcs = skew.salted_join(arcs, frontier, ["id"], hot=hubs)
        reached = frontier_arcs.selectExpr("focus_id", "neighbour", "hops + 1")
        min_distances = (
            visited.union(reached)
            .groupBy("focus_id", "id")
            .agg(F.min("hops").alias("hops"))
        )
        visited = save(min_distances).rows
    for endpoint in ("dst", "src"):
        endpoint_hops = visited.toDF(f"{endpoint}_focus", endpoint, f"{endpoint}_hops")
        edges = skew.salted_join(
            edges, endpoint_hops, [endpoint], hot=hubs.withColumnRenamed("id", endpoint)
        )
    induced_edges = edges.filter("src_focus = dst_focus")
    return induced_edges.select(
        col("src_focus").alias("focus_id"), *EDGE_COLUMNS, "src_hops", "dst_hops"
    )


def hop_reach(
    graph: NumberedGraph, max_hops: int = 3, precision: int = 10
) -> DataFrame:
    """Estimate the number of vertices within 1, 2, ... hops of each vertex, itself included.

    Only the 1-hop count is exact. As in HyperANF (Boldi, Rosa and Vigna, 2011), a vertex merges its
    neighbours' sketches, so a hub's adjacency list is never copied to each of its neighbours.
    """
    degrees = graph.vertices.selectExpr("vertex", "degree AS size")
    hub_keys = skew.select_largest_keys(
        degrees, ["vertex"], min(_HUB_DEGREE_THRESHOLD, skew.PIECE_ROWS)
    )
    hubs = np.sort(hub_keys.toArrow()["vertex"].to_numpy())
    arcs = graph.edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    symmetric_graph = replace(graph, edges=arcs, edge_count=2 * graph.edge_count)
    with BlockedGraph(symmetric_graph, edge_cost=2) as blocks:
        return graph.with_ids(
            estimate_reach(blocks, graph.vertices, hubs, max(1, max_hops), precision)
        )
