"""Exact k-core decomposition of the undirected graph, ignoring self-loops and parallel edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from marketmesh.algorithms.blocks import Arrays, BlockedGraph
from marketmesh.algorithms.exchanges import NeighbourTally, Tally
from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.operators.graph import to_undirected

_STEPS_PER_SAVE = 8

# Rebuild the graph once at most this fraction of its vertices is active, unless it is already small.
_SHRINK_AT_SHARE = 0.25
_SMALL_GRAPH_VERTICES = 20_000


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(id, neighbours, core)``, where ``core`` is the largest k whose k-core has the id.

    Degrees are the initial upper bounds, made exact by the h-index iteration of Lü et al. (2016).
    """
    graph = NumberedGraph.of(to_undirected(edges))
    cores = _settle(
        graph, graph.vertices.selectExpr("vertex", "degree AS core"), floor=1
    )
    result = graph.vertices.join(cores, "vertex")
    return result.selectExpr("id", "degree AS neighbours", "int(core) AS core")


def _settle(graph: NumberedGraph, bounds: DataFrame, floor: int) -> DataFrame:
    """Tighten the ``(vertex, core)`` upper bounds until they converge.

    If every updated bound is at or above some level, all vertices at or below that level have
    converged. The long tail of iterations therefore runs only on the dense subgraph.
    """
    is_large = graph.vertex_count > _SMALL_GRAPH_VERTICES
    with BlockedGraph(graph) as blocks:
        while True:
            checkpoint = blocks.advance(
                blocks.run(
                    bounds,
                    [_core_bound_step(floor)] * _STEPS_PER_SAVE,
                    "has_moved boolean",
                ),
                lowest_move=F.min(when(col("has_moved"), col("core"))),
            )
            bounds, floor = (
                checkpoint.rows.select("vertex", "core"),
                checkpoint.measures["lowest_move"],
            )
            if floor is None:
                return bounds
            active_bounds = bounds.filter(col("core") > floor)
            if (
                is_large
                and active_bounds.count() <= _SHRINK_AT_SHARE * graph.vertex_count
            ):
                break

    edges = graph.edges
    for endpoint in ("src", "dst"):
        edges = edges.join(
            active_bounds.selectExpr(f"vertex AS {endpoint}"), endpoint, "left_semi"
        )
    subgraph_cores = _settle(NumberedGraph.of(edges), active_bounds, floor).toDF(
        "vertex", "deeper"
    )
    core = coalesce("deeper", least("core", lit(floor))).alias("core")
    return bounds.join(subgraph_cores, "vertex", "left").select("vertex", core)


def _core_bound_step(floor: int) -> NeighbourTally:
    """Build a superstep that lowers each bound to the h-index of the neighbours' bounds.

    The tally stays small even for a hub, as m edges allow about 2 * sqrt(m) distinct bounds.
    Vertices at or below ``floor`` are final and cannot support a higher bound, so they do not send.
    """

    def update_bounds(state: Arrays, tally: Tally) -> Arrays:
        bounds = state["core"]
        cumulative_votes = np.cumsum(tally.votes)
        support = (
            tally.greatest(cumulative_votes, len(bounds))[tally.at]
            - cumulative_votes
            + tally.votes
        )
        h_index = tally.greatest(np.minimum(tally.values["core"], support), len(bounds))
        core = np.minimum(bounds, np.maximum(h_index, floor))
        return {"core": core, "has_moved": core < bounds}

    return NeighbourTally(["core"], lambda state: state["core"] > floor, update_bounds)
