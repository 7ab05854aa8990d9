"""Influence scores. Several edges on one pair add up."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketmesh.algorithms.blocks import Arrays, BlockedGraph
from marketmesh.algorithms.exchanges import NeighbourSums
from marketmesh.algorithms.numbering import NumberedGraph

DAMPING = 0.85
_CHECKPOINT_INTERVAL = 5


def _rank_contributions(state: Arrays) -> list[np.ndarray]:
    """A vertex splits its score evenly over its edge ends."""
    return [state["score"] / state["degree"]]


def _next_relaxation_factor(last: np.ndarray, damping: float) -> np.ndarray:
    """The next over-relaxation factor of the Chebyshev method (Golub and Varga, 1961)."""
    return 1 / (1 - damping**2 * np.where(last == 1, 2.0, last) / 4)


def _checkpoint_intervals(steps: int) -> list[int]:
    """How many steps lead up to each save."""
    return [
        min(_CHECKPOINT_INTERVAL, steps - done)
        for done in range(0, steps, _CHECKPOINT_INTERVAL)
    ]


def pagerank(
    graph: NumberedGraph, damping: float = DAMPING, tolerance: float = 0.01
) -> DataFrame:
    """``(id, degree, score)``, walking edges both ways, with each score within ``tolerance``.

    An undirected walk has real eigenvalues, so Chebyshev acceleration applies and needs about a
    third of the steps of power iteration.

    The loop ends on a proof of the relative error. A residual of up to a share of the teleport term
    puts every score off by at most that share. A further residual of ``r`` per degree puts each
    score per degree off by at most ``r / (1 - damping)``. Each part gets half the tolerance.
    """
    if graph.vertex_count == 0:
        return graph.vertices.select("id", "degree", lit(0.0).alias("score"))
    teleport = (1 - damping) / graph.vertex_count
    start = teleport + damping * col("degree") / (2 * graph.edge_count)
    state = graph.vertices.withColumns(
        {"score": start, "previous": start, "factor": lit(0.0)}
    )

    def update(state: Arrays, inflow: np.ndarray) -> Arrays:
        target = teleport + damping * inflow
        factor = _next_relaxation_factor(state["factor"], damping)
        return {
            "score": state["previous"] + factor * (target - state["previous"]),
            "previous": state["score"],
            "residual": np.abs(target - state["score"]),
            "factor": factor,
        }

    steps = [NeighbourSums(_rank_contributions, update)] * _CHECKPOINT_INTERVAL
    allowance = tolerance / (1 + tolerance) / 2
    with BlockedGraph(graph) as blocks:
        while True:
            state = state.select("vertex", "degree", "score", "previous", "factor")
            saved = blocks.advance(
                blocks.run(state, steps, "residual double"),
                excess=F.max((col("residual") - allowance * teleport) / col("degree")),
                lowest=F.min(col("previous") / col("degree")),
            )
            state = saved.rows
            if (
                saved.measures["excess"]
                <= (1 - damping) * allowance * saved.measures["lowest"]
            ):
                return graph.with_ids(
                    state.selectExpr("vertex", "degree", "previous AS score")
                )


def personalized_pagerank(
    graph: NumberedGraph, origin: str | None, steps: int = 10, damping: float = DAMPING
) -> DataFrame:
    """``(id, origin_id, score)`` of the ids that a walk restarting at ``origin`` has reached."""
    origin_id = lit(origin).cast("string").alias("origin_id")
    at_origin = col("id").eqNullSafe(origin_id).cast("double")
    state = graph.vertices.select("vertex", "degree", at_origin.alias("at_origin"))
    state = state.withColumn("score", col("at_origin"))

    def update(state: Arrays, inflow: np.ndarray) -> Arrays:
        return {"score": damping * inflow + (1 - damping) * state["at_origin"]}

    walk = NeighbourSums(_rank_contributions, update)
    with BlockedGraph(graph) as blocks:
        for stretch in _checkpoint_intervals(steps):
            state = blocks.advance(blocks.run(state, [walk] * stretch)).rows
    return graph.with_ids(
        state.filter("score > 0").select("vertex", origin_id, "score")
    )


def hubs_and_authorities(graph: NumberedGraph, steps: int = 10) -> DataFrame:
    """``(id, hub, authority)`` by Kleinberg's HITS on the directed edges. Each column sums to 1.

    The updates are linear, so scaling can wait until the state is saved and costs no extra job.
    """
    pointed_at = NeighbourSums(
        offer=lambda state: [state["hub"]],
        update=lambda state, total: {"authority": total},
        weigh=lambda forward, backward: forward,
    )
    pointing = NeighbourSums(
        offer=lambda state: [state["authority"]],
        update=lambda state, total: {"hub": total},
        weigh=lambda forward, backward: backward,
    )
    totals = {name: F.sum(name) for name in ("hub", "authority")}
    state = graph.vertices.selectExpr("vertex", "1D AS hub", "0D AS authority")
    with BlockedGraph(graph) as blocks:
        for stretch in _checkpoint_intervals(steps):
            saved = blocks.advance(
                blocks.run(state, [pointed_at, pointing] * stretch), **totals
            )
            scaled = {name: col(name) / (saved.measures[name] or 1) for name in totals}
            state = saved.rows.withColumns(scaled)
    return graph.with_ids(state)
