"""Vertex embeddings by random projection of the transition matrix (FastRP; Chen et al., 2019)."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, sqrt

from marketmesh.algorithms.blocks import Arrays, BlockedGraph
from marketmesh.algorithms.exchanges import NeighbourSums
from marketmesh.algorithms.numbering import NumberedGraph

_HASH_BITS = 64

# Upper bound on the edges per block times the dimensions smoothed in one pass.
_PASS_VALUES = 16_000_000


def _random_sign(axis: int | str, seed: int) -> str:
    """Return SQL for a deterministic -1 or 1 per ``id`` and ``axis`` (an index or expression)."""
    hash_expr = f"xxhash64({seed:d}, {axis} div {_HASH_BITS}, id)"
    return f"(getbit({hash_expr}, {axis} % {_HASH_BITS}) * 2D - 1)"


def _neighbour_mean_step(axes: list[str]) -> NeighbourSums:
    def compute_means(state: Arrays, *sums: np.ndarray) -> Arrays:
        counts = state["degree"] + 1
        return {
            name: (state[name] + neighbour_sum) / counts
            for name, neighbour_sum in zip(axes, sums)
        }

    return NeighbourSums(lambda state: [state[name] for name in axes], compute_means)


def _smooth_embeddings(
    graph: NumberedGraph, blocks: BlockedGraph, sign_exprs: dict[str, str], steps: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per batch of smoothed dimensions, keyed by ``vertex``.

    Each batch's shuffle data is released before the next batch is computed.
    """
    batch_size = max(1, _PASS_VALUES * blocks.count // max(1, graph.edge_count))
    for start in range(0, len(sign_exprs), batch_size):
        axes = list(sign_exprs)[start : start + batch_size]
        initial_exprs = (
            f"{sign_exprs[name]} / sqrt(degree) AS {name}" for name in axes
        )
        state = graph.vertices.selectExpr("vertex", "degree", *initial_exprs)
        if steps > 0:
            state = blocks.run(state, [_neighbour_mean_step(axes)] * steps)
        yield blocks.keep(state.drop("degree")).rows


def embed_vertices(
    vertices: DataFrame,
    graph: NumberedGraph,
    dimensions: int = 32,
    steps: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return ``(id, type, embedding)``: unit vectors with a high dot product for nearby vertices.

    Each vertex is initialised with random signs hashed from its id, scaled down by its degree so
    that hubs do not dominate, and is then repeatedly averaged with its neighbours. An isolated
    vertex keeps its random direction. No model has to fit in one machine's memory.
    """
    sign_exprs = {
        f"axis_{axis}": _random_sign(axis, seed) for axis in range(dimensions)
    }
    with BlockedGraph(graph) as blocks:
        batches = _smooth_embeddings(graph, blocks, sign_exprs, steps)
        state = reduce(lambda acc, df: acc.join(df, "vertex"), batches)
    norm = sqrt(expr(" + ".join(f"{name} * {name}" for name in sign_exprs)))
    unit_vector = expr(
        f"array({', '.join(f'{name} / length' for name in sign_exprs)}) AS vector"
    )
    nonzero_vectors = state.withColumn("length", norm).filter("length > 0")
    smoothed_vectors = graph.with_ids(nonzero_vectors.select("vertex", unit_vector))
    random_component = f"{_random_sign('axis', seed)} / sqrt({dimensions:d})"
    random_vector = expr(
        f"transform(sequence(0, {dimensions - 1}), axis -> {random_component})"
    )
    embedding = (
        coalesce("vector", random_vector).cast("array<float>").alias("embedding")
    )
    return vertices.join(smoothed_vectors, "id", "left").select("id", "type", embedding)
