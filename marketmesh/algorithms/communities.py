"""Community detection by modularity-constrained label propagation (Barber and Clark, 2009)."""

from math import inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from marketmesh.algorithms.blocks import Arrays, BlockedGraph
from marketmesh.algorithms.exchanges import NeighbourTally, Tally
from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.operators.skew import salted_join
from marketmesh.storage.scratch import save

# Gains are quantized to multiples of this many edges. Near ties go to the larger community, which
# lets communities grow in a few iterations instead of staying fragmented.
_GAIN_STEP = 0.25

_STATE_COLUMNS = ("vertex", "degree", "is_product", "is_source", "label")


def detect_communities(graph: NumberedGraph, min_gain: float = 0.005) -> DataFrame:
    """Return ``(id, degree, community, community_size)``, labelled by the smallest member id.

    Updates alternate between users and sellers on one side and products on the other, because
    synchronous updates would make labels oscillate. Labels only propagate along edges, so a
    community never spans two components. The result is deterministic. Iteration stops once
    modularity improves by no more than ``min_gain``.
    """
    state = graph.vertices.selectExpr(
        "vertex", "degree", "in_degree > 0", "out_degree > 0", "vertex"
    ).toDF(*_STATE_COLUMNS)
    internal_fraction = F.sum("inside") / graph.edge_count
    squared_volume_sum = F.sum("crowding").cast("double")
    modularity_expr = (
        internal_fraction - squared_volume_sum / (2.0 * graph.edge_count) ** 2
    )
    with BlockedGraph(graph) as blocks:
        prev_modularity, modularity = -inf, -1.0
        while graph.edge_count and modularity - prev_modularity > min_gain:
            accounts_updated = _reassign_communities(
                blocks, state, False, graph.edge_count
            )
            state = blocks.advance(accounts_updated.select(*_STATE_COLUMNS)).rows
            checkpoint = blocks.advance(
                _reassign_communities(blocks, state, True, graph.edge_count),
                modularity=modularity_expr,
            )
            state = checkpoint.rows.select(*_STATE_COLUMNS)
            prev_modularity, modularity = modularity, checkpoint.measures["modularity"]
    aggregations = [
        F.min("vertex").alias("smallest"),
        count("*").alias("community_size"),
    ]
    communities = save(
        graph.with_ids(
            state.groupBy("label").agg(*aggregations), "smallest", "community"
        )
    ).rows
    members = graph.with_ids(salted_join(state, communities, ["label"]))
    return members.select("id", "degree", "community", "community_size")


def _reassign_communities(
    blocks: BlockedGraph, state: DataFrame, update_products: bool, edge_count: int
) -> DataFrame:
    """Move each vertex on one side to the neighbouring community with the best modularity gain.

    The same pass computes the modularity terms from before the update: ``inside`` counts an active
    vertex's intra-community edges, and ``crowding`` is a degree times its community's total degree.
    """

    def select_best_label(state: Arrays, candidates: Tally) -> Arrays:
        num_vertices = len(state["label"])
        vertex_indices = candidates.at
        volume = candidates.values["volume"]
        degree = state["degree"][vertex_indices]
        is_current = candidates.values["label"] == state["label"][vertex_indices]
        gain = candidates.votes - degree / (2 * edge_count) * (
            volume - degree * is_current
        )
        is_best = np.ones(len(vertex_indices), bool)
        for criterion in (
            np.ceil(gain / _GAIN_STEP).astype(np.int64),
            volume,
            candidates.values["label"],
        ):
            best = candidates.greatest(
                np.where(is_best, criterion, criterion.min()), num_vertices
            )
            is_best &= criterion == best[vertex_indices]
        is_active = state["is_product"] == update_products
        label = np.where(is_active, best, state["label"])
        return {"label": label, "inside": candidates.votes[is_current] * is_active}

    propagation_step = NeighbourTally(
        columns=["label", "volume"],
        speaks=lambda state: state["is_source" if update_products else "is_product"],
        update=select_best_label,
        weigh=lambda forward, backward: (forward + backward)
        * ((forward if update_products else backward) > 0),
        hears_itself=True,
    )
    volumes = state.groupBy("label").agg(F.sum("degree").alias("volume"))
    state_with_volume = salted_join(state, volumes.hint("shuffle_hash"), ["label"])
    weighted_volume = col("volume").cast("decimal(18)") * col("degree")
    return blocks.run(state_with_volume, [propagation_step], "inside long").withColumn(
        "crowding", weighted_volume
    )
