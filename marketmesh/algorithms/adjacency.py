"""A pre-partitioned adjacency table, so that each iteration shuffles only vertex messages."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.functions.events import sums
from marketmesh.operators import skew
from marketmesh.session import SHUFFLE_PARTITIONS, static_partition_count, settings
from marketmesh.storage.scratch import MaterializedResult, save

# Use the session's shuffle partition count as long as arcs per partition stay within these bounds.
MIN_PARTITION_ARCS = 25_000
MAX_PARTITION_ARCS = 10_000_000

# A vertex is a hub if its arcs alone would fill this fraction of a partition.
HUB_SHARE = 0.3

STEP_SETTINGS = {
    # Partitioning is fixed and hubs are already salted, so AQE re-planning only adds latency.
    "spark.sql.adaptive.enabled": "false",
    # Shuffle files are unused once the state is materialized, and would fill the disks in long loops.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Omit stage ids from generated class names so that identical steps reuse one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}


def is_self_message() -> Column:
    """Return a predicate matching messages that a vertex sent to itself."""
    return expr("vertex = sender")


def own(name: str) -> Column:
    """Return an aggregate that carries the receiver's own value of a column into the next step."""
    return expr(f"max(if(vertex = sender, {name}, NULL))")


class Adjacency:
    """Context manager that caches the arcs for both directions of every edge.

    Arcs are partitioned and sorted by sender, and hub arcs are salted across partitions. Every
    vertex also has a self-loop, so a step reads the previous state only once and several steps can
    be chained in one query plan. Results must be materialized before the context exits.
    """

    def __init__(self, graph: NumberedGraph):
        self._spark = graph.edges.sparkSession
        arc_count = 2 * graph.edge_count
        preferred_partitions = min(
            static_partition_count(self._spark), ceil(arc_count / MIN_PARTITION_ARCS)
        )
        num_partitions = max(
            1, preferred_partitions, ceil(arc_count / MAX_PARTITION_ARCS)
        )
        self._settings = STEP_SETTINGS | {SHUFFLE_PARTITIONS: str(num_partitions)}

        arcs = graph.edges.selectExpr(
            "stack(2, src, dst, 1, 0, dst, src, 0, 1) AS (sender, vertex, forward, backward)"
        ).union(graph.vertices.selectExpr("vertex AS sender", "vertex", "0", "0"))
        self._hubs, self._keys = None, ["sender"]
        arcs_per_salt = max(
            skew.PIECE_ROWS, int(HUB_SHARE * arc_count / num_partitions)
        )
        if graph.top_degree > arcs_per_salt:
            degrees = graph.vertices.selectExpr("vertex AS sender", "degree AS size")
            self._hubs = save(
                skew.select_largest_keys(degrees, ["sender"], arcs_per_salt)
            ).rows
            self._keys.append("piece")
            arcs = skew.add_salt(arcs, self._hubs, ["sender"], "piece", by=["vertex"])
        self._arcs = (
            arcs.repartition(num_partitions, *self._keys)
            .groupBy(*self._keys, "vertex")
            .agg(*sums("forward", "backward"))
            .sortWithinPartitions(*self._keys)
        )

    def __enter__(self) -> Adjacency:
        with settings(self._spark, self._settings):
            self._arcs.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._arcs.unpersist()

    def send(self, state: DataFrame) -> DataFrame:
        """Send the state row of each ``vertex`` to its neighbours and to itself.

        Each message holds the receiving ``vertex``, the ``sender`` and its state columns, and the
        ``forward`` (sender to receiver) and ``backward`` edge counts.
        """
        outgoing = state.withColumnRenamed("vertex", "sender")
        if self._hubs is not None:
            outgoing = skew.replicate_across_salts(
                outgoing, self._hubs, ["sender"], "piece"
            )
        return self._arcs.join(outgoing.hint("merge"), self._keys)

    def keep(self, state: DataFrame, **measures: Column) -> MaterializedResult:
        """Execute the pending steps and materialize ``state``."""
        with settings(self._spark, self._settings):
            return save(state, **measures)
