"""Weakly connected components. Each component is labelled with its smallest id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, xxhash64

from marketmesh.algorithms.blocks import BlockedGraph
from marketmesh.algorithms.exchanges import NeighbourMinimum
from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.operators.graph import map_endpoints, to_undirected
from marketmesh.operators.skew import salted_join
from marketmesh.storage.scratch import save
from marketmesh.storage.tables import VersionedTable

_STEPS_PER_CONTRACTION = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)`` per endpoint of distinct ``(src, dst)`` edges.

    To include an isolated id, pass it as a self-loop.
    """
    graph = NumberedGraph.of(edges)
    members = save(graph.with_ids(_label_components(graph))).rows
    aggregations = [F.min("id").alias("component"), count("*").alias("component_size")]
    # Materialize so that the join, skewed by the giant component, is either broadcast or split.
    components = save(members.groupBy("group").agg(*aggregations)).rows
    return members.join(components, "group").drop("group")


def _label_components(graph: NumberedGraph, depth: int = 0) -> DataFrame:
    """Return ``(vertex, group)``, where vertices share a group if and only if they are connected.

    Each vertex gets a unique pseudorandom label and adopts the minimum label within a few hops,
    which resolves most of a small-world graph. Vertices with the same label are then contracted,
    and the much smaller graph is labelled recursively. Even a long path shrinks eightfold per level.
    """
    # Hashing a long is one-to-one, so labels cannot collide.
    initial_label = xxhash64(lit(depth), "vertex").alias("ticket")
    steps = [NeighbourMinimum("ticket")] * max(
        1, min(_STEPS_PER_CONTRACTION, graph.vertex_count)
    )
    with BlockedGraph(graph) as blocks:
        state = blocks.run(
            graph.vertices.select("vertex", initial_label), steps, "has_changed boolean"
        )
        checkpoint = blocks.keep(state, changes=count_if("has_changed"))

    labels = checkpoint.rows.select("vertex", "ticket")
    group = struct(lit(depth).alias("depth"), "ticket")
    if checkpoint.measures["changes"]:
        contracted = NumberedGraph.of(to_undirected(map_endpoints(graph.edges, labels)))
        if contracted.edge_count:
            merged = _label_components(contracted, depth + 1).toDF("ticket", "merged")
            labels = labels.join(merged, "ticket", "left")
            group = coalesce("merged", group)
    return labels.select("vertex", group.alias("group"))


class ComponentTable(VersionedTable):
    """A table of connected components, updated incrementally without reprocessing old edges.

    ``old_component`` is an id's component at build time, or null if the id was added later.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, "id string, old_component string, component string"
        )

    def build(self, edges: DataFrame) -> None:
        self.replace(
            connected_components(edges).withColumn("old_component", col("component"))
        )

    def update(self, edges: DataFrame) -> None:
        """Add edges between existing or new ids. This operation is idempotent.

        Each stored component is contracted to one vertex, so only the new edges are traversed.
        """
        members = self.read()
        for endpoint in ("src", "dst"):
            component_lookup = members.selectExpr(f"id AS {endpoint}", "component")
            joined = edges.join(component_lookup.hint("shuffle_hash"), endpoint, "left")
            edges = joined.withColumn(endpoint, coalesce("component", endpoint)).drop(
                "component"
            )
        merged = save(
            connected_components(edges.distinct()).select("id", "component")
        ).rows

        remapped = salted_join(
            members, merged.toDF("component", "merged"), ["component"], "left"
        )
        existing_members = remapped.withColumn(
            "component", coalesce("merged", "component")
        ).drop("merged")
        new_members = merged.join(members, "id", "left_anti")
        self.replace(
            existing_members.unionByName(new_members, allowMissingColumns=True)
        )

    def merges(self) -> DataFrame:
        """Return the table with ``merged_from``, the count of original components per component."""
        members = self.read()
        merged_from = count_if(col("id") == col("old_component")).alias("merged_from")
        counts = save(members.groupBy("component").agg(merged_from)).rows
        return members.join(counts, "component").select(*members.columns, "merged_from")
