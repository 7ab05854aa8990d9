"""A graph with ids encoded as integers, which are far cheaper to shuffle, sort and compare."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.types import LongType

from marketmesh.operators.graph import map_endpoints, vertex_degrees
from marketmesh.storage.scratch import save


@dataclass(frozen=True)
class NumberedGraph:
    """Vertex and edge tables materialized in scratch storage for reuse across algorithms.

    ``vertices`` has each endpoint's original ``id``, its numeric id ``vertex`` and its degrees. By
    default numeric ids preserve the sort order of the original ids. ``edges`` has one row per edge,
    with numeric ``src`` and ``dst``.
    """

    vertices: DataFrame
    edges: DataFrame
    vertex_count: int
    edge_count: int
    top_degree: int

    @classmethod
    def of(cls, edges: DataFrame, by_degree: bool = False) -> NumberedGraph:
        """Assign a numeric id to each edge endpoint. Ids that are already longs keep their value.

        With ``by_degree``, all vertices are renumbered in order of degree and then id.
        """
        saved_edges = save(edges.select("src", "dst"))
        degrees = vertex_degrees(saved_edges.rows)
        max_degree = coalesce(F.max("degree"), lit(0))
        if edges.schema["src"].dataType == LongType() and not by_degree:
            vertices = save(degrees.withColumn("vertex", col("id")), top=max_degree)
            numbered_edges = saved_edges
        else:
            sort_columns = ["degree", "id"] if by_degree else ["id"]
            numbered_vertices = degrees.orderBy(sort_columns).withColumn(
                "vertex", monotonically_increasing_id()
            )
            vertices = save(numbered_vertices, top=max_degree)
            numbered_edges = save(
                map_endpoints(saved_edges.rows, vertices.rows.select("id", "vertex"))
            )
            saved_edges.discard()
        stats = vertices.count, numbered_edges.count, vertices.measures["top"]
        return cls(vertices.rows, numbered_edges.rows, *stats)

    def with_ids(
        self, df: DataFrame, vertex_column: str = "vertex", id_column: str = "id"
    ) -> DataFrame:
        """Replace the numeric ids in ``vertex_column`` with the original ids, as ``id_column``."""
        joined = df.join(
            self.vertices.select("vertex", "id").toDF(vertex_column, id_column),
            vertex_column,
        )
        return joined.select(
            *(id_column if column == vertex_column else column for column in df.columns)
        )
