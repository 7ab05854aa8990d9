"""A cumulative graph stored as three tables: vertices by batch, edges by batch and a commit log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from marketmesh.functions.events import all_not_null
from marketmesh.operators.graph import (
    EDGE_COLUMNS,
    VERTEX_COLUMNS,
    combine_vertices_and_edges,
)
from marketmesh.sources.tables import read_in_splits, read_table

_LOOK_BACK_BATCHES = 8


@dataclass(frozen=True)
class StoredGraph:
    """A view of the stored graph that excludes uncommitted batches and rows with nulls."""

    raw_vertices: DataFrame
    raw_edges: DataFrame
    log: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> StoredGraph:
        vertices = read_in_splits(spark, data_dir, "stored_vertices")
        edges = read_in_splits(spark, data_dir, "stored_edges")
        return cls(
            vertices.withColumnsRenamed(
                {f"vertex_{name}": name for name in VERTEX_COLUMNS}
            ),
            edges.withColumnRenamed("edge_action", "action"),
            read_table(spark, data_dir, "graph_commits"),
        )

    def commits(self) -> DataFrame:
        """Return ``(batch_id, committed_at)`` for each committed batch."""
        return self.log.filter(all_not_null("committed_at")).select(
            "batch_id", "committed_at"
        )

    def next_batch_id(self) -> int:
        """Return an id greater than that of every logged batch, committed or not."""
        return self.log.agg(coalesce(F.max("batch_id") + 1, lit(0))).first()[0]

    def newest_batch_id(self) -> int | None:
        """Return the id of the latest committed batch with a valid row, or None.

        Searches the log with an exponentially growing lookback, so that older files are skipped.
        """
        commits_desc = self.commits().orderBy(desc("batch_id"))
        lookback = _LOOK_BACK_BATCHES
        while True:
            min_batch_id, commit_count = (
                commits_desc.limit(lookback).agg(F.min("batch_id"), count("*")).first()
            )
            recent_df = self.rows().filter(col("batch_id") >= lit(min_batch_id))
            (max_batch_id,) = recent_df.agg(F.max("batch_id")).first()
            if max_batch_id is not None or commit_count < lookback:
                return max_batch_id
            lookback *= _LOOK_BACK_BATCHES

    def vertex_rows(self) -> DataFrame:
        """Return valid vertex rows with ``batch_id`` and ``committed_at``, including duplicates."""
        return self._visible(self.raw_vertices, VERTEX_COLUMNS)

    def edge_rows(self) -> DataFrame:
        """Return valid edge rows with ``batch_id`` and ``committed_at``, including duplicates."""
        return self._visible(self.raw_edges, EDGE_COLUMNS)

    def rows(self) -> DataFrame:
        return combine_vertices_and_edges(self.vertex_rows(), self.edge_rows())

    def vertices(self) -> DataFrame:
        return self.vertex_rows().select(*VERTEX_COLUMNS).distinct()

    def edges(self) -> DataFrame:
        return self.edge_rows().select(*EDGE_COLUMNS).distinct()

    def graph(self) -> DataFrame:
        return combine_vertices_and_edges(self.vertices(), self.edges())

    def _visible(self, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        # No join hint: Spark broadcasts the log while it is small, and otherwise splits the skewed
        # partitions of large batches.
        return df.filter(all_not_null(*columns)).join(self.commits(), "batch_id")
