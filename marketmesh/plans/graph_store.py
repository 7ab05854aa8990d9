"""Queries that read and maintain the graph written in batches by earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketmesh.analytics import graph_store
from marketmesh.operators.graph import with_degrees
from marketmesh.plans import sql
from marketmesh.sources.stored_graph import StoredGraph
from marketmesh.sources.tables import read_events
from marketmesh.storage.graphs import GraphTable
from marketmesh.storage.scratch import bound_task_size, create_scratch_folder

_COLUMNS = "kind, id, label, type, src, dst, action"


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest complete, non-empty graph snapshot, ignoring uncommitted batches."""
    return graph_store.latest_snapshot(StoredGraph.load(spark, data_dir))


READ_LATEST_SNAPSHOT_SQL = f"""
WITH {sql.STORE} SELECT {_COLUMNS}, max(last_batch) OVER () AS snapshot_batch FROM store
"""


def vertices_with_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add in-, out- and total degree to every stored vertex, including isolated vertices."""
    stored_graph = StoredGraph.load(spark, data_dir)
    return with_degrees(stored_graph.vertices(), stored_graph.edges())


VERTICES_WITH_DEGREE_SQL = f"""
WITH {sql.STORE}
SELECT id, label, type,
       (SELECT count(*) FROM kept_edges WHERE dst = id) AS in_degree,
       (SELECT count(*) FROM kept_edges WHERE src = id) AS out_degree,
       (SELECT count(*) FROM kept_edges WHERE dst = id)
           + (SELECT count(*) FROM kept_edges WHERE src = id) AS degree
FROM kept_vertices
"""


def merge_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Commit the archive's delta as one batch and return the merged graph with new rows flagged."""
    stored_graph = StoredGraph.load(spark, data_dir)
    additions = GraphTable(
        spark, output_dir or create_scratch_folder(spark, "additions")
    )
    graph_store.merge_events(read_events(spark, data_dir), stored_graph, additions)
    existing_graph = bound_task_size(stored_graph.graph()).withColumn(
        "is_new", lit(False)
    )
    return existing_graph.unionByName(additions.read().withColumn("is_new", lit(True)))


MERGE_GRAPH_SQL = f"""
WITH {sql.ARCHIVE_GRAPH}, {sql.STORE}
SELECT {_COLUMNS}, count(copies) = 0 AS is_new
FROM (SELECT * FROM store
      UNION ALL BY NAME SELECT 'vertex' AS kind, * FROM vertices
      UNION ALL BY NAME SELECT 'edge' AS kind, * FROM edges)
GROUP BY ALL
"""


def graph_counts_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new and cumulative vertex and edge counts for each committed batch."""
    return graph_store.counts_by_version(StoredGraph.load(spark, data_dir))


GRAPH_COUNTS_BY_VERSION_SQL = f"""
WITH {sql.STORE}
SELECT batch_id,
       (SELECT count(*) FROM kept_vertices WHERE first_batch = batch_id) AS new_vertices,
       (SELECT count(*) FROM kept_edges WHERE first_batch = batch_id) AS new_edges,
       (SELECT count(*) FROM kept_vertices WHERE first_batch <= batch_id) AS vertex_count,
       (SELECT count(*) FROM kept_edges WHERE first_batch <= batch_id) AS edge_count
FROM commits
"""


def compact_graph_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the store into one base snapshot, dropping duplicates and rows of failed batches."""
    stored_graph = StoredGraph.load(spark, data_dir)
    return graph_store.compact(
        stored_graph, output_dir or create_scratch_folder(spark, "compacted")
    ).read()


COMPACT_GRAPH_STORE_SQL = (
    f"WITH {sql.STORE} SELECT {_COLUMNS}, first_batch, copies FROM store"
)


def audit_graph_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling edges, isolated or ambiguous ids, self-loops and edges into non-products."""
    stored_graph = StoredGraph.load(spark, data_dir)
    return graph_store.audit_graph(stored_graph.vertices(), stored_graph.edges())


AUDIT_GRAPH_STORE_SQL = f"""
WITH {sql.STORE},
ends AS (SELECT DISTINCT unnest([src, dst]) AS id, src, dst, action FROM kept_edges),
findings AS (
    SELECT id, 'missing_vertex' AS finding FROM ends ANTI JOIN kept_vertices USING (id)
    UNION SELECT id, 'isolated' FROM kept_vertices ANTI JOIN ends USING (id)
    UNION SELECT id, 'ambiguous' FROM kept_vertices GROUP BY id HAVING count(*) > 1
    UNION SELECT id, 'target_not_product' FROM kept_vertices
          WHERE id IN (SELECT dst FROM kept_edges) GROUP BY id HAVING bool_and(type <> 'product')
    UNION SELECT src, 'self_loop' FROM kept_edges WHERE src = dst
)
SELECT id, finding,
       (SELECT count(*) FROM kept_vertices WHERE kept_vertices.id = findings.id) AS vertex_count,
       (SELECT count(*) FROM ends WHERE ends.id = findings.id) AS edge_count
FROM findings
"""
