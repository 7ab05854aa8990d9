"""Queries for the event archive's graph: vertices, edges and structural statistics."""

from pyspark.sql import DataFrame, SparkSession

from marketmesh.analytics import graph_shape, graph_store
from marketmesh.operators import graph
from marketmesh.plans import sql
from marketmesh.sources.tables import read_events
from marketmesh.storage.scratch import bound_task_size, create_scratch_folder


def backfill_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the whole graph in one batch run: every vertex with its degree, and every edge."""
    output_path = output_dir or create_scratch_folder(spark, "graph")
    table = graph_store.rebuild(read_events(spark, data_dir), output_path)
    return table.read().select(
        "kind", "id", "type", "label", "degree", *graph.EDGE_COLUMNS
    )


BACKFILL_GRAPH_SQL = f"""
WITH {sql.ARCHIVE_GRAPH}
SELECT 'vertex' AS kind, id, type, label, degree FROM nodes
UNION ALL BY NAME SELECT 'edge' AS kind, * FROM edges
"""


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct vertices and edges as one table, from a single scan of the archive."""
    return bound_task_size(graph.build_graph(read_events(spark, data_dir)))


BUILD_GRAPH_SQL = f"""
WITH {sql.ARCHIVE_GRAPH}
SELECT 'vertex' AS kind, * FROM vertices UNION ALL BY NAME SELECT 'edge' AS kind, * FROM edges
"""


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct users, products and sellers as typed vertices."""
    return graph.graph_vertices(read_events(spark, data_dir))


GRAPH_VERTICES_SQL = f"WITH {sql.ARCHIVE_GRAPH} SELECT * FROM vertices"


def user_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct users as vertices."""
    return graph.graph_vertices(read_events(spark, data_dir), ["user"])


USER_VERTICES_SQL = f"{GRAPH_VERTICES_SQL} WHERE type = 'user'"


def product_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct products as vertices."""
    return graph.graph_vertices(read_events(spark, data_dir), ["product"])


PRODUCT_VERTICES_SQL = f"{GRAPH_VERTICES_SQL} WHERE type = 'product'"


def seller_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct sellers as vertices."""
    return graph.graph_vertices(read_events(spark, data_dir), ["seller"])


SELLER_VERTICES_SQL = f"{GRAPH_VERTICES_SQL} WHERE type = 'seller'"


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct user-to-product and seller-to-product edges."""
    return graph.graph_edges(read_events(spark, data_dir))


GRAPH_EDGES_SQL = f"WITH {sql.ARCHIVE_GRAPH} SELECT * FROM edges"


def interaction_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event to a user-to-product edge labelled with its action, keeping duplicates."""
    return graph.interaction_edges(read_events(spark, data_dir))


INTERACTION_EDGES_SQL = """
SELECT user_id AS src, product_id AS dst, action_type AS action FROM interactions
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND action_type IS NOT NULL
"""


def offer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event to a seller-to-product offer edge, keeping duplicates."""
    return graph.offer_edges(read_events(spark, data_dir))


OFFER_EDGES_SQL = """
SELECT seller_id AS src, product_id AS dst, 'PROPOSE' AS action FROM interactions
WHERE seller_id IS NOT NULL AND product_id IS NOT NULL
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-, out- and total degree of each id over the distinct edges."""
    return graph.vertex_degrees(graph_edges(spark, data_dir))


VERTEX_DEGREES_SQL = f"WITH {sql.ARCHIVE_GRAPH} SELECT * FROM degrees"


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and edges of the archive's graph."""
    return bound_task_size(
        graph.graph_counts(graph.build_graph(read_events(spark, data_dir)))
    )


GRAPH_COUNTS_SQL = f"""
WITH {sql.ARCHIVE_GRAPH}
SELECT (SELECT count(*) FROM vertices) AS vertex_count, (SELECT count(*) FROM edges) AS edge_count
"""


def weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's occurrence count, first and last event time and active window count."""
    return graph_shape.weighted_edges(read_events(spark, data_dir))


WEIGHTED_EDGES_SQL = f"""
WITH {sql.ARCHIVE_GRAPH}
SELECT src, dst, action, count(*) AS weight, min(event_time) AS first_seen,
       max(event_time) AS last_seen, count(DISTINCT {sql.WINDOW_START}) AS active_windows
FROM edge_mentions GROUP BY ALL
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution for each vertex type."""
    return bound_task_size(
        graph_shape.degree_distribution(read_events(spark, data_dir))
    )


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.ARCHIVE_GRAPH}
SELECT type, degree, count(*) AS vertex_count,
       sum(count(*)) OVER (PARTITION BY type ORDER BY degree DESC)
           / sum(count(*)) OVER (PARTITION BY type) AS share_at_least
FROM nodes GROUP BY type, degree
"""


def graph_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and cumulative vertices and edges by event date, regardless of arrival time."""
    return bound_task_size(graph_shape.daily_growth(read_events(spark, data_dir)))


GRAPH_GROWTH_DAILY_SQL = f"""
WITH {sql.ARCHIVE_GRAPH},
births AS (
    SELECT type, min(event_time)::DATE AS event_date FROM vertex_mentions GROUP BY id, type
    UNION ALL SELECT 'edge', min(event_time)::DATE FROM edge_mentions GROUP BY src, dst, action
    UNION ALL SELECT NULL, event_time::DATE FROM ev
), days AS (
    SELECT event_date, count(*) FILTER (type = 'user') AS new_users,
           count(*) FILTER (type = 'product') AS new_products,
           count(*) FILTER (type = 'seller') AS new_sellers,
           count(*) FILTER (type = 'edge') AS new_edges
    FROM births WHERE event_date IS NOT NULL GROUP BY 1
)
SELECT *,
       (sum(new_users + new_products + new_sellers) OVER so_far)::BIGINT AS vertex_count,
       (sum(new_edges) OVER so_far)::BIGINT AS edge_count
FROM days WINDOW so_far AS (ORDER BY event_date)
"""


def hourly_degree_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten users, products and sellers by degree in the graph of each UTC hour."""
    return bound_task_size(graph_shape.hourly_leaders(read_events(spark, data_dir)))


HOURLY_DEGREE_LEADERS_SQL = f"""
WITH {sql.ARCHIVE_GRAPH},
hour_vertices AS (
    SELECT DISTINCT date_trunc('hour', event_time) AS hour_start, id, type
    FROM vertex_mentions WHERE event_time IS NOT NULL
), hour_edges AS (
    SELECT DISTINCT date_trunc('hour', event_time) AS hour_start, src, dst, action
    FROM edge_mentions
), hour_degrees AS (
    SELECT hour_start, id, count(*) AS edge_ends
    FROM (SELECT hour_start, unnest([src, dst]) AS id FROM hour_edges) GROUP BY ALL
)
SELECT hour_start, type,
       (row_number() OVER (
           PARTITION BY hour_start, type ORDER BY edge_ends DESC NULLS LAST, id))::INT AS rank,
       id, coalesce(edge_ends, 0) AS degree
FROM hour_vertices LEFT JOIN hour_degrees USING (hour_start, id)
QUALIFY rank <= 10
"""
