"""Queries that produce data for the graph viewer."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmesh.algorithms.communities import detect_communities
from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.algorithms.paths import neighbourhoods
from marketmesh.analytics import graph_store, viewer
from marketmesh.operators.elements import element_json, flat_elements, flatten, nest
from marketmesh.operators.graph import (
    combine_vertices_and_edges,
    vertex_degrees_from_events,
    graph_edges,
    graph_vertices,
    top_sellers_by_degree,
    vertex_degrees,
)
from marketmesh.plans import sql
from marketmesh.sources.stored_graph import StoredGraph
from marketmesh.sources.tables import read_events
from marketmesh.storage.graphs import ViewerDocument
from marketmesh.storage.scratch import bound_task_size, save, create_scratch_folder

SNAPSHOT_HELD_SINCE = datetime(2026, 10, 17, tzinfo=timezone.utc)


def _elements_as_json(events: DataFrame, kind: str) -> DataFrame:
    elements = flat_elements(
        combine_vertices_and_edges(
            vertex_degrees_from_events(events), graph_edges(events)
        )
    )
    filtered_elements = bound_task_size(elements.filter(col("kind") == kind))
    return nest(filtered_elements).select(element_json().alias("element"))


def node_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every vertex as a JSON node for the viewer, labelled and sized by its degree."""
    return _elements_as_json(read_events(spark, data_dir), "node")


NODE_ELEMENTS_SQL = f"""
WITH {sql.ARCHIVE_GRAPH}
SELECT to_json({{data: {{id: id, label: label, size: size}}, classes: classes}})::VARCHAR AS element
FROM ({sql.elements()}) WHERE kind = 'node'
"""


def edge_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every edge as a JSON element for the viewer."""
    return _elements_as_json(read_events(spark, data_dir), "edge")


EDGE_ELEMENTS_SQL = f"""
WITH {sql.ARCHIVE_GRAPH}
SELECT to_json({{data: {{source: src, target: dst, action: action}}}})::VARCHAR AS element
FROM edges
"""


def viewer_patch(
    spark: SparkSession, data_dir: str, held_since: datetime = SNAPSHOT_HELD_SINCE
) -> DataFrame:
    """Return the elements added or resized since the viewer's snapshot at ``held_since``."""
    return graph_store.viewer_patch(StoredGraph.load(spark, data_dir), held_since)


VIEWER_PATCH_SQL = f"""
WITH {sql.STORE},
vertices AS (SELECT * FROM kept_vertices), edges AS (SELECT * FROM kept_edges), {sql.DEGREES},
added_nodes AS (SELECT * FROM nodes WHERE first_commit >= TIMESTAMP '2026-10-17'),
added_edges AS (SELECT * FROM edges WHERE first_commit >= TIMESTAMP '2026-10-17'),
resized_nodes AS (
    SELECT * FROM nodes WHERE first_commit < TIMESTAMP '2026-10-17'
        AND id IN (SELECT unnest([src, dst]) FROM added_edges)
)
SELECT kind, 'added' AS change, * EXCLUDE (kind) FROM ({sql.elements("added_nodes", "added_edges")})
UNION ALL
SELECT kind, 'resized', * EXCLUDE (kind) FROM ({sql.elements("resized_nodes")}) WHERE kind = 'node'
"""


def viewer_top_subgraph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the subgraph of the 100 highest-degree vertices per type as one viewer document."""
    events = read_events(spark, data_dir)
    document = ViewerDocument(
        spark, output_dir or create_scratch_folder(spark, "subgraph")
    )
    edges = save(graph_edges(events))
    document.publish(nest(viewer.top_subgraph(graph_vertices(events), edges.rows)))
    edges.discard()
    return flatten(document.elements())


VIEWER_TOP_SUBGRAPH_SQL = f"""
WITH {sql.ARCHIVE_GRAPH},
chosen AS (
    SELECT * FROM nodes
    QUALIFY row_number() OVER (PARTITION BY type ORDER BY degree DESC, id) <= 100
), among AS (
    SELECT * FROM edges WHERE src IN (SELECT id FROM chosen) AND dst IN (SELECT id FROM chosen)
)
{sql.elements("chosen", "among")}
"""


def viewer_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the edges within two hops of each of the top five sellers by degree."""
    events = read_events(spark, data_dir)
    edges = save(graph_edges(events)).rows
    return neighbourhoods(
        edges, top_sellers_by_degree(events, vertex_degrees(edges), 5)
    )


VIEWER_NEIGHBOURHOOD_SQL = f"""
WITH RECURSIVE {sql.ARCHIVE_GRAPH}, {sql.leading_sellers(5)},
arcs AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
walks(focus_id, id, hops) AS (
    SELECT id, id, 0 FROM leaders
    UNION SELECT focus_id, dst, hops + 1 FROM walks JOIN arcs ON src = id WHERE hops < 2
), near AS (SELECT focus_id, id, min(hops) AS hops FROM walks GROUP BY ALL)
SELECT tail.focus_id, src, dst, action, tail.hops AS src_hops, head.hops AS dst_hops
FROM edges JOIN near AS tail ON tail.id = src
    JOIN near AS head ON head.id = dst AND head.focus_id = tail.focus_id
"""


def viewer_overview(spark: SparkSession, data_dir: str, shown: int = 50) -> DataFrame:
    """Summarise the graph as its ``shown`` largest communities and the edges between them."""
    edges = save(graph_edges(read_events(spark, data_dir))).rows
    return viewer.community_overview(
        detect_communities(NumberedGraph.of(edges)), edges, shown
    )


def sample_viewer_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of up to 1,000 edges per action, with sampling weights."""
    return viewer.sample_edges(graph_edges(read_events(spark, data_dir)))
