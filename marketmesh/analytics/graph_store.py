"""Read, append to, compact and audit a graph that is stored in incremental batches."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    when,
)

from marketmesh.functions.events import sums
from marketmesh.operators.elements import flat_elements
from marketmesh.operators.graph import (
    EDGE_COLUMNS,
    GRAPH_COLUMNS,
    VERTEX_COLUMNS,
    combine_vertices_and_edges,
    build_graph,
    explode_endpoints,
    compute_graph_delta,
    is_edge,
    is_vertex,
    with_degrees,
)
from marketmesh.operators.ordering import with_running_aggregates
from marketmesh.session import scale_shuffle_partitions
from marketmesh.sources.stored_graph import StoredGraph
from marketmesh.storage.graphs import GraphTable
from marketmesh.storage.scratch import save, scratch_scope

_BATCHES_PER_BLOCK = 10_000


def latest_snapshot(stored: StoredGraph) -> DataFrame:
    """Return the stored graph with ``snapshot_batch``, the latest committed batch that added a row."""
    return stored.graph().withColumn(
        "snapshot_batch", lit(stored.newest_batch_id()).cast("long")
    )


def deduplicate_graph(stored: StoredGraph) -> DataFrame:
    """Deduplicate vertices and edges, recording each one's ``first_batch`` and number of ``copies``."""
    aggregates = [F.min("batch_id").alias("first_batch"), count("*").alias("copies")]
    return stored.rows().groupBy(*GRAPH_COLUMNS).agg(*aggregates)


def compact(stored: StoredGraph, path: str) -> GraphTable:
    """Publish the compacted graph at ``path``. Filter on ``first_batch <= N`` to read version N."""
    table = GraphTable(
        stored.log.sparkSession, path, "first_batch bigint", "copies bigint"
    )
    table.replace(deduplicate_graph(stored))
    return table


def rebuild(events: DataFrame, path: str) -> GraphTable:
    """Publish the graph of an event archive as a vertex table with degrees and an edge table.

    The two tables and their counts atomically replace any existing output at ``path``.
    """
    table = GraphTable(events.sparkSession, path, "degree bigint")
    with scratch_scope():
        graph = save(scale_shuffle_partitions(build_graph(events))).rows
        vertices = graph.filter(is_vertex()).select(*VERTEX_COLUMNS)
        edges = graph.filter(is_edge()).select(*EDGE_COLUMNS)
        table.replace(
            combine_vertices_and_edges(with_degrees(vertices, edges), edges),
            split_by=["kind"],
        )
    return table


def merge_events(events: DataFrame, stored: StoredGraph, additions: GraphTable) -> None:
    """Append one batch to ``additions`` with the vertices and edges not yet in it or in ``stored``."""
    existing = stored.rows().select(*GRAPH_COLUMNS).unionByName(additions.read())
    batch_id = max(stored.next_batch_id(), additions.latest().batch_id + 1)
    additions.append(
        scale_shuffle_partitions(compute_graph_delta(events, existing)), batch_id
    )


def counts_by_version(stored: StoredGraph) -> DataFrame:
    """Count the vertices and edges added by each committed batch, with running totals."""
    batch_counts = (
        deduplicate_graph(stored)
        .groupBy(col("first_batch").alias("batch_id"))
        .agg(count_if(is_vertex()), count_if(is_edge()))
        .toDF("batch_id", "new_vertices", "new_edges")
    )
    versions = (
        stored.commits()
        .select("batch_id")
        .join(batch_counts, "batch_id", "left")
        .fillna(0)
    )
    return with_running_aggregates(
        versions,
        [],
        block=floor(col("batch_id") / _BATCHES_PER_BLOCK),
        order=["batch_id"],
        vertex_count=(F.sum, col("new_vertices")),
        edge_count=(F.sum, col("new_edges")),
    )


def audit_graph(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per id and integrity violation that would break a viewer, or none if valid."""
    is_loop = col("src") == col("dst")
    is_target = col("end") == 1
    vertex_metrics = vertices.select(
        "id",
        lit(1).alias("vertex_count"),
        (col("type") == "product").cast("int").alias("products"),
    )
    edge_metrics = explode_endpoints(edges, "src", "dst").select(
        "id",
        (is_target | ~is_loop).cast("int").alias("edge_count"),
        is_target.cast("int").alias("incoming"),
        is_loop.cast("int").alias("loops"),
    )
    metric_columns = ("vertex_count", "products", "edge_count", "incoming", "loops")
    metrics = vertex_metrics.unionByName(edge_metrics, allowMissingColumns=True).fillna(
        0
    )
    has = {name: col(name) > 0 for name in metric_columns}
    findings = array(
        when(~has["vertex_count"], "missing_vertex"),
        when(~has["edge_count"], "isolated"),
        when(col("vertex_count") > 1, "ambiguous"),
        when(
            has["incoming"] & has["vertex_count"] & ~has["products"],
            "target_not_product",
        ),
        when(has["loops"], "self_loop"),
    )
    return (
        metrics.groupBy("id")
        .agg(*sums(*metric_columns))
        .select("id", explode(findings).alias("finding"), "vertex_count", "edge_count")
        .filter(col("finding").isNotNull())
    )


def viewer_patch(stored: StoredGraph, since: datetime) -> DataFrame:
    """Return flat elements ``added`` or ``resized`` by batches committed at or after ``since``."""
    is_added = (F.min("committed_at") >= lit(since)).alias("is_added")
    vertices = stored.vertex_rows().groupBy(*VERTEX_COLUMNS).agg(is_added)
    edges = stored.edge_rows().groupBy(*EDGE_COLUMNS).agg(is_added)
    degrees = (
        explode_endpoints(edges, "is_added")
        .groupBy("id")
        .agg(count("*").alias("degree"), bool_or("is_added").alias("has_grown"))
    )
    changed_vertices = (
        vertices.join(degrees, "id", "left")
        .filter(col("is_added") | col("has_grown"))
        .fillna(0, ["degree"])
    )
    change_type = when(col("is_added"), "added").otherwise("resized").alias("change")
    return flat_elements(
        combine_vertices_and_edges(changed_vertices, edges.filter("is_added")),
        change_type,
    )
