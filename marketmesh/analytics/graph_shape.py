"""Reports on the structure and growth of the graph built from an event archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc

from marketmesh.functions.events import all_not_null
from marketmesh.functions.time import HOUR, period_number, period_start, utc_date
from marketmesh.operators.graph import (
    EDGE_COLUMNS,
    MENTION_COLUMNS,
    edge_mentions,
    vertex_degrees_from_events,
    graph_mentions,
    mentions_to_graph,
    is_edge,
)
from marketmesh.operators.ordering import top_per_group
from marketmesh.schema import ROLES, WINDOW_SECONDS


def weighted_edges(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return each edge's occurrence count, first and last event time, and active window count."""
    return (
        edge_mentions(events, "event_time")
        .groupBy(*EDGE_COLUMNS)
        .agg(
            count("*").alias("weight"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count_distinct(period_number("event_time", window_seconds)).alias(
                "active_windows"
            ),
        )
    )


def degree_distribution(events: DataFrame) -> DataFrame:
    """Return the vertex count per type and degree, and the type's share with at least that degree.

    The window runs over the histogram, which is small: a graph of m edges has at most about
    2 * sqrt(m) distinct degrees.
    """
    vertices = vertex_degrees_from_events(events)
    histogram = vertices.groupBy("type", "degree").agg(count("*").alias("vertex_count"))
    type_window = Window.partitionBy("type")
    cumulative_count = F.sum("vertex_count").over(type_window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_count / F.sum("vertex_count").over(type_window)
    )


def daily_growth(events: DataFrame) -> DataFrame:
    """Count the vertices and edges first seen on each event date, with running totals."""
    dated_events = events.filter(all_not_null("event_time")).withColumn(
        "event_date", utc_date("event_time")
    )
    # Add a placeholder vertex with no role per date, so dates with nothing new still get a row.
    date_placeholder = ("string(event_date)", "NULL", "'date'")
    first_seen = mentions_to_graph(
        graph_mentions(dated_events, "event_date", also=[date_placeholder])
        .groupBy(*MENTION_COLUMNS)
        .agg(F.min("event_date").alias("event_date"))
    )
    daily_counts = first_seen.groupBy("event_date").agg(
        *(count_if(col("type") == role).alias(f"new_{role}s") for role in ROLES),
        count_if(is_edge()).alias("new_edges"),
    )
    # One row per calendar date is left, so an unpartitioned window is safe.
    running_window = Window.orderBy("event_date")
    new_vertices = sum(col(f"new_{role}s") for role in ROLES)
    return daily_counts.withColumns(
        {
            "vertex_count": F.sum(new_vertices).over(running_window),
            "edge_count": F.sum("new_edges").over(running_window),
        }
    )


def hourly_leaders(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` vertices by degree per hour and type, using only that hour's events."""
    timestamped_events = events.filter(all_not_null("event_time"))
    hourly_events = timestamped_events.withColumn(
        "hour_start", period_start("event_time", HOUR)
    )
    vertices = vertex_degrees_from_events(hourly_events, within=["hour_start"])
    top_vertices = top_per_group(
        vertices, ["hour_start", "type"], [desc("degree"), "id"], top_n
    )
    return top_vertices.select("hour_start", "type", "rank", "id", "degree")
