"""The interaction graph: users and sellers pointing at products.

A *vertex* is ``(id, label, type)`` and an *edge* is ``(src, dst, action)``. A *graph* is one table
of both, told apart by ``kind``, with the other kind's columns null, so that the two are always
written and committed together. A *mention* is one occurrence of a vertex or edge in an event.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    desc_nulls_last,
    expr,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from marketmesh.functions.events import all_not_null
from marketmesh.schema import OFFER, ROLES

VERTEX_COLUMNS = ("id", "label", "type")
EDGE_COLUMNS = ("src", "dst", "action")
GRAPH_COLUMNS = ("kind", *VERTEX_COLUMNS, *EDGE_COLUMNS)
GRAPH_SCHEMA = ", ".join(f"{name} string" for name in GRAPH_COLUMNS)
GRAPH_INPUT_COLUMNS = (*ROLES.values(), "action_type")

# A mention of either kind: an edge as it is, or a vertex as its id, null and its type.
MENTION_COLUMNS = ("first", "second", "tag")

_INTERACTION_EDGE_EXPRS = ("user_id", "product_id", "action_type")
_OFFER_EDGE_EXPRS = ("seller_id", "product_id", f"'{OFFER}'")


def is_vertex() -> Column:
    return col("kind") == "vertex"


def is_edge() -> Column:
    return col("kind") == "edge"


def _explode_events(
    events: DataFrame,
    parts: Sequence[Sequence[str]],
    columns: Sequence[str],
    carry: Sequence[Column | str],
) -> DataFrame:
    """One row per event and part, from a single scan. A part has one SQL expression per column."""
    values = ", ".join(value for part in parts for value in part)
    return events.select(*carry, expr(f"stack({len(parts)}, {values})").alias(*columns))


def edge_mentions(events: DataFrame, *carry: Column | str) -> DataFrame:
    """The user's edge and the seller's edge of each event. An edge with a null is skipped."""
    return _explode_events(
        events, [_INTERACTION_EDGE_EXPRS, _OFFER_EDGE_EXPRS], EDGE_COLUMNS, carry
    ).filter(all_not_null(*EDGE_COLUMNS))


def interaction_edges(events: DataFrame) -> DataFrame:
    """One user-to-product edge per event, labelled with the event's action."""
    return _explode_events(events, [_INTERACTION_EDGE_EXPRS], EDGE_COLUMNS, ()).filter(
        all_not_null(*EDGE_COLUMNS)
    )


def offer_edges(events: DataFrame) -> DataFrame:
    """One seller-to-product edge per event, whatever the event's action."""
    return _explode_events(events, [_OFFER_EDGE_EXPRS], EDGE_COLUMNS, ()).filter(
        all_not_null(*EDGE_COLUMNS)
    )


def graph_mentions(
    events: DataFrame, *carry: Column | str, also: Sequence[Sequence[str]] = ()
) -> DataFrame:
    """Vertex and edge mentions in one table, kept narrow for shuffles and streaming state.

    ``also`` lists further mentions to take from each event, as three SQL expressions each.
    """
    vertices = [(column, "NULL", f"'{role}'") for role, column in ROLES.items()]
    edges = [
        (src, dst, f"nvl2({dst}, {tag}, NULL)")
        for src, dst, tag in (_INTERACTION_EDGE_EXPRS, _OFFER_EDGE_EXPRS)
    ]
    mentions = _explode_events(
        events, [*vertices, *edges, *also], MENTION_COLUMNS, carry
    )
    return mentions.filter(all_not_null("first", "tag"))


def mentions_to_graph(mentions: DataFrame) -> DataFrame:
    """Mentions with the columns of a graph. Further columns are kept."""
    vertex = zip(VERTEX_COLUMNS, ("first", "first", "tag"))
    return mentions.selectExpr(
        "nvl2(second, 'edge', 'vertex') AS kind",
        *(f"nvl2(second, NULL, {value}) AS {name}" for name, value in vertex),
        *(
            f"nvl2(second, {value}, NULL) AS {name}"
            for name, value in zip(EDGE_COLUMNS, MENTION_COLUMNS)
        ),
        *(name for name in mentions.columns if name not in MENTION_COLUMNS),
    )


def graph_vertices(events: DataFrame, roles: Sequence[str] = tuple(ROLES)) -> DataFrame:
    """Distinct vertices of the given types. An id that plays two roles is two vertices."""
    parts = [(ROLES[role], f"'{role}'") for role in roles]
    mentions = _explode_events(events, parts, ("id", "type"), ()).filter(
        all_not_null("id")
    )
    return mentions.distinct().withColumn("label", col("id")).select(*VERTEX_COLUMNS)


def graph_edges(events: DataFrame) -> DataFrame:
    """Distinct edges. Different actions on one pair are different edges."""
    return edge_mentions(events).distinct()


def build_graph(events: DataFrame) -> DataFrame:
    """The graph of the events, in one scan and one shuffle."""
    return mentions_to_graph(graph_mentions(events).distinct())


def combine_vertices_and_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Stack vertices and edges into one table. Further columns of either are kept."""
    graph = vertices.withColumn("kind", lit("vertex")).unionByName(
        edges.withColumn("kind", lit("edge")), allowMissingColumns=True
    )
    return graph.select(
        *GRAPH_COLUMNS, *(name for name in graph.columns if name not in GRAPH_COLUMNS)
    )


def graph_union(graph: DataFrame, other: DataFrame) -> DataFrame:
    """Set union of two graphs. Neither order nor repetition matters."""
    return graph.unionByName(other).distinct()


def compute_graph_delta(events: DataFrame, known: DataFrame) -> DataFrame:
    """The part of the events' graph that a ``known`` graph, which may hold repeats, lacks.

    One aggregate does it, so copies are combined before the only shuffle.
    """
    # Events label a vertex with its id, so one with another label cannot match.
    old = known.filter("label <=> id").selectExpr(
        "coalesce(src, id)", "dst", "coalesce(action, type)", "true"
    )
    flagged = graph_mentions(events).withColumn("is_known", lit(False)).union(old)
    distinct = flagged.groupBy(*MENTION_COLUMNS).agg(
        bool_or("is_known").alias("is_known")
    )
    return mentions_to_graph(distinct.filter("NOT is_known").drop("is_known"))


def graph_count_aggregates() -> dict[str, Column]:
    """The aggregates ``vertex_count`` and ``edge_count`` of a graph."""
    return {"vertex_count": count_if(is_vertex()), "edge_count": count_if(is_edge())}


def graph_counts(graph: DataFrame) -> DataFrame:
    return graph.agg(
        *(count.alias(name) for name, count in graph_count_aggregates().items())
    )


def graph_links(graph: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` of the edges, and every vertex as a link to itself."""
    return graph.selectExpr(
        "coalesce(src, id) AS src", "coalesce(dst, id) AS dst"
    ).distinct()


def to_undirected(edges: DataFrame) -> DataFrame:
    """Each pair of different, linked ids once, as ``src < dst``."""
    pairs = edges.select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )
    return pairs.filter(col("src") != col("dst")).distinct()


def map_endpoints(edges: DataFrame, replacements: DataFrame) -> DataFrame:
    """The edges with both ends looked up in a two-column table that covers them all.

    Both inputs should be read from files, so that adaptive execution can split the joins on a hub.
    The table has each id once, so a task's share of it is hashed and the edges are never sorted.
    """
    columns = [
        f"new_{name}" if name in ("src", "dst") else name for name in edges.columns
    ]
    joined = edges.join(replacements.toDF("src", "new_src").hint("shuffle_hash"), "src")
    joined = joined.join(
        replacements.toDF("dst", "new_dst").hint("shuffle_hash"), "dst"
    )
    return joined.select(*columns).toDF(*edges.columns)


def explode_endpoints(edges: DataFrame, *carry: Column | str) -> DataFrame:
    """Two rows per edge: the ``id`` at each ``end``, 0 for the source and 1 for the target."""
    return edges.select(*carry, posexplode(array("src", "dst")).alias("end", "id"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``in_degree``, ``out_degree`` and ``degree`` of each id with an edge. A self-loop adds 2.

    Degrees are counted per task before the shuffle, so a hub costs no more than any other id.
    """
    return (
        explode_endpoints(edges)
        .groupBy("id")
        .agg(
            count_if(col("end") == 1).alias("in_degree"),
            count_if(col("end") == 0).alias("out_degree"),
            F.count("*").alias("degree"),
        )
    )


def with_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices with the degrees of their id, which are 0 for a vertex without edges."""
    joined = vertices.join(vertex_degrees(edges), "id", "left")
    return joined.fillna(0, ["in_degree", "out_degree", "degree"])


def vertex_degrees_from_events(
    events: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """The vertices of the events with their ``degree``, from one scan and without a join.

    ``within`` names columns whose every value has a graph of its own.
    """
    parts = [("first", "nvl2(second, NULL, tag)"), ("second", "NULL")]
    ends = _explode_events(
        graph_mentions(events, *within).distinct(), parts, ("id", "role"), within
    )
    played = (when(bool_or(col("role") == role), role) for role in ROLES)
    return (
        ends.filter(all_not_null("id"))
        .groupBy(*within, "id")
        .agg(array(*played).alias("roles"), count_if(isnull("role")).alias("degree"))
        .selectExpr(*within, "id", "id AS label", "explode(roles) AS type", "degree")
        .filter(all_not_null("type"))
    )


def top_sellers_by_degree(
    events: DataFrame, degrees: DataFrame, count: int
) -> DataFrame:
    """The ``id`` of the ``count`` sellers of highest ``degree``. Ties go to the smaller id."""
    sellers = graph_vertices(events, ["seller"]).join(degrees, "id", "left")
    return sellers.orderBy(desc_nulls_last("degree"), "id").limit(count).select("id")
