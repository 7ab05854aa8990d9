"""Subgraphs, summaries and samples of a large graph for visualization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from marketmesh.operators.elements import flat_elements
from marketmesh.operators.graph import (
    EDGE_COLUMNS,
    combine_vertices_and_edges,
    map_endpoints,
    with_degrees,
)
from marketmesh.operators.ordering import top_per_group
from marketmesh.storage.scratch import save

_SAMPLE_SALTS = 256


def top_subgraph(
    vertices: DataFrame, edges: DataFrame, per_type: int = 100
) -> DataFrame:
    """Return flat elements for the subgraph induced by the highest-degree vertices of each type."""
    order = [desc("degree"), "id"]
    ranked = top_per_group(with_degrees(vertices, edges), ["type"], order, per_type)
    top_vertices = save(ranked).rows
    # Safe to broadcast: at most ``per_type`` ids for each of the three vertex types.
    vertex_ids = broadcast(top_vertices.select("id"))
    for endpoint in ("src", "dst"):
        edges = edges.join(vertex_ids, col(endpoint) == col("id"), "left_semi")
    return flat_elements(combine_vertices_and_edges(top_vertices, edges))


def community_overview(
    members: DataFrame, edges: DataFrame, max_communities: int = 50
) -> DataFrame:
    """Collapse each of the largest communities into one node, and all others into one extra node.

    ``members`` has the ``id``, ``degree`` and ``community`` of every edge endpoint. A node's ``hub``
    is its highest-degree member; the extra node has a null id. ``weight`` counts the vertices or
    edges that a row represents, so the whole graph is accounted for.
    """
    sizes = members.groupBy("community").count()
    top_communities = sizes.orderBy(desc("count"), "community").limit(max_communities)
    node_lookup = broadcast(
        top_communities.selectExpr("community", "community AS node")
    )
    assignments = save(
        members.join(node_lookup, "community", "left").select("id", "degree", "node")
    ).rows

    weight = count("*").alias("weight")
    hub = F.min(struct(-col("degree"), "id"))["id"].alias("hub")
    nodes = assignments.groupBy("node").agg(hub, weight)
    links = (
        map_endpoints(edges, assignments.select("id", "node"))
        .groupBy(*EDGE_COLUMNS)
        .agg(weight)
    )
    return nodes.selectExpr(
        "'node' AS kind", "weight", "node AS id", "hub"
    ).unionByName(
        links.selectExpr(
            "'edge' AS kind", "weight", "src AS source", "dst AS target", "action"
        ),
        allowMissingColumns=True,
    )


def sample_edges(edges: DataFrame, per_action: int = 1_000, seed: int = 0) -> DataFrame:
    """Return a uniform sample of distinct edges, stratified by action, with a sampling ``weight``.

    The edges with the smallest hashes are selected, so the sample is deterministic for a given edge
    set and seed. Selecting per salt first keeps the final step small regardless of the task count.
    """
    hashed = edges.withColumn("ticket", xxhash64(lit(seed), *EDGE_COLUMNS))
    order = ["ticket", "src", "dst"]
    salted = hashed.withColumn("salt", pmod("ticket", lit(_SAMPLE_SALTS)))
    candidates = top_per_group(salted, ["action", "salt"], order, per_action)
    sampled = top_per_group(candidates, ["action"], order, per_action)
    weight = col("count") / least("count", lit(per_action))
    edge_counts = edges.groupBy("action").count()
    return sampled.join(edge_counts, "action").select(
        *EDGE_COLUMNS, weight.alias("weight")
    )
