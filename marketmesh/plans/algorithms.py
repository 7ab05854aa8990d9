"""Graph algorithms over the event archive. An id with two roles is treated as one vertex here."""

from pyspark.sql import DataFrame, SparkSession

from marketmesh.algorithms import (
    butterflies,
    communities,
    components,
    cores,
    paths,
    ranking,
)
from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.operators.graph import (
    edge_mentions,
    graph_edges,
    graph_links,
    graph_mentions,
    mentions_to_graph,
    top_sellers_by_degree,
)
from marketmesh.sources.stored_graph import StoredGraph
from marketmesh.sources.tables import read_events
from marketmesh.storage.scratch import create_scratch_folder


def _read_numbered_graph(spark: SparkSession, data_dir: str) -> NumberedGraph:
    return NumberedGraph.of(graph_edges(read_events(spark, data_dir)))


def _read_graph_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_links(mentions_to_graph(graph_mentions(read_events(spark, data_dir))))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components, separating the main market from disconnected subgraphs."""
    return components.connected_components(_read_graph_links(spark, data_dir))


def incremental_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the stored graph's components, update them from the archive, and return the merges."""
    table = components.ComponentTable(
        spark, output_dir or create_scratch_folder(spark, "components")
    )
    if not table.exists():
        table.build(graph_links(StoredGraph.load(spark, data_dir).rows()))
    table.update(_read_graph_links(spark, data_dir))
    return table.merges()


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for users, products and sellers, each score within 1% of the exact value."""
    return ranking.pagerank(_read_numbered_graph(spark, data_dir))


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank from the highest-degree seller to find its likely audience."""
    graph = _read_numbered_graph(spark, data_dir)
    top_seller = top_sellers_by_degree(
        read_events(spark, data_dir), graph.vertices, 1
    ).first()
    return ranking.personalized_pagerank(
        graph, None if top_seller is None else top_seller["id"]
    )


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS authority scores for products and hub scores for users and sellers."""
    return ranking.hubs_and_authorities(_read_numbered_graph(spark, data_dir))


def graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities whose members mostly interact with each other."""
    return communities.detect_communities(_read_numbered_graph(spark, data_dir))


def hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shortest paths from the three highest-degree sellers to every reachable vertex."""
    graph = _read_numbered_graph(spark, data_dir)
    top_sellers = top_sellers_by_degree(
        read_events(spark, data_dir), graph.vertices, 3
    ).collect()
    return paths.shortest_paths(graph, [seller["id"] for seller in top_sellers])


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core number of each id, for use in pruning the graph."""
    return cores.core_numbers(edge_mentions(read_events(spark, data_dir)))


def butterfly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the butterflies (two accounts linked to the same two products) at each vertex."""
    return butterflies.butterfly_counts(edge_mentions(read_events(spark, data_dir)))


def approx_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids within one hop of each id, and estimate the counts for two and three hops."""
    return paths.hop_reach(_read_numbered_graph(spark, data_dir))
