"""Tests that graph algorithms have bounded shuffle volume and layout-independent results."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from marketmesh.algorithms import butterflies, communities, components, cores, ranking
from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.models import embeddings
from marketmesh.session import settings
from tests.compare import rows
from tests.costs import rows_shuffled

ACCOUNTS = PRODUCTS = 60
EDGES = ACCOUNTS * PRODUCTS


@pytest.fixture(scope="module")
def market(spark) -> NumberedGraph:
    """Build a complete bipartite graph with edges from accounts to products."""
    endpoints = f"id div {PRODUCTS} AS src", f"{ACCOUNTS} + id % {PRODUCTS} AS dst"
    return NumberedGraph.of(spark.range(EDGES, numPartitions=1).selectExpr(*endpoints))


@pytest.fixture(scope="module")
def chain(spark) -> NumberedGraph:
    """Build disjoint 40-edge paths that alternate between accounts and products."""
    position = "id + id div 40 * 2"
    endpoints = (
        f"({position} + 1) div 2 * 2 AS src",
        f"({position}) div 2 * 2 + 1 AS dst",
    )
    return NumberedGraph.of(spark.range(EDGES, numPartitions=1).selectExpr(*endpoints))


def test_extra_embedding_iterations_do_not_shuffle_every_vertex(spark, chain):
    vertices = chain.vertices.select("id", lit("user").alias("type"))

    def count_shuffled_rows(steps: int) -> int:
        return rows_shuffled(
            spark, lambda: embeddings.embed_vertices(vertices, chain, 4, steps)
        )

    assert count_shuffled_rows(4) - count_shuffled_rows(1) < EDGES / 10


def test_batching_dimensions_does_not_change_embeddings(
    spark, monkeypatch, tiny_pieces
):
    edges = [
        *((n, 20 + n % 3) for n in range(20)),
        *((7, n) for n in range(12)),
        (1, 21),
        (21, 1),
    ]
    graph = NumberedGraph.of(spark.createDataFrame(edges, "src long, dst long"))
    vertices = graph.vertices.select("id", lit("user").alias("type"))

    def embed(steps: int) -> np.ndarray:
        result = rows(embeddings.embed_vertices(vertices, graph, 5, steps))
        return np.array([vector for *_, vector in sorted(result)])

    adj_matrix = np.eye(23)
    for src, dst in edges:
        np.add.at(adj_matrix, ([src, dst], [dst, src]), 1)
    row_sums = adj_matrix.sum(axis=1, keepdims=True)
    means = np.linalg.matrix_power(adj_matrix / row_sums, 3) @ (
        embed(0) / np.sqrt(row_sums - 1)
    )
    monkeypatch.setattr(embeddings, "_PASS_VALUES", len(edges))
    assert embed(3) == pytest.approx(
        means / np.linalg.norm(means, axis=1)[:, None], abs=1e-6
    )


def test_k_core_peeling_does_not_shuffle_every_vertex_per_iteration(spark, chain):
    assert rows_shuffled(spark, lambda: cores.core_numbers(chain.edges)) < 12 * EDGES


def test_community_reassignment_shuffles_per_vertex_not_per_edge(spark, market):
    assert (
        rows_shuffled(spark, lambda: communities.detect_communities(market)) < 2 * EDGES
    )


def test_pagerank_does_not_shuffle_every_vertex_per_iteration(spark, chain):
    assert rows_shuffled(spark, lambda: ranking.pagerank(chain)) < 7 * EDGES


def test_hits_does_not_shuffle_every_vertex_per_iteration(spark, chain):
    assert rows_shuffled(spark, lambda: ranking.hubs_and_authorities(chain)) < 8 * EDGES


def test_connected_components_does_not_shuffle_every_vertex_per_iteration(spark, chain):
    assert (
        rows_shuffled(spark, lambda: components.connected_components(chain.edges))
        < 11 * EDGES
    )


def test_wedges_are_shuffled_once(spark):
    pairs = np.random.default_rng(0).integers(600, size=(9_000, 2)).astype(str).tolist()
    edges = spark.createDataFrame(pairs, "src string, dst string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_rows = rows_shuffled(
            spark, lambda: butterflies.butterfly_counts(edges).collect()
        )
    assert shuffled_rows < 24 * len(pairs)
