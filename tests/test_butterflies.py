"""Tests for butterfly counts: correctness on edge-case graphs and read amplification."""

import numpy as np
import pytest

from marketmesh.algorithms.butterflies import butterfly_counts
from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.catalogue import build_catalogue
from marketmesh.operators import skew
from marketmesh.session import settings
from tests import brute_force
from tests.compare import assert_same_rows, rows
from tests.conftest import lower_skew_thresholds
from tests.costs import rows_read
from tests.made_up import event, write_tables

EDGE_SCHEMA = "src string, dst string"
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
COMPLETE_BIPARTITE_EDGES = [
    (f"a{account}", f"p{product}") for account in range(40) for product in range(40)
]


@pytest.fixture(params=["whole", "split"])
def any_layout(request, monkeypatch):
    if request.param == "split":
        lower_skew_thresholds(monkeypatch)


def reads_per_link(spark, edge_pairs) -> float:
    edges = spark.createDataFrame(edge_pairs, EDGE_SCHEMA)
    with settings(spark, NO_BROADCASTS):
        return rows_read(spark, lambda: butterfly_counts(edges).collect()) / len(
            edge_pairs
        )


def test_reads_per_edge_are_bounded(spark):
    assert reads_per_link(spark, COMPLETE_BIPARTITE_EDGES) < 7


@pytest.mark.parametrize(("hubs", "most"), [(1, 7), (2, 9)])
def test_hubs_add_at_most_one_pass_over_non_hub_edges(spark, monkeypatch, hubs, most):
    monkeypatch.setattr(skew, "PIECE_ROWS", 45)
    hub_edges = [
        (f"a{account}", f"hub{hub}") for account in range(50) for hub in range(hubs)
    ]
    assert reads_per_link(spark, COMPLETE_BIPARTITE_EDGES + hub_edges) < most


@pytest.mark.parametrize("kind", ["string", "long"])
def test_numbering_by_degree_breaks_ties_by_id(spark, kind):
    edges = spark.createDataFrame(
        [(1, 2), (1, 3), (1, 4), (2, 3)], "src long, dst long"
    )
    edges = edges.selectExpr(f"cast(src AS {kind})", f"cast(dst AS {kind})")
    vertices = NumberedGraph.of(edges, by_degree=True).vertices.orderBy("vertex")
    assert [int(row["id"]) for row in vertices.collect()] == [4, 2, 3, 1]


def test_handles_null_endpoints_duplicates_and_ids_on_both_sides(spark, any_layout):
    butterfly = [("a", "a"), ("a", ""), ("", "a"), ("", "")]
    null_edges = [("a", None), (None, ""), ("lone", None), (None, None)]
    edges = spark.createDataFrame(
        [*butterfly, *butterfly, ("leaf", "a"), *null_edges], EDGE_SCHEMA
    )
    # An edge with a null endpoint adds to the other endpoint's degree but forms no butterfly.
    expected = [
        ("a", "account", 3, 1, 2, 1.0),
        ("", "account", 2, 1, 4, 0.5),
        ("leaf", "account", 1, 0, 3, 0.0),
        ("a", "product", 3, 1, 4, 0.5),
        ("", "product", 3, 1, 4, 0.5),
    ]
    assert_same_rows(rows(butterfly_counts(edges)), expected)


def test_handles_single_edge_and_empty_graph(spark):
    edges = spark.createDataFrame([("a", "p")], EDGE_SCHEMA)
    expected = [("a", "account", 1, 0, 0, None), ("p", "product", 1, 0, 0, None)]
    assert_same_rows(rows(butterfly_counts(edges)), expected)
    assert rows(butterfly_counts(edges.limit(0))) == []


def test_handles_hubs_on_both_sides(spark, tmp_path, any_layout):
    pairs = np.random.default_rng(0).geometric(0.08, size=(400, 2))
    events = [event(0, f"usr_{user}", f"prod_{product}") for user, product in pairs]
    data_dir = write_tables(tmp_path, interactions=events)
    result = build_catalogue()["butterfly_counts"].run(spark, data_dir)
    brute_force.butterfly_counts(rows(result), data_dir)
