"""Tests for the vertex numbering and graph partitioning used by the iterative algorithms."""

from pyspark.sql.functions import spark_partition_id

from marketmesh.algorithms.adjacency import Adjacency
from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.session import SHUFFLE_PARTITIONS, settings
from tests.compare import assert_same_rows, rows

FIVE_PARTITIONS = {SHUFFLE_PARTITIONS: "5", "spark.sql.adaptive.enabled": "false"}


def test_numbering_preserves_id_order_across_partitions(spark):
    ids = ["", "B", "a", "é", "～", "😀", *(f"usr_{n}" for n in range(30))]
    edges = [*zip(ids, ids[1:]), ("a", "a"), ("B", "a")]
    with settings(spark, FIVE_PARTITIONS):
        graph = NumberedGraph.of(spark.createDataFrame(edges, "src string, dst string"))
    assert len(graph.vertices.inputFiles()) == 5
    assert rows(graph.vertices.orderBy("vertex").select("id")) == [
        (id,) for id in sorted(ids)
    ]
    assert_same_rows(
        rows(graph.with_ids(graph.with_ids(graph.edges, "src", "a"), "dst")), edges
    )


def test_hub_messages_are_balanced_across_partitions(spark, tiny_pieces):
    star = spark.range(1, 1001).selectExpr("id AS src", "0L AS dst")
    with settings(spark, FIVE_PARTITIONS), Adjacency(
        NumberedGraph.of(star)
    ) as adjacency:
        messages = adjacency.send(spark.range(1).toDF("vertex"))
        partition_sizes = [
            n for _, n in rows(messages.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 1001 and max(partition_sizes) < 300
