"""Tests that hop reach sends few HyperLogLog registers but builds each vertex's full sketch."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    xxhash64,
)

from marketmesh.algorithms import adjacency, blocks, reach
from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.algorithms.paths import hop_reach
from marketmesh.session import SHUFFLE_PARTITIONS, settings
from tests.compare import rows
from tests.conftest import lower_skew_thresholds
from tests.costs import collect_stage_metrics


def make_graph(spark, edges) -> NumberedGraph:
    return NumberedGraph.of(
        spark.createDataFrame(pa.table(list(edges.T), ["src", "dst"]))
    )


def test_extra_hop_writes_fraction_of_sketch_per_edge(spark, monkeypatch):
    monkeypatch.setattr(adjacency, "MIN_PARTITION_ARCS", 1)
    users = np.arange(3_000).repeat(4)
    products = 3_001 + np.random.default_rng(0).integers(1_500, size=len(users))
    products[::8] = 3_000
    graph = make_graph(spark, np.column_stack([users, products]))

    def measure_bytes_written(hops: int) -> int:
        with settings(spark, {SHUFFLE_PARTITIONS: "4"}):
            stages = collect_stage_metrics(spark, lambda: hop_reach(graph, hops))
        return sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)

    assert measure_bytes_written(3) - measure_bytes_written(2) < len(users) * 2**10 / 8


@pytest.mark.parametrize("split_hubs", [False, True])
def test_reach_is_exact_when_small_and_matches_full_hll_otherwise(
    spark, monkeypatch, split_hubs
):
    if split_hubs:
        lower_skew_thresholds(monkeypatch)
    monkeypatch.setattr(blocks, "MAX_BLOCK_EDGES", 1_200)
    monkeypatch.setattr(reach, "_STRETCH_LINKS", 100)
    stars = [(n, 0) for n in range(300)] + [(1, n) for n in range(250, 400)]
    disconnected = [(700, n) for n in range(700, 708)] * 2 + [(708, 708)]
    edges = np.vstack(
        [stars, disconnected, np.random.default_rng(1).integers(700, size=(600, 2))]
    )
    ids, adj_matrix = np.unique(edges), np.eye(709)
    adj_matrix[edges[:, 0], edges[:, 1]] = adj_matrix[edges[:, 1], edges[:, 0]] = 1

    expected, lower_bound = [ids], 0
    for hops in (1, 2, 3):
        reachable = np.linalg.matrix_power(adj_matrix, hops)[ids] > 0
        pairs = spark.createDataFrame(
            pa.table(list(np.nonzero(reachable)), ["place", "id"])
        )
        sketch = hll_sketch_agg(xxhash64("id"), 10)
        merged = hll_union(sketch, sketch)
        hll_df = (
            pairs.groupBy("place")
            .agg(merged, hll_sketch_estimate(merged))
            .orderBy("place")
        )
        _, sketches, estimates = zip(*hll_df.collect())
        is_small = np.array(
            [np.count_nonzero(list(data[40:])) <= 96 for data in sketches]
        )
        exact = reachable.sum(axis=1)
        is_exact = is_small | (exact <= 96) | (hops == 1)
        expected.append(
            lower_bound := np.maximum(lower_bound, np.where(is_exact, exact, estimates))
        )
    assert 0 < is_exact.sum() < len(ids)
    assert sorted(rows(hop_reach(make_graph(spark, edges)))) == list(zip(*expected))
