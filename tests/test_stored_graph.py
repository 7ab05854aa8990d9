from datetime import UTC, datetime

import pytest

from marketmesh.sources.stored_graph import StoredGraph

COMMITTED_AT = datetime(2026, 10, 5, tzinfo=UTC)


@pytest.mark.parametrize(
    "filled, newest", [([], None), ([0], 0), ([3, 40], 40), ([3, 69], 69)]
)
def test_newest_batch_id_skips_empty_batches(spark, filled, newest):
    commit_log = [*((batch_id, COMMITTED_AT) for batch_id in range(70)), (70, None)]
    edges = [("u", "p", "AIME", batch_id) for batch_id in [*filled, 70, 71]]
    vertices = [(None, "u", "user", 68)]
    tables = [
        (vertices, "id string, label string, type string, batch_id long"),
        (edges, "src string, dst string, action string, batch_id long"),
        (commit_log, "batch_id long, committed_at timestamp"),
    ]
    stored_graph = StoredGraph(
        *(spark.createDataFrame(*table).coalesce(1) for table in tables)
    )
    assert stored_graph.newest_batch_id() == newest
