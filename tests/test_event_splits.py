"""Tests that event archive input splits are capped in size, regardless of the session config."""

import pyarrow.parquet as pq
import pytest

from marketmesh.catalogue import build_catalogue
from marketmesh.session import SPLIT_BYTES, settings
from marketmesh.sources import tables
from tests.costs import collect_stage_metrics
from tests.made_up import event, write_tables

EVENTS, SPLITS = 2_000, 4
FEW_TASKS = {"spark.sql.files.minPartitionNum": "1", SPLIT_BYTES: "1g"}


@pytest.fixture
def archive(tmp_path, monkeypatch) -> str:
    """Write several days of events, each duplicated so no downstream stage reads as many rows."""
    events = [
        event(200 * n, f"usr_{n}", f"prod_{n % 70}") for n in range(EVENTS // 2)
    ] * 2
    data_dir = write_tables(tmp_path, interactions=events)
    path = tmp_path / "interactions.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=100)
    monkeypatch.setattr(tables, "EVENT_SPLIT_BYTES", path.stat().st_size // SPLITS + 1)
    return data_dir


def test_read_events_preserves_session_config_and_respects_smaller_splits(
    spark, archive
):
    with settings(spark, {SPLIT_BYTES: "1KB"}):
        conf_before = spark.conf.getAll
        events = tables.read_events(spark, archive)
        assert events.sparkSession is spark and spark.conf.getAll == conf_before
    assert events.rdd.getNumPartitions() > SPLITS and events.count() == EVENTS


@pytest.mark.parametrize(
    "name",
    [
        "graph_growth_daily",
        "merge_graph",
        "build_graph",
        "degree_distribution",
        "graph_counts",
        "node_elements",
        "hourly_degree_leaders",
        "stream_drop_resends",
        "traffic_spikes",
        "city_category_totals",
        "suspicious_accounts",
    ],
)
def test_scan_tasks_process_at_most_one_split(spark, archive, name):
    with settings(spark, FEW_TASKS):
        stages = collect_stage_metrics(
            spark, lambda: build_catalogue()[name].run(spark, archive).collect()
        )
    scan_task_counts = [
        stage.numTasks() for stage in stages if stage.inputRecords() == EVENTS
    ]
    assert scan_task_counts and min(scan_task_counts) >= SPLITS
