"""Test that shuffle input per aggregation task stays bounded even with low session parallelism."""

import pytest

from marketmesh import session
from marketmesh.catalogue import build_catalogue
from marketmesh.sources.tables import read_events
from marketmesh.streaming import job
from marketmesh.streaming.sightings import DeduplicateEventsJob
from tests.compare import assert_matches_sql
from tests.costs import collect_stage_metrics
from tests.made_up import event, write_tables

EVENTS, TASKS = 2_000, 12
TINY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}


@pytest.fixture
def archive(tmp_path, monkeypatch) -> str:
    """Write an event archive in which five users like each product at the same timestamp.

    The directory name contains a space to exercise URI escaping.
    """
    events = [event(n // 5 * 60, f"usr_{n}", f"prod_{n // 5}") for n in range(EVENTS)]
    (archive_dir := tmp_path / "an archive").mkdir()
    data_dir = write_tables(archive_dir, interactions=events)
    bytes_per_task = (archive_dir / "interactions.parquet").stat().st_size // TASKS
    monkeypatch.setattr(session, "TASK_INPUT_BYTES", bytes_per_task)
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "merge_graph",
        "build_graph",
        "backfill_graph",
        "graph_growth_daily",
        "degree_distribution",
        "graph_counts",
        "node_elements",
        "edge_elements",
        "hourly_degree_leaders",
        "traffic_spikes",
        "city_category_totals",
        "suspicious_accounts",
    ],
)
def test_large_archive_uses_more_shuffle_partitions(spark, archive, name):
    query, results = build_catalogue()[name], []

    def run_query() -> None:
        results.append(query.run(spark, archive))
        assert results[0].collect()

    with session.settings(spark, TINY_PARTITIONS):
        original_conf = spark.conf.getAll
        stages = collect_stage_metrics(spark, run_query)
        assert results[0].sparkSession is spark and spark.conf.getAll == original_conf
    task_counts = [
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() >= EVENTS
    ]
    assert task_counts and min(task_counts) > session.static_partition_count(spark)
    if query.sql is not None:
        assert_matches_sql(results[0], archive, query.sql)


def test_large_batches_use_more_state_partitions(spark, archive, tmp_path, monkeypatch):
    monkeypatch.setattr(job, "PARTITION_BATCH_BYTES", 5_000)
    dedup_job = DeduplicateEventsJob(spark, str(tmp_path / "job"))
    result_df = job.replay_by_day(dedup_job, read_events(spark, archive))
    state_partitions = list((tmp_path / "job/checkpoint/state/0").glob("[0-9]*"))
    assert len(state_partitions) > session.static_partition_count(spark)
    assert_matches_sql(result_df, archive, build_catalogue()["stream_drop_resends"].sql)
