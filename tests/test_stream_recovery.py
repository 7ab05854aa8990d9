"""Test that streaming results are independent of micro-batch boundaries, restarts and crashes."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from marketmesh.plans import sql, streams
from marketmesh.sources import tables
from marketmesh.sources.tables import read_events
from marketmesh.streaming.job import run_available_now
from marketmesh.streaming.sessions import SessionJob
from tests.compare import assert_matches_sql, rows


def crash_after_publishing(job, stream_df):
    original_publish = job.publish

    def publish_then_fail(batch_df, batch_id):
        original_publish(batch_df, batch_id)
        raise OSError("lost before the checkpoint")

    job.publish = publish_then_fail
    with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
        run_available_now(job, stream_df)


def test_partitioned_archive_streams_one_file_per_batch(
    spark, tmp_path, odd_tables, monkeypatch
):
    monkeypatch.setattr(tables, "BYTES_PER_CORE_AND_BATCH", 1)
    events_df = read_events(spark, odd_tables)
    partitioned_df = events_df.selectExpr("*", "pmod(hash(*), 3) AS part")
    partitioned_df.write.partitionBy("part").parquet(
        str(tmp_path / "interactions.parquet")
    )
    assert read_events(spark, str(tmp_path)).columns == events_df.columns

    job = SessionJob(spark, tmp_path / "job")
    result_df = run_available_now(
        job, tables.stream_table(spark, str(tmp_path), "interactions")
    )
    assert job.sessions.latest().batch_id == 2
    assert_matches_sql(result_df, odd_tables, streams.STREAM_SESSIONS_SQL)
