import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from marketmesh.analytics import graph_store
from marketmesh.operators.graph import GRAPH_COLUMNS
from marketmesh.session import settings
from marketmesh.sources.stored_graph import StoredGraph
from marketmesh.sources.tables import read_events, read_table
from marketmesh.storage import scratch
from marketmesh.storage.tables import KeyedTable, VersionedTable, leftovers
from tests.compare import assert_same_rows, rows
from tests.made_up import event, make_events_df


def ids(table) -> list[int]:
    return sorted(row_id for (row_id,) in rows(table.read()))


def test_replayed_append_overwrites_same_batch(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id bigint")
    assert ids(table) == []
    table.append(spark.range(2), batch_id=0)
    table.append(spark.range(2, 3), batch_id=1)
    VersionedTable(spark, tmp_path, "id bigint").append(spark.range(3, 4), batch_id=1)
    assert ids(table) == [0, 1, 3]
    with pytest.raises(ValueError, match="reset checkpoint"):
        table.append(spark.range(1), batch_id=0)


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id bigint")
    table.replace(spark.range(2))
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "broken row").isNull()
    )
    with pytest.raises(Exception, match="broken row"):
        table.replace(failing_df)
    assert ids(table) == [0, 1]


def test_reader_keeps_snapshot_across_overwrites(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id bigint")
    table.replace(spark.range(1))
    snapshot_df = table.read()
    for _ in range(100):
        table.replace(spark.range(5, 6, numPartitions=1))
    assert (rows(snapshot_df), ids(table)) == ([(0,)], [5])
    table.retention_seconds = 0
    table.replace(spark.range(1))
    assert len(list(tmp_path.glob("segment-*"))) == 1


def test_compaction_limits_segment_count_without_rewriting_large_base(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id bigint, value int", ["id"])
    table.max_segments, table.retention_seconds = 4, 0
    table.upsert(spark.range(100).withColumn("value", lit(0)), 0)
    base_segment = table.latest().segments[0]
    for batch_id in range(1, 8):
        table.upsert(
            spark.range(batch_id % 2, 3).withColumn("value", lit(batch_id)), batch_id
        )
    segments = table.latest().segments
    assert len(segments) <= 4 and segments[0] == base_segment
    assert {path.name for path in tmp_path.glob("segment-*")} == {
        s.folder for s in segments
    }
    assert dict(rows(table.read())) == dict.fromkeys(range(100), 0) | {0: 6, 1: 7, 2: 7}


def test_writer_deletes_only_its_own_files(spark, tmp_path):
    VersionedTable(spark, tmp_path, "id bigint").replace(spark.range(1))
    (tmp_path / "notes.txt").write_text("keep me")
    existing_paths = set(tmp_path.rglob("*"))
    table = VersionedTable(spark, tmp_path, "id bigint")
    table.retention_seconds = 0
    for row_count in (2, 3):
        table.replace(spark.range(row_count))
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert len(list(tmp_path.glob("segment-*"))) == 2


def test_obsolete_files_are_listed_but_not_deleted(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id bigint")
    with pytest.raises(ValueError, match="no published version"):
        leftovers(spark, tmp_path)
    table.replace(spark.range(1))
    (superseded_dir,) = table.latest().folders
    table.replace(spark.range(2))
    (tmp_path / "notes.txt").write_text("keep me")
    (tmp_path / "_versions" / "_draft-of-a-crashed-run").touch()

    stale_paths = [Path(urlparse(path).path) for path in leftovers(spark, tmp_path)]
    assert stale_paths == [
        tmp_path / superseded_dir,
        tmp_path / "_versions" / "000000000001.json",
    ]
    assert all(path.exists() for path in stale_paths)
    assert leftovers(spark, tmp_path, kept_versions=2) == []
    assert ids(table) == [0, 1]


def test_scratch_data_is_saved_under_checkpoint_dir(spark):
    saved = scratch.save(spark.range(4), top=F.max("id"))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(urlparse(saved.place.path).path).parent == Path(
        urlparse(checkpoint_dir).path
    )
    assert saved.measures == {"count": 4, "top": 3}


def test_scratch_scope_deletes_only_dirs_created_within_it(spark):
    unscoped_path = scratch.create_scratch_folder(spark, "test")
    with scratch.scratch_scope():
        scoped_paths = [
            scratch.create_scratch_folder(spark, "test"),
            scratch.save(spark.range(1)).place.path,
        ]
    path_exists = [
        Path(urlparse(path).path).exists() for path in (unscoped_path, *scoped_paths)
    ]
    assert path_exists == [True, False, False]


def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "runs_locally", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark, "test")


def test_compaction_preserves_graph_contents(spark, tmp_path, odd_tables):
    stored_graph = StoredGraph.load(spark, odd_tables)
    compacted_df = graph_store.compact(stored_graph, tmp_path).read()
    assert_same_rows(
        rows(compacted_df.select(*GRAPH_COLUMNS)), rows(stored_graph.graph())
    )


def test_rebuild_overwrites_previous_graph_and_counts(spark, tmp_path):
    graph_store.rebuild(
        make_events_df(spark, [event(user="usr_old"), event()]), tmp_path
    )
    table = graph_store.rebuild(make_events_df(spark, [event(seller=None)]), tmp_path)
    assert [table.latest().total(name) for name in ("vertex_count", "edge_count")] == [
        2,
        1,
    ]
    assert table.read().count() == 3
