import json

import pytest

from marketmesh.catalogue import build_catalogue
from marketmesh.cli import main
from tests.compare import rows
from tests.made_up import event, json_line, write_tables


def test_lists_every_query_with_summary(capsys):
    main(["list"])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries == {
        name: query.summary for name, query in build_catalogue().items()
    }


def test_writes_query_result_as_parquet(spark, tmp_path, small_tables):
    main(["query", "graph_counts", small_tables, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "vertex_count",
        "edge_count",
    ]


def test_parses_parameters_by_type_and_rejects_unknown_names():
    query = build_catalogue()["price_estimate"]
    assert query.read_option("cutoff", "2026-10-24") == query.defaults()["cutoff"]
    with pytest.raises(SystemExit, match="takes .'cutoff'"):
        main(["query", "price_estimate", "nowhere", "--set", "cut", "2026-10-24"])


def test_end_to_end_from_landing_files_to_snapshot_and_window_exports(spark, tmp_path):
    landing_dir, graph_dir, windows_dir, viewer_dir, export_dir = (
        tmp_path / name for name in ("landing", "graph", "windows", "viewer", "files")
    )
    landing_dir.mkdir()
    (landing_dir / "event_1.json").write_text(json_line(event(3)), encoding="utf-8")
    main(["live", str(landing_dir), str(graph_dir), str(windows_dir), "--once"])
    (landing_dir / "event_2.json").write_text(
        json_line(event(4, "usr_2")), encoding="utf-8"
    )
    main(["stream", "graph", str(landing_dir), str(graph_dir), "--once"])
    main(["export-snapshot", str(graph_dir), str(viewer_dir)])
    main(["export-windows", str(windows_dir), str(export_dir)])

    (snapshot,) = (
        json.loads(path.read_text(encoding="utf-8"))
        for path in viewer_dir.rglob("part-*")
    )
    assert (snapshot["vertex_count"], snapshot["edge_count"]) == (4, 3)
    assert len(snapshot["elements"]) == 7
    (document,) = (
        json.loads(path.read_text(encoding="utf-8")) for path in export_dir.iterdir()
    )
    assert document["actions"] == {"AIME": 1}
