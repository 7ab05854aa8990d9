"""Command line: run the live service, one streaming job or one query."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketmesh.catalogue import build_catalogue
from marketmesh.operators.windows import document_entries, document_files
from marketmesh.schema import LATENESS_SECONDS, TRIGGER_SECONDS, WINDOW_SECONDS
from marketmesh.session import session_builder
from marketmesh.sources.landing import watch_landing, watch_landing_files
from marketmesh.sources.tables import read_events
from marketmesh.storage.graphs import ViewerDocument
from marketmesh.storage.metrics import export_files, put_files
from marketmesh.storage.tables import RETENTION_SECONDS, leftovers
from marketmesh.streaming import graph, windows
from marketmesh.streaming.ingest import IngestJob
from marketmesh.streaming.intents import IntentOutcomeJob
from marketmesh.streaming.job import run_jobs
from marketmesh.streaming.listings import ListingJob
from marketmesh.streaming.live import run_live
from marketmesh.streaming.sessions import SessionJob
from marketmesh.streaming.sightings import DeduplicateEventsJob

STREAM_JOBS = {
    "ingest": IngestJob,
    "drop-resends": DeduplicateEventsJob,
    "graph": graph.GraphSnapshotJob,
    "viewer-feed": graph.ViewerFeedJob,
    "graph-deltas": graph.GraphDeltaJob,
    "degree-changelog": graph.DegreeChangelogJob,
    "degree-estimates": graph.DegreeEstimateJob,
    "recent-graph": graph.RecentGraphJob,
    "windows": windows.WindowMetricsJob,
    "live-window-files": windows.LiveWindowFilesJob,
    "window-files": windows.WindowFilesJob,
    "window-changelog": windows.WindowChangelogJob,
    "sliding-activity": windows.SlidingActivityJob,
    "active-ids": windows.ActiveIdsJob,
    "sessions": SessionJob,
    "intents": IntentOutcomeJob,
    "listings": ListingJob,
}


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in build_catalogue().items():
        print(f"{name:28}{query.summary}")


def _run_query(args: argparse.Namespace) -> None:
    query = build_catalogue()[args.name]
    try:
        options = {
            name: query.read_option(name, raw_value) for name, raw_value in args.set
        }
    except ValueError as error:
        raise SystemExit(f"marketmesh query {args.name}: {error}") from None
    result_df = query.run(_get_spark_session(), args.data_dir, **options)
    if args.output is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(args.output)


def _live(args: argparse.Namespace) -> None:
    totals_df = run_live(
        _get_spark_session(),
        args.landing_dir,
        args.graph_dir,
        args.windows_dir,
        args.run_seconds,
        trigger_seconds=args.trigger_seconds,
        window_seconds=args.window_seconds,
        lateness_seconds=args.lateness_seconds,
        max_lead_seconds=args.max_lead_seconds,
        max_files=args.max_files,
        viewer_feed=args.viewer_feed,
        window_files=args.window_files,
        retention_seconds=args.retention_seconds,
    )
    totals_df.show()


def _run_stream(args: argparse.Namespace) -> None:
    if args.job == "ingest":
        job = IngestJob(_get_spark_session(), args.job_dir, args.landing_dir)
        read_stream = watch_landing_files
    else:
        job = STREAM_JOBS[args.job](_get_spark_session(), args.job_dir)
        read_stream = watch_landing
    job.retain(args.retention_seconds)
    stream = read_stream(job.spark, args.landing_dir, args.max_files)
    run_jobs([job], stream, args.trigger_seconds, args.run_seconds)
    job.result().show(truncate=60)


def _repair_windows(args: argparse.Namespace) -> None:
    job = windows.WindowMetricsJob(_get_spark_session(), args.windows_dir)
    job.metrics.upsert(
        document_entries(read_events(job.spark, args.data_dir), args.window_seconds)
    )
    if job.folder.holds("files"):
        put_files(document_files(job.result()), job.folder.child("files"))


def _export_snapshot(args: argparse.Namespace) -> None:
    document = ViewerDocument(_get_spark_session(), args.output_dir)
    document.publish(
        graph.GraphSnapshotJob(document.spark, args.graph_dir).snapshots.read()
    )
    print(*sorted(document.read().inputFiles()), sep="\n")


def _export_windows(args: argparse.Namespace) -> None:
    documents_df = windows.WindowMetricsJob(
        _get_spark_session(), args.windows_dir
    ).result()
    print(
        f"{export_files(document_files(documents_df), args.output_dir)} files written"
    )


def _list_orphaned_paths(args: argparse.Namespace) -> None:
    for path in leftovers(_get_spark_session(), args.table_dir, args.kept_versions):
        print(path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketmesh", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=handler)
        return subparser

    stream_options = argparse.ArgumentParser(add_help=False)
    trigger_group = stream_options.add_mutually_exclusive_group()
    trigger_group.add_argument("--trigger-seconds", type=float, default=TRIGGER_SECONDS)
    trigger_group.add_argument(
        "--once",
        dest="trigger_seconds",
        action="store_const",
        const=None,
        help="work off the waiting files, then stop",
    )
    stream_options.add_argument(
        "--run-seconds", type=float, help="stop after this long"
    )
    stream_options.add_argument(
        "--max-files", type=int, help="files to take per micro-batch"
    )
    stream_options.add_argument(
        "--retention-seconds",
        type=float,
        default=RETENTION_SECONDS,
        help="how long a superseded version of the output stays readable",
    )

    add_command("list", _list_queries, "list the ready-to-run queries")

    query_parser = add_command(
        "query", _run_query, "run one query on a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=build_catalogue(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else show some rows"
    )
    query_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("PARAMETER", "VALUE"),
        help="a parameter of the query, such as cutoff or output_dir",
    )

    live_parser = add_command(
        "live",
        _live,
        "keep graph snapshots and window documents current",
        stream_options,
    )
    for dir_arg in ("landing_dir", "graph_dir", "windows_dir"):
        live_parser.add_argument(dir_arg)
    live_parser.add_argument(
        "--viewer-feed", action="store_true", help="add a JSON patch per batch"
    )
    live_parser.add_argument(
        "--window-files", action="store_true", help="add a JSON file per window"
    )
    live_parser.add_argument("--window-seconds", type=int, default=WINDOW_SECONDS)
    live_parser.add_argument("--lateness-seconds", type=int, default=LATENESS_SECONDS)
    live_parser.add_argument(
        "--max-lead-seconds",
        type=int,
        help="keep events dated further than this after their arrival out of the windows",
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        "run one streaming job on a landing folder",
        stream_options,
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument("landing_dir")
    stream_parser.add_argument("job_dir")

    repair_parser = add_command(
        "repair-windows",
        _repair_windows,
        "recount a stopped job's windows from the event archive",
    )
    repair_parser.add_argument("data_dir")
    repair_parser.add_argument("windows_dir")
    repair_parser.add_argument("--window-seconds", type=int, default=WINDOW_SECONDS)

    snapshot_parser = add_command(
        "export-snapshot", _export_snapshot, "write the live graph as viewer JSON"
    )
    snapshot_parser.add_argument("graph_dir")
    snapshot_parser.add_argument("output_dir")

    windows_parser = add_command(
        "export-windows", _export_windows, "write one JSON file per live window"
    )
    windows_parser.add_argument("windows_dir")
    windows_parser.add_argument("output_dir")

    orphans_parser = add_command(
        "leftovers",
        _list_orphaned_paths,
        "list what a stopped job's table no longer needs",
    )
    orphans_parser.add_argument("table_dir")
    orphans_parser.add_argument("--kept-versions", type=int, default=1)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("marketmesh").setLevel(logging.INFO)
    args.action(args)
