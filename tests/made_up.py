"""Synthetic test data, including deliberately malformed text."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2026, 10, 21, tzinfo=timezone.utc)
HOUR = 3600
DAY = 24 * HOUR

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_TEXT_FIELDS = [
    "user_id",
    "user_city",
    "product_id",
    "product_cat",
    "seller_id",
    "action_type",
]
SCHEMAS = {
    "interactions": pa.schema(
        {"event_time": _TIME}
        | dict.fromkeys(_TEXT_FIELDS, _TEXT)
        | {"price": pa.float64(), "landed_at": _TIME}
    ),
    "landing_files": pa.schema({"file_name": _TEXT, "landed_at": _TIME, "body": _TEXT}),
    "stored_vertices": pa.schema(
        {
            "vertex_id": _TEXT,
            "vertex_label": _TEXT,
            "vertex_type": _TEXT,
            "batch_id": pa.int64(),
        }
    ),
    "stored_edges": pa.schema(
        {"src": _TEXT, "dst": _TEXT, "edge_action": _TEXT, "batch_id": pa.int64()}
    ),
    "graph_commits": pa.schema(
        {"batch_id": pa.int64(), "started_at": _TIME, "committed_at": _TIME}
    ),
    "metric_files": pa.schema({"file_name": _TEXT, "written_at": _TIME, "body": _TEXT}),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def event(
    seconds=0, user="usr_1", product="prod_1", action="AIME", seller="sel_1", **others
):
    return {
        "event_time": None if seconds is None else at(seconds),
        "user_id": user,
        "user_city": "Valdrèze",
        "product_id": product,
        "product_cat": "Vélos",
        "seller_id": seller,
        "action_type": action,
        "price": 10.0,
        "landed_at": at(seconds or 0),
    } | others


def make_events_df(spark, events):
    return spark.createDataFrame(pa.Table.from_pylist(events, SCHEMAS["interactions"]))


def json_line(row: dict) -> str:
    event_time = row["event_time"]
    price = row["price"]
    fields = {"timestamp": event_time and event_time.isoformat().replace("+00:00", "Z")}
    fields |= {name: row[name] for name in _TEXT_FIELDS}
    fields["price"] = price if price is None or math.isfinite(price) else "gratuit"
    return json.dumps(fields, ensure_ascii=False)


def write_events(path: Path, events) -> None:
    pq.write_table(pa.Table.from_pylist(events, SCHEMAS["interactions"]), path)


def write_tables(data_dir: Path, **rows) -> str:
    """Write all six tables as Parquet. Tables with no rows provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_edge_case_events(rng: random.Random, count: int = 700) -> list[dict]:
    """Generate events with few ids and timestamps to force ties, duplicates and boundary cases."""
    shared_ids = [
        None,
        "",
        "both",
        "é",
        "é",
        "～",
        "😀",
        'a"b\\c',
        "usr_1\n",
        "x" * 2100,
    ]
    users = [f"usr_{n}" for n in range(14)] * 2 + ["usr_0"] * 12 + shared_ids
    products = (
        [f"prod_{n}" for n in range(14)] * 2
        + ["prod_0"] * 12
        + ["PROD_0"]
        + shared_ids[:7]
    )
    sellers = [f"sel_{n}" for n in range(4)] * 3 + ["usr_1"] + shared_ids[:3]
    actions = ["AIME", "VOUT", "ACHAT"] * 6 + [
        None,
        "null",
        "",
        "ACHAT ",
        "PROPOSE",
        'É"😀',
    ]
    prices = [5.0, 10.0, 10.0, 20.5, 2500.0] * 2 + [
        None,
        0.0,
        -1.0,
        math.nan,
        math.inf,
        -math.inf,
    ]
    base_times = [
        -10,
        0,
        HOUR // 2,
        HOUR,
        DAY - 40,
        DAY,
        DAY + HOUR,
        3 * DAY,
        4 * DAY,
        4 * DAY + HOUR,
    ]
    events = []
    for _ in range(count):
        seconds = rng.choice(base_times) + rng.choice(
            [0, 0, 0, 0, 0.000001, 1, 9.5, 10, 30, 39]
        )
        landed_seconds = max(0, seconds + rng.choice([0, 0, 0, 1, 35, -20, 400, DAY]))
        if landed_seconds >= 2 * DAY:
            landed_seconds = 4 * DAY + landed_seconds % DAY
        row = event(
            None if rng.random() < 0.04 else seconds,
            *map(rng.choice, (users, products, actions, sellers)),
            user_city=rng.choice(["Évry", " évry ", "ÉVRY", "Lyon", "", " ", None]),
            product_cat=rng.choice(["Vélos", "Vélos", "vélos ", "Œuvres", "", None]),
            price=rng.choice(prices),
            landed_at=at(landed_seconds),
        )
        events += [row] * rng.choice([1] * 9 + [2])
    null_row = dict.fromkeys(events[0])
    return [
        *events,
        null_row | {"landed_at": at(0)},
        null_row | {"landed_at": at(DAY)},
        event(5, "usr_alone", None, seller="sel_alone"),
        event(5, "usr_island", "prod_island", seller="sel_island"),
        event(5, "loop", "loop", seller=None),
        event(5 * DAY, None, None, None, None, landed_at=at(4 * DAY)),
    ]


def _make_landing_files(rng: random.Random, events: list[dict]) -> list[dict]:
    lines = [json_line(row) for row in events[:200]]
    lines += [line[: rng.randrange(1, len(line))] for line in lines[:10]]
    lines += [
        "",
        " \t",
        "passerelle en panne",
        "{}",
        "null",
        "[1]",
        lines[0] + " x",
    ] * 2
    lines += [
        '{"timestamp": "2026-10-21T02:00:01.25+02:00", "user_id": 12, "extra": {"price": 1}}'
    ]
    rng.shuffle(lines)
    bodies = ["", "\r\n \n"]
    while lines:
        size = rng.choice([1, 1, 5])
        bodies.append(
            rng.choice(["\n", "\r\n"]).join(lines[:size]) + rng.choice(["", "\n"])
        )
        lines = lines[size:]
    return [
        {"file_name": f"event_{n}.json", "landed_at": at(n * HOUR), "body": body}
        for n, body in enumerate(bodies)
    ]


def _make_metric_files() -> list[dict]:
    def make_file(seconds: int, body: str | None = None, **overrides) -> dict:
        start, end = (
            at(seconds + offset).strftime("%Y-%m-%dT%H:%M:%S") for offset in (0, 10)
        )
        document = {"window_start": start, "window_end": end, "actions": {"null": 1}}
        document |= {"total_actions": 1} | overrides
        return {
            "file_name": f"window_{start}__{end}.json".replace(":", "-"),
            "written_at": START,
            "body": json.dumps(document, indent=2) if body is None else body,
        }

    return [
        make_file(5 * DAY),
        make_file(0),
        make_file(-DAY),
        make_file(10, body=""),
        make_file(30, body='{\n  "window_start": "2026'),
        make_file(100, total_actions=2),
        make_file(110, window_start="2026-10-21T02:01:50"),
        make_file(120, window_start=5),
        make_file(130, actions={"AIME": "1"}),
        make_file(140, actions={"AIME": None}),
        make_file(150, actions={"AIME": 1.5}),
        make_file(160, actions=[1]),
        make_file(170, total_actions="1"),
        make_file(180, actions={}, total_actions=0),
        make_file(190) | {"file_name": "notes.json"},
        make_file(200, body=make_file(200)["body"] + " x"),
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = make_edge_case_events(rng)
    ids = [
        None,
        "",
        "both",
        *(f"{prefix}_{n}" for prefix in ("usr", "prod", "old") for n in range(12)),
    ]
    # Batches 2 and 7 are uncommitted, 6 wrote no rows, and 9 is missing from the commit log.
    batch_ids = [0, 1, 2, 3, 4, 5, 7, 9]
    commits = [
        {
            "batch_id": n,
            "started_at": at((n - 9) * DAY),
            "committed_at": None if n in (2, 7) else at((n - 8) * DAY),
        }
        for n in range(8)
    ]
    vertices = [
        {
            "vertex_id": vertex,
            "vertex_label": rng.choice([vertex] * 6 + [None, "Étiquette"]),
            "vertex_type": rng.choice(["user", "product", "product", "seller"]),
            "batch_id": rng.choice(batch_ids),
        }
        for vertex in rng.choices(ids, k=90)
    ]
    edge_pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(22)]
    edge_pairs += [("usr_0", "prod_0"), ("both", "both")] * 3
    edges = [
        {
            "src": src,
            "dst": dst,
            "edge_action": rng.choice(["AIME", "AIME", "PROPOSE", "", None]),
            "batch_id": rng.choice(batch_ids),
        }
        for src, dst in edge_pairs * 3
    ]
    return {
        "interactions": events,
        "landing_files": _make_landing_files(rng, events),
        "stored_vertices": vertices,
        "stored_edges": edges,
        "graph_commits": commits,
        "metric_files": _make_metric_files(),
    }
