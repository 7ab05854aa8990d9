"""Validate every query against its reference SQL, or a brute-force check if it has none."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from marketmesh.catalogue import build_catalogue
from tests import brute_force
from tests.compare import assert_matches_sql, executed_plan, rows
from tests.conftest import lower_skew_thresholds

QUERIES = build_catalogue()
MAX_CONCURRENT_QUERIES = 4
parametrize_queries = pytest.mark.parametrize("name", QUERIES)


def documented_columns(name: str) -> list[str]:
    docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    (columns,) = re.findall(rf"### {name}\n[^#]*?Columns: ([^.]*)", docs)
    return re.findall(r"\w+", columns)


def check_result(result, name: str, data_dir: str) -> None:
    assert result.columns == documented_columns(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", executed_plan(result)
    )
    if QUERIES[name].sql is None:
        getattr(brute_force, name)(rows(result), data_dir)
    else:
        assert_matches_sql(result, data_dir, QUERIES[name].sql)


def check_query(spark, name: str, data_dir: str) -> None:
    conf_before = spark.conf.getAll
    check_result(QUERIES[name].run(spark, data_dir), name, data_dir)
    assert spark.conf.getAll == conf_before
    assert not spark.streams.active


def check_selected_queries(request, spark, get_data_dir) -> dict[str, Future]:
    """Check each query whose test uses the calling fixture and return futures by query name.

    Small queries spend most of their time waiting, so they run concurrently in separate sessions.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    # The first ``foreachBatch`` call initializes Python callbacks, which is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        futures = {
            name: pool.submit(check_query, spark.newSession(), name, get_data_dir(name))
            for name in names
        }
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    return futures


@pytest.fixture(scope="module")
def on_samples(request, spark, small_tables, medium_tables):
    # Model queries need a larger dataset for holdout accuracy to be meaningful.
    models = {
        name
        for name, query in QUERIES.items()
        if query.run.__module__.endswith(".models")
    }
    return check_selected_queries(
        request, spark, lambda n: medium_tables if n in models else small_tables
    )


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_tables):
    with pytest.MonkeyPatch.context() as monkeypatch:
        lower_skew_thresholds(monkeypatch)
        return check_selected_queries(request, spark, lambda _: odd_tables)


@pytest.fixture(scope="module")
def on_nothing(request, spark, empty_tables):
    return check_selected_queries(request, spark, lambda _: empty_tables)


@parametrize_queries
def test_query_on_sample_tables(name, on_samples):
    on_samples[name].result()


@parametrize_queries
def test_query_on_edge_cases_with_salted_hot_keys(name, on_odd_rows):
    on_odd_rows[name].result()


@parametrize_queries
def test_query_on_empty_tables(name, on_nothing):
    on_nothing[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "ingest_events",
        "merge_graph",
        "backfill_window_metrics",
        "approx_seller_reach",
        "incremental_components",
    ],
)
def test_rerun_with_same_output_dir_is_idempotent(spark, tmp_path, odd_tables, name):
    for _ in range(2):
        result = QUERIES[name].run(spark, odd_tables, output_dir=str(tmp_path))
    assert any(tmp_path.rglob("_versions"))
    check_result(result, name, odd_tables)
