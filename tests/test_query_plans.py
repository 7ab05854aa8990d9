"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest

from marketmesh.plans import (
    graph,
    graph_store,
    landing,
    quality,
    shoppers,
    viewer,
    windows,
)
from marketmesh.session import settings
from marketmesh.storage import scratch, tables
from tests.compare import executed_plan


def test_build_graph_uses_one_pruned_scan_and_one_shuffle(spark, small_tables):
    plan = executed_plan(graph.build_graph(spark, small_tables))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", columns) == [
        "user_id",
        "product_id",
        "seller_id",
        "action_type",
    ]


def test_json_is_parsed_once_without_python_udfs(spark, small_tables):
    plan = executed_plan(
        landing.decode_events(spark, small_tables).filter("user_id > product_id")
    )
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_filters_are_pushed_down_to_scan(spark, small_tables):
    plan = executed_plan(windows.traffic_spikes(spark, small_tables))
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(event_time)]" in plan


def test_degree_leaders_apply_partial_limit_before_shuffle(spark, small_tables):
    plan = executed_plan(graph.hourly_degree_leaders(spark, small_tables))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_quality_profile_scans_archive_once(spark, small_tables):
    assert (
        executed_plan(quality.event_quality_profile(spark, small_tables)).count(
            "FileScan"
        )
        == 1
    )


def test_attribution_does_not_join_purchases_to_touchpoints(spark, small_tables):
    plan = executed_plan(shoppers.purchase_attribution(spark, small_tables))
    assert not re.search(r"Join.*(Inner|Outer)", plan)


def test_daily_growth_scans_archive_once(spark, small_tables):
    assert (
        executed_plan(graph.graph_growth_daily(spark, small_tables)).count("FileScan")
        == 1
    )


def test_snapshot_uses_one_full_scan_of_stored_edges(spark, small_tables):
    plan = executed_plan(graph_store.read_latest_snapshot(spark, small_tables))
    assert len(re.findall(r"FileScan parquet \[src#", plan)) == 1


def test_neighbourhood_uses_salted_joins_for_hubs(spark, small_tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(viewer.viewer_neighbourhood(spark, small_tables))
    src_join_keys, dst_join_keys = re.findall(r"SortMergeJoin \[(.*?)\]", plan)
    assert (
        "_piece" in dst_join_keys
        and "_piece" in src_join_keys
        and "focus" in src_join_keys
    )


@pytest.mark.parametrize(
    "query",
    [
        graph.backfill_graph,
        quality.late_event_audit,
        shoppers.conversion_funnel,
        windows.dense_window_series,
        windows.ordered_window_counts,
    ],
)
def test_multi_step_queries_scan_archive_once(spark, small_tables, monkeypatch, query):
    calls, original_fn = [], scratch.measured
    for module in (scratch, tables):
        monkeypatch.setattr(
            module, "measured", lambda *args: calls.append(args) or original_fn(*args)
        )
    result = query(spark, small_tables)
    dfs = [df for df, _ in calls] + [result]
    (scan_df,) = (
        df for df in dfs if "interactions.parquet" in "".join(df.inputFiles())
    )
    assert scan_df is not result and executed_plan(scan_df).count("FileScan") == 1


def test_overview_uses_shuffled_hash_joins_for_edge_endpoints(spark, small_tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(viewer.viewer_overview(spark, small_tables))
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
