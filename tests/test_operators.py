from collections import Counter
from itertools import accumulate
from unittest import mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor

from marketmesh.operators import graph, skew
from marketmesh.operators.ordering import with_running_aggregates
from tests.compare import assert_same_rows, rows
from tests.made_up import event, make_events_df

SIX_EVENTS = [
    event(1),
    event(3),
    event(9, action="ACHAT"),
    event(10, "usr_2", "prod_1", "VOUT", "sel_2"),
    event(19, "usr_2", "prod_2", "AIME", "sel_2"),
    event(35, "usr_3", "prod_2", "AIME", "sel_1"),
]

id_strategy = st.sampled_from([None, "", "a", "b", "c"])
action_strategy = st.sampled_from([None, "AIME", "PROPOSE"])
events_strategy = st.lists(
    st.builds(event, st.none(), id_strategy, id_strategy, action_strategy, id_strategy)
)
quick_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def test_degree_counts_distinct_labelled_edges(spark):
    events = make_events_df(spark, SIX_EVENTS)
    vertices = graph.with_degrees(
        graph.graph_vertices(events), graph.graph_edges(events)
    )
    assert dict(rows(vertices.select("id", "degree"))) == dict(
        usr_1=2, usr_2=2, usr_3=1, prod_1=5, prod_2=4, sel_1=2, sel_2=2
    )
    assert rows(graph.graph_counts(graph.build_graph(events))) == [(7, 9)]


@quick_settings
@given(events_strategy, events_strategy)
def test_merging_overlapping_graphs_matches_full_rebuild(spark, first, second):
    left, right = (
        graph.build_graph(make_events_df(spark, batch))
        for batch in (first, first[:2] + second)
    )
    expected = rows(graph.build_graph(make_events_df(spark, first + second)))
    assert Counter(rows(graph.graph_union(left, right))) == Counter(expected)
    delta = graph.compute_graph_delta(make_events_df(spark, first), right)
    assert Counter(rows(right) + rows(delta)) == Counter(expected)


@quick_settings
@given(events_strategy)
def test_degrees_sum_to_twice_edge_count(spark, events):
    edges = graph.graph_edges(make_events_df(spark, events))
    assert (
        sum(row[-1] for row in rows(graph.vertex_degrees(edges))) == 2 * edges.count()
    )


@pytest.mark.parametrize("hot_from", [3, skew.PIECE_ROWS])
@quick_settings
@given(series=st.dictionaries(id_strategy, st.lists(st.integers(-9, 9), max_size=12)))
@example(series={None: [3, -1, 4, 1, -5, 9, 2, -6], "a": [1, 2]})
def test_running_aggregates_carry_across_blocks(spark, hot_from, series):
    expected = [
        (key, step, *results)
        for key, values in series.items()
        for step, results in enumerate(
            zip(values, accumulate(values), accumulate(values, max))
        )
    ]
    df = spark.createDataFrame(
        [row[:3] for row in expected], "key string, step int, value int"
    )
    value = col("value")
    block = floor(col("step") / 3)
    with mock.patch.object(skew, "PIECE_ROWS", hot_from):
        result = with_running_aggregates(
            df, ["key"], block, ["step"], total=(F.sum, value), peak=(F.max, value)
        )
    assert_same_rows(rows(result), expected)


@pytest.fixture
def skewed(spark):
    left = (
        [("hot", n) for n in range(40)] + [("cold", 0), ("alone", 0)] + [(None, 0)] * 9
    )
    right = [("hot", n) for n in range(7)] + [("cold", 1), ("unused", 1), (None, 1)]
    return (
        spark.createDataFrame(left, "key string, a int"),
        spark.createDataFrame(right, "key string, b int"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, tiny_pieces, how):
    left, right = skewed
    result = skew.salted_join(left, right, ["key"], how)
    assert_same_rows(rows(result), rows(left.join(right, "key", how)))


def test_tiled_join_matches_regular_join(skewed, tiny_pieces, monkeypatch):
    left, right = skewed
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert_same_rows(
        rows(skew.tiled_join(left, right, ["key"])), rows(left.join(right, "key"))
    )


def test_only_hot_keys_are_salted(skewed):
    left, _ = skewed
    salted_df = skew.add_salt(
        left, skew.find_hot_keys(left, ["key"], 10), ["key"], "piece"
    )
    salt_counts = dict(rows(salted_df.groupBy("key").agg(count_distinct("piece"))))
    assert salt_counts == {"hot": 4, "cold": 1, "alone": 1, None: 1}
