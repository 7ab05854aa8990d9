"""Tests on adversarial inputs: long chains, nested k-cores, crawlers and bulk buyers."""

import random
from itertools import combinations

import pytest

from marketmesh.algorithms import cores
from marketmesh.analytics import lookalikes, related
from marketmesh.analytics.related import related_products
from marketmesh.plans import algorithms, products, viewer
from marketmesh.sources.tables import read_events
from tests.compare import assert_matches_sql, rows
from tests.made_up import HOUR, event, make_edge_case_events, write_tables
from tests.test_queries import check_query


def events_from_pairs(pairs, action="AIME") -> list[dict]:
    return [
        event(0, str(user), str(product), action, seller=None)
        for user, product in pairs
    ]


def test_long_chain_is_one_component(spark, tmp_path):
    chain = events_from_pairs((f"{n:04}", f"{n + 1:04}") for n in range(600))
    check_query(
        spark, "connected_components", write_tables(tmp_path, interactions=chain)
    )


def test_hop_distances_on_deep_layered_graph_with_distant_sources(spark, tmp_path):
    pairs = [(f"{a}{n}", f"{b}{n + 1}") for n in range(20) for a in "xy" for b in "xy"]
    offers = [
        event(0, None, product, seller=f"sel_{product}")
        for product in ("x0", "y11", None)
    ]
    data_dir = write_tables(tmp_path, interactions=events_from_pairs(pairs) + offers)
    check_query(spark, "hop_distances", data_dir)


def test_core_numbers_on_overlapping_cliques_with_long_tail(spark, tmp_path):
    pairs = [*combinations(range(8), 2), *combinations(range(7, 11), 2)]
    pairs += [(n, n + 1) for n in range(10, 30)]
    check_query(
        spark,
        "core_numbers",
        write_tables(tmp_path, interactions=events_from_pairs(pairs)),
    )


def test_core_numbers_are_exact_after_pruning_to_unresolved_subgraph(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cores, "_SMALL_GRAPH_VERTICES", 0)
    band_edges = [(n, n + offset) for n in range(60) for offset in (1, 2)]
    pairs = [
        *band_edges,
        *combinations(range(6), 2),
        *((f"leaf_{n}", n % 70) for n in range(400)),
    ]
    check_query(
        spark,
        "core_numbers",
        write_tables(tmp_path, interactions=events_from_pairs(pairs)),
    )


def test_pagerank_is_accurate_on_star_graph_with_tail(spark, tmp_path):
    pairs = [(f"fan_{n}", 0) for n in range(2000)] + [(n, n + 1) for n in range(20)]
    check_query(
        spark, "pagerank", write_tables(tmp_path, interactions=events_from_pairs(pairs))
    )


def test_overview_recovers_planted_communities_and_bridge_edge(spark, tmp_path):
    num_users = {"a": 5, "b": 4, "c": 1, "d": 1}
    pairs = [
        (f"{m}{n}", f"{m}_{p}")
        for m in num_users
        for n in range(num_users[m])
        for p in range(3)
    ]
    data_dir = write_tables(
        tmp_path, interactions=events_from_pairs([*pairs, ("a0", "b_2")])
    )
    assert set(rows(viewer.viewer_overview(spark, data_dir, shown=2))) == {
        ("node", 8, "a0", "a_0", None, None, None),
        ("node", 7, "b0", "b_2", None, None, None),
        ("node", 8, None, "c0", None, None, None),
        ("edge", 15, None, None, "a0", "a0", "AIME"),
        ("edge", 1, None, None, "a0", "b0", "AIME"),
        ("edge", 12, None, None, "b0", "b0", "AIME"),
        ("edge", 6, None, None, None, None, "AIME"),
    }


def make_crawler_events(seed: int, action: str, num_products: int) -> list[dict]:
    rng = random.Random(seed)
    sizes = [num_products, num_products - 5, num_products // 2, num_products // 3] + [
        2,
        3,
        4,
    ] * 15
    item_ids = range(num_products)
    pairs = [
        (user, item)
        for user, size in enumerate(sizes)
        for item in rng.sample(item_ids, size)
    ]
    return events_from_pairs(pairs, action)


@pytest.mark.parametrize("casual_limit", [0, 3, 30])
def test_related_products_are_exact_for_any_heavy_user_threshold(
    spark, tmp_path, casual_limit
):
    data_dir = write_tables(
        tmp_path, interactions=make_crawler_events(casual_limit, "AIME", 80)
    )
    result = related_products(read_events(spark, data_dir), casual_limit=casual_limit)
    assert_matches_sql(result, data_dir, products.RELATED_PRODUCTS_SQL)


def test_overlapping_crawlers_add_few_candidate_pairs(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    candidate_dfs = []
    original_fn = related._avid_pairs
    pairs = [
        (f"crawler_{n}", item) for n in range(50) for item in rng.sample(range(400), 60)
    ]
    pairs += [
        (n, n % 50 * 8 + item) for n in range(600) for item in rng.sample(range(8), 5)
    ]
    data_dir = write_tables(tmp_path, interactions=events_from_pairs(pairs))

    def capture_candidates(*args):
        candidate_dfs.append(original_fn(*args))
        return candidate_dfs[0]

    monkeypatch.setattr(related, "_avid_pairs", capture_candidates)
    result = related_products(read_events(spark, data_dir), casual_limit=30)
    assert_matches_sql(result, data_dir, products.RELATED_PRODUCTS_SQL)
    assert candidate_dfs[0].count() < 0.25 * 50 * 60 * 59 / 2


def test_association_rules_count_bulk_buyers_without_pair_expansion(spark, tmp_path):
    data_dir = write_tables(tmp_path, interactions=make_crawler_events(1, "ACHAT", 24))
    check_query(spark, "bought_together_rules", data_dir)


def test_finds_lookalikes_across_chunks_and_at_similarity_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookalikes, "_CHUNK_PRODUCTS", 7)
    pairs = [
        (f"{side}_{n}", "hit" if item == 0 else f"{n}_{item}")
        for n in range(60)
        for side, size in (("a", 6), ("b", 10))
        for item in range(size)
    ]
    data_dir = write_tables(tmp_path, interactions=events_from_pairs(pairs))
    check_query(spark, "approx_lookalike_users", data_dir)


@pytest.mark.parametrize("hours", [1, 12])
def test_price_history_handles_recurring_prices_across_time_buckets(
    spark, tmp_path, hours
):
    rng = random.Random(3)
    prices = [5.0] * 4 + [6.0]
    events = [
        event(
            rng.randrange(hours * HOUR), seller=f"sel_{n % 8}", price=rng.choice(prices)
        )
        for n in range(400)
    ]
    check_query(spark, "price_history", write_tables(tmp_path, interactions=events))


@pytest.mark.parametrize(
    "query", [viewer.sample_viewer_edges, algorithms.graph_communities]
)
def test_heuristic_results_are_invariant_to_row_order_and_duplicates(
    spark, tmp_path, query
):
    events = make_edge_case_events(random.Random(1), 100) + events_from_pairs(
        (n, f"p{n % 40}") for n in range(1200)
    )
    baseline_dir = write_tables(tmp_path / "once", interactions=events)
    reordered_dir = write_tables(
        tmp_path / "shuffled", interactions=events[::-1] + events[:500]
    )
    assert sorted(rows(query(spark, baseline_dir))) == sorted(
        rows(query(spark, reordered_dir))
    )
