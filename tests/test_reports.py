"""Test reports against manually calculated expected results."""

import pytest

from marketmesh.analytics.listings import price_drop_alerts
from marketmesh.analytics.sellers import audience_reach, store_daily_audiences
from marketmesh.models.categories import infer_categories
from marketmesh.models.recommendations import recommend
from marketmesh.plans.products import time_to_sale
from tests.compare import rows
from tests.made_up import DAY, HOUR, at, event, make_events_df, write_tables


def test_price_drop_alerts_use_latest_price_from_anonymous_events(spark):
    events = [
        event(0, product="fell", price=100.0),
        event(1, None, "fell", price=80.0),
        event(0, product="rose again", price=100.0),
        event(1, "usr_2", "rose again", price=50.0),
        event(2, None, "rose again", price=100.0),
    ]
    alerts_df = price_drop_alerts(make_events_df(spark, events)).drop(
        "seller_id", "seen_at"
    )
    assert rows(alerts_df) == [("usr_1", "fell", 100.0, 80.0)]


def test_late_events_merge_into_stored_audiences(spark, tmp_path):
    initial_events = [
        *(event(n, f"usr_{n}") for n in range(50)),
        event(0, seller="sel_2"),
    ]
    store_daily_audiences(make_events_df(spark, initial_events), tmp_path)
    table = store_daily_audiences(
        make_events_df(spark, [event(5, "usr_late"), event(6)]), tmp_path
    )
    reach_df = audience_reach(table.read()).select("seller_id", "users_day")
    assert sorted(rows(reach_df)) == [("sel_1", 51), ("sel_2", 1)]


def test_time_to_sale_counts_listings_only_at_observed_ages(spark, tmp_path):
    events = [
        *(event(0, product=name) for name in ("quick", "slow", "old", "sold before")),
        event(2 * HOUR, product="quick", action="ACHAT"),
        event(10 * HOUR, product="slow", action="ACHAT"),
        event(7 * HOUR, product="recent"),
        event(30 * DAY, product=None, landed_at=at(HOUR)),
    ]
    vertex_defaults = {"vertex_type": "product", "vertex_label": "", "batch_id": 1}
    data_dir = write_tables(
        tmp_path,
        interactions=events,
        stored_vertices=[
            vertex_defaults | {"vertex_id": name} for name in ("old", "sold before")
        ],
        stored_edges=[
            {"src": "u", "dst": "sold before", "edge_action": "ACHAT", "batch_id": 1}
        ],
        graph_commits=[
            {"batch_id": 1, "started_at": at(-DAY), "committed_at": at(-5 * HOUR)}
        ],
    )
    # The clock-skewed event does not extend the observation window, and the old listing enters
    # the risk set at an age of five hours.
    assert sorted(rows(time_to_sale(spark, data_dir).drop("product_cat"))) == [
        (2, 3, 1, pytest.approx(2 / 3)),
        (3, 2, 0, pytest.approx(2 / 3)),
        (10, 2, 1, pytest.approx(1 / 3)),
        (15, 1, 0, pytest.approx(1 / 3)),
    ]


def test_category_inference_counts_votes_for_every_observed_category(spark):
    # Both users have one event in each of nine categories and share only the last in sort order.
    events = [
        event(0, user, user + category, seller=None, product_cat=category, price=None)
        for user in "ab"
        for category in [*(f"{user}{n}" for n in range(8)), "z"]
    ]
    events += [event(DAY, user, "new", seller=None, price=None) for user in "ab"]
    assert rows(infer_categories(make_events_df(spark, events), at(HOUR))) == [
        ("new", "Vélos", "z")
    ]


def test_recommends_unseen_products_from_frequent_users_niche(spark):
    niche_attrs = {"seller": "sel_home", "product_cat": "Livres"}
    events = [event(0, "regular", f"home_{n}", **niche_attrs) for n in range(30)]
    events += [
        event(0, f"neighbour_{n}", f"home_{n}", **niche_attrs) for n in range(40)
    ]
    events += [event(0, f"other_{n}", f"away_{n % 60}") for n in range(180)]
    recommendations = rows(
        recommend(make_events_df(spark, events)).filter("user_id = 'regular'")
    )
    assert {row[2] for row in recommendations} == {f"home_{n}" for n in range(30, 40)}
