"""Tests that models are free of data leakage and detect injected anomalies."""

from datetime import datetime, time, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketmesh.plans import models
from marketmesh.plans.models import CUTOFF, FORECAST_DAY
from tests.compare import assert_same_rows, rows
from tests.made_up import DAY, HOUR, event, write_tables


@pytest.fixture(scope="module")
def events(small_tables) -> list[dict]:
    records = pq.read_table(Path(small_tables) / "interactions.parquet").to_pylist()
    return [row for row in records if row["event_time"] is not None]


@pytest.fixture
def assert_unmoved(spark, tmp_path, events):
    def check(query, altered: list[dict], label_col: str) -> None:
        before, after = (
            rows(
                query(spark, write_tables(tmp_path / name, interactions=records)).drop(
                    label_col
                )
            )
            for name, records in (("before", events), ("after", altered))
        )
        assert before and altered != events
        assert_same_rows(after, before)

    return check


def test_propensity_ignores_purchases_after_cutoff(assert_unmoved, events):
    altered = [
        row
        for row in events
        if row["event_time"] < CUTOFF or row["action_type"] != "ACHAT"
    ]
    assert_unmoved(models.purchase_propensity, altered, "bought")


def test_price_estimates_ignore_prices_after_cutoff(assert_unmoved, events):
    altered = [
        (
            row | {"price": row["price"] and row["price"] * 9}
            if row["event_time"] >= CUTOFF
            else row
        )
        for row in events
    ]
    assert_unmoved(models.price_estimate, altered, "first_price")


def test_price_model_does_not_train_on_categories_assigned_after_cutoff(
    spark, tmp_path
):
    events = [
        event(0, product="usual", seller=None),
        event(0, product="dear", seller=None, product_cat=None, price=1000.0),
        event(4 * DAY, product="dear", seller=None),
        event(4 * DAY, product="new", seller=None),
    ]
    result = models.price_estimate(spark, write_tables(tmp_path, interactions=events))
    assert rows(result) == [("new", 10.0, pytest.approx(10.0, rel=0.01))]


def test_category_inference_ignores_held_out_labels(assert_unmoved, events):
    train_ids = {row["product_id"] for row in events if row["event_time"] < CUTOFF}
    altered = [
        row if row["product_id"] in train_ids else row | {"product_cat": "Autre"}
        for row in events
    ]
    assert_unmoved(models.infer_product_category, altered, "known_cat")


def test_forecast_ignores_events_on_forecast_day(assert_unmoved, events):
    midnight = datetime.combine(FORECAST_DAY, time(), timezone.utc)
    altered = [row for row in events if row["event_time"] < midnight]
    assert_unmoved(models.traffic_forecast, altered, "actual")


def test_recommendations_ignore_events_after_cutoff(assert_unmoved, events):
    altered = [row for row in events if row["event_time"] < CUTOFF]
    assert_unmoved(models.recommend_products, altered, "none")


def test_crawler_and_self_dealer_have_highest_anomaly_scores(spark, tmp_path, events):
    crawler = [
        event(12 * HOUR + n / 10, "usr_crawler", f"prod_{n}") for n in range(300)
    ]
    self_dealer = [
        event(n * HOUR, "usr_self", f"prod_{n}", "ACHAT", "usr_self") for n in range(30)
    ]
    data_dir = write_tables(tmp_path, interactions=events + crawler + self_dealer)
    users = models.suspicious_accounts(spark, data_dir).filter("type = 'user'")
    reasons = dict(
        rows(users.orderBy("score", ascending=False).select("id", "reason").limit(2))
    )
    assert reasons["usr_self"] == "self_dealing"
    assert reasons["usr_crawler"] in ("pace", "burst_peak")
