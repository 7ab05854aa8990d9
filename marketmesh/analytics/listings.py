"""Listing lifecycle analytics: time to sale and price drop alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    product,
    struct,
    when,
)

from marketmesh.functions.events import (
    all_not_null,
    earliest_non_null,
    has_usable_price,
    is_action,
    sums,
    normalize_text,
)
from marketmesh.functions.time import HOUR, seconds_between
from marketmesh.schema import INTENT, LIKE, PURCHASE
from marketmesh.sources.stored_graph import StoredGraph
from marketmesh.storage.scratch import save

_OFFER_KEY = ["product_id", "seller_id"]


def time_to_sale(events: DataFrame, prior_graph: StoredGraph) -> DataFrame:
    """Estimate the share of listings still unsold, by category and age in hours.

    A listing's age runs from its first appearance, in the events or in ``prior_graph``, to its
    first purchase. The Kaplan-Meier estimator (1958) counts it as at risk only while observed: from
    its first event until it sells or the archive's last file lands. This avoids bias from right
    censoring of recent listings and left truncation of old ones. Listings already sold in
    ``prior_graph`` are excluded, and event times are capped at their landing time. The window
    functions run over one row per category and age.
    """
    valid_events = events.filter(all_not_null("product_id", "event_time"))
    valid_events = valid_events.withColumn(
        "event_time", least("event_time", "landed_at")
    )
    observed = valid_events.groupBy("product_id").agg(
        normalize_text(earliest_non_null("product_cat")).alias("product_cat"),
        F.min("event_time").alias("first_seen"),
        F.min(when(is_action(PURCHASE), col("event_time"))).alias("sold_at"),
    )
    prior_rows = prior_graph.rows().filter(
        (col("type") == "product") | (col("action") == PURCHASE)
    )
    history = prior_rows.groupBy(coalesce("id", "dst").alias("product_id")).agg(
        F.min("committed_at").alias("stored_at"), F.max("action").alias("earlier_sale")
    )
    listings = observed.join(history, "product_id", "left").filter(
        isnull("earlier_sale")
    )

    def build_transition(timestamp: Column, entering: int, sold: Column) -> Column:
        age = floor(seconds_between(least("stored_at", "first_seen"), timestamp) / HOUR)
        counts = lit(entering).alias("entering"), lit(1 - entering).alias("leaving")
        return struct(age.alias("age_hours"), *counts, sold.cast("int").alias("sold"))

    observation_end = coalesce("sold_at", events.agg(F.max("landed_at")).scalar())
    risk_set_entry = build_transition(col("first_seen"), 1, lit(False))
    risk_set_exit = build_transition(col("watched_until"), 0, isnotnull("sold_at"))
    age_window = Window.partitionBy("product_cat").orderBy("age_hours")
    at_risk = F.sum(col("entering") - col("leaving")).over(age_window) + col("leaving")
    return (
        listings.withColumn("watched_until", observation_end)
        .select("product_cat", inline(array(risk_set_entry, risk_set_exit)))
        .groupBy("product_cat", "age_hours")
        .agg(*sums("entering", "leaving", "sold"))
        .withColumn("on_sale", at_risk)
        .withColumn(
            "unsold_share", product(1 - col("sold") / col("on_sale")).over(age_window)
        )
        .filter(col("leaving") > 0)
        .select("product_cat", "age_hours", "on_sale", "sold", "unsold_share")
    )


def price_drop_alerts(events: DataFrame, min_drop: float = 0.1) -> DataFrame:
    """Find users whose offer fell in price by at least ``min_drop`` since their last like or intent.

    An offer's current price is the lowest usable one at its latest like or intent, including events
    with a null user id. Users who have bought the product from any seller are excluded.
    """
    price_observation = struct("event_time", (-col("price")).alias("cheapness"))
    # Materialize so that Spark can split the skewed join when many users watch the same offer.
    last_seen_prices = save(
        events.filter(all_not_null(*_OFFER_KEY, "event_time"))
        .filter(is_action(LIKE, INTENT) & has_usable_price())
        .groupBy("user_id", *_OFFER_KEY)
        .agg(F.max(price_observation).alias("seen"))
    ).rows
    current_prices = save(
        last_seen_prices.groupBy(*_OFFER_KEY).agg(
            (-F.max("seen")["cheapness"]).alias("price")
        )
    ).rows
    buyers = (
        events.filter(is_action(PURCHASE)).select("user_id", "product_id").distinct()
    )
    return (
        last_seen_prices.filter(all_not_null("user_id"))
        .join(current_prices, _OFFER_KEY)
        .withColumns(
            {"seen_at": col("seen.event_time"), "seen_price": -col("seen.cheapness")}
        )
        .filter(col("price") <= col("seen_price") * (1 - min_drop))
        .join(buyers, ["user_id", "product_id"], "left_anti")
        .select("user_id", *_OFFER_KEY, "seen_at", "seen_price", "price")
    )
