"""Seller analytics: performance, audience and competitors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
    when,
)

from marketmesh.functions.events import (
    action_counts,
    all_not_null,
    has_usable_price,
    is_action,
    revenue,
)
from marketmesh.functions.sketches import distinct_sketch
from marketmesh.functions.time import utc_date
from marketmesh.operators.skew import tiled_join
from marketmesh.schema import PURCHASE
from marketmesh.storage.scratch import save
from marketmesh.storage.tables import VersionedTable


def scorecard(events: DataFrame) -> DataFrame:
    """Summarize each seller's products, users, actions, revenue, repeat buyers and purchase rank."""
    seller_events = events.filter(all_not_null("seller_id"))
    sales_metrics = seller_events.groupBy("seller_id").agg(
        count_distinct("product_id").alias("products"), *action_counts(), revenue()
    )
    purchased_product = when(
        is_action(PURCHASE) & all_not_null("user_id"), col("product_id")
    )
    audience_metrics = (
        seller_events.groupBy("seller_id", "user_id")
        .agg(
            (F.min(purchased_product) != F.max(purchased_product)).alias(
                "bought_several"
            )
        )
        .groupBy("seller_id")
        .agg(
            count("user_id").alias("users"),
            count_if("bought_several").alias("repeat_buyers"),
        )
    )
    scorecards = save(sales_metrics.join(audience_metrics, "seller_id")).rows

    # Rank over the histogram: n purchases allow at most sqrt(2n) + 1 distinct totals.
    rank_window = Window.orderBy(desc("purchases")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (coalesce(F.sum("count").over(rank_window), lit(0)) + 1).alias(
        "purchase_rank"
    )
    ranks = scorecards.groupBy("purchases").count().select("purchases", rank)
    return scorecards.join(ranks, "purchases").select(
        "seller_id",
        "products",
        "users",
        "likes",
        "intents",
        "purchases",
        "revenue",
        "repeat_buyers",
        "purchase_rank",
    )


def user_seller_links(events: DataFrame) -> DataFrame:
    """Count how many of each seller's products each user has interacted with and purchased."""
    interests = (
        events.filter(all_not_null("user_id", "product_id", "action_type"))
        .groupBy("product_id", "user_id")
        .agg(bool_or(is_action(PURCHASE)).alias("bought"))
    )
    offer_key = ["product_id", "seller_id"]
    offers = events.filter(all_not_null(*offer_key)).select(*offer_key).distinct()
    return (
        tiled_join(interests, offers, ["product_id"])
        .groupBy("user_id", "seller_id")
        .agg(count("*").alias("products"), count_if("bought").alias("bought_products"))
    )


def competing_sellers(events: DataFrame) -> DataFrame:
    """Count shared products per seller pair, and on how many each has the lower minimum price.

    Every pair of a product's sellers appears in the result, so none can be pruned. A tiled join
    handles the skew from products with many sellers.
    """
    offers = (
        events.filter(all_not_null("product_id", "seller_id"))
        .groupBy("product_id", "seller_id")
        .agg(F.min(when(has_usable_price(), col("price"))))
    )
    offers_a = offers.toDF("product_id", "seller_a", "price_a")
    offers_b = offers.toDF("product_id", "seller_b", "price_b")
    return (
        tiled_join(offers_a, offers_b, ["product_id"])
        .filter(col("seller_a") < col("seller_b"))
        .groupBy("seller_a", "seller_b")
        .agg(
            count("*").alias("shared_products"),
            count_if(col("price_a") < col("price_b")).alias("a_cheaper"),
            count_if(col("price_b") < col("price_a")).alias("b_cheaper"),
        )
    )


def store_daily_audiences(events: DataFrame, path: str) -> VersionedTable:
    """Merge the events' users into one stored HyperLogLog (HLL) sketch per seller and date.

    Late events can be added at any time, and reprocessing the same events is idempotent.
    """
    key_cols = ["seller_id", "event_date"]
    schema = "seller_id string, event_date date, audience binary"
    table = VersionedTable(events.sparkSession, path, schema)
    partition_value = expr("string(event_date)")
    updates = save(
        events.filter(all_not_null("seller_id", "user_id", "event_time"))
        .withColumn("event_date", utc_date("event_time"))
        .groupBy(*key_cols)
        .agg(distinct_sketch("user_id").alias("audience")),
        days=collect_set(partition_value),
    )
    combined = updates.rows.unionByName(table.read_partitions(updates.measures["days"]))
    merged = combined.groupBy(*key_cols).agg(
        hll_union_agg("audience").alias("audience")
    )
    table.replace_partitions(merged.withColumn("day", partition_value), "day")
    updates.discard()
    return table


def audience_reach(daily_audiences: DataFrame) -> DataFrame:
    """Estimate daily, rolling three-day and cumulative distinct users per seller from sketches."""
    date_window = Window.partitionBy("seller_id").orderBy(unix_date("event_date"))
    merged = hll_union_agg("audience")
    return daily_audiences.select(
        "seller_id",
        "event_date",
        hll_sketch_estimate("audience").alias("users_day"),
        hll_sketch_estimate(merged.over(date_window.rangeBetween(-2, 0))).alias(
            "users_3_days"
        ),
        hll_sketch_estimate(merged.over(date_window)).alias("users_to_date"),
    )
