"""Price and revenue analytics by offer, category and city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    percentile_approx,
    when,
)

from marketmesh.functions.events import (
    all_not_null,
    has_usable_price,
    is_action,
    revenue,
    sums,
    normalize_text,
)
from marketmesh.functions.time import MINUTE, period_number
from marketmesh.schema import INTENT, LIKE, PURCHASE

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Subtotal levels, indexed by Spark's grouping id for a cube over city and category.
_GROUPING_LEVELS = ("city_category", "city", "category", "all")

_TIME_BUCKET_SECONDS = 5 * MINUTE


def city_category_totals(events: DataFrame) -> DataFrame:
    """Total events, users, purchases and revenue in a cube over normalized city and category."""
    user_totals = events.groupBy("user_city", "product_cat", "user_id").agg(
        count("*").alias("events"),
        count_if(is_action(PURCHASE)).alias("purchases"),
        revenue(),
    )
    level = get(array(*map(lit, _GROUPING_LEVELS)), grouping_id().cast("int"))
    return (
        user_totals.withColumns(
            {name: normalize_text(name) for name in ("user_city", "product_cat")}
        )
        .cube("user_city", "product_cat")
        .agg(
            level.alias("level"),
            count_distinct("user_id").alias("users"),
            *sums("events", "purchases", "revenue"),
        )
        .select(
            "level",
            "user_city",
            "product_cat",
            "events",
            "users",
            "purchases",
            "revenue",
        )
    )


def price_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate quantiles of usable prices per category and action."""
    quantiles = percentile_approx(
        "price", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        events.filter(has_usable_price())
        .groupBy("product_cat", "action_type")
        .agg(
            count("*").alias("prices"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def price_history(events: DataFrame) -> DataFrame:
    """Build each offer's asking price history as validity intervals (SCD Type 2).

    Runs of equal prices are first found within short time buckets. Only the first and last run of
    each bucket are then compared across the offer, merging consecutive runs with the same price.
    """
    offer_key = ["product_id", "seller_id"]
    observations = (
        events.filter(all_not_null(*offer_key, "event_time") & is_action(LIKE, INTENT))
        .filter(has_usable_price())
        .groupBy(*offer_key, col("event_time").alias("valid_from"))
        .agg(F.min("price").alias("price"))
        .withColumn("stretch", period_number("valid_from", _TIME_BUCKET_SECONDS))
    )
    is_price_change = ~col("price").eqNullSafe(col("previous_price"))
    bucket_window = Window.partitionBy(*offer_key, "stretch").orderBy("valid_from")
    runs = (
        observations.withColumn("previous_price", lag("price").over(bucket_window))
        .filter(is_price_change)
        .withColumn("valid_to", lead("valid_from").over(bucket_window))
    )

    # Interior runs are already complete; they stay partitioned by bucket and pass through unchanged.
    is_interior_run = all_not_null("previous_price", "valid_to")
    merge_window = Window.partitionBy(*offer_key, "inner_stretch").orderBy("valid_from")
    previous_price = coalesce("previous_price", lag("price").over(merge_window))
    next_change = when(is_price_change, col("valid_from")).otherwise(col("valid_to"))
    lookahead_window = merge_window.orderBy(desc("valid_from")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        runs.withColumn("inner_stretch", when(is_interior_run, col("stretch")))
        .withColumn("previous_price", previous_price)
        .withColumn(
            "valid_to", coalesce("valid_to", F.min(next_change).over(lookahead_window))
        )
        .filter(is_price_change)
        .select(*offer_key, "valid_from", "valid_to", "price", "previous_price")
    )
