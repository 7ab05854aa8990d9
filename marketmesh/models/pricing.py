"""Estimate initial prices for new products from category medians and seller markups."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    median,
    struct,
    when,
)

from marketmesh.functions.events import (
    all_not_null,
    earliest_non_null,
    has_usable_price,
    normalize_text,
)
from marketmesh.storage.scratch import save

# A seller's markup is smoothed with a prior of this many zero-markup products. Each product's log
# markup is clipped to the maximum below, which limits the effect of placeholder prices.
_SELLER_PRIOR = 4
_MAX_MARKUP = 1.5

# Log prices beyond this would overflow or underflow a double when exponentiated.
_MAX_LOG_PRICE = 700.0


def _clamp(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))


def _median_log_price() -> Column:
    """Return the median log price, rounding inputs to two decimals to bound their cardinality."""
    return median(floor(log("first_price") * 100 + 0.5)) / 100


def estimate_prices(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``(product_id, first_price, estimate)`` for products first priced from ``cutoff`` on.

    The estimate is the category's median first price, falling back to the global median, times the
    seller's average markup. Both are fitted only on events before the cutoff.
    """
    first_event = F.min(struct("event_time", "price"))
    is_new = first_event["event_time"] >= lit(cutoff)

    def first_value_without_leakage(name: str) -> Column:
        first_seen = F.min(when(all_not_null(name), col("event_time")))
        return when(is_new | (first_seen < lit(cutoff)), earliest_non_null(name))

    products = save(
        events.filter(all_not_null("product_id", "event_time") & has_usable_price())
        .groupBy("product_id")
        .agg(
            is_new.alias("is_new"),
            first_event["price"].alias("first_price"),
            normalize_text(first_value_without_leakage("product_cat")).alias(
                "category"
            ),
            first_value_without_leakage("seller_id").alias("seller_id"),
        )
    ).rows
    is_training = ~col("is_new")
    global_median = (
        products.filter(is_training).agg(_median_log_price()).first()[0] or 0.0
    )
    category_median = _median_log_price().alias("usual")
    category_baselines = save(
        products.filter(is_training).groupBy("category").agg(category_median)
    )
    with_baseline = products.join(category_baselines.rows, "category", "left").fillna(
        global_median, ["usual"]
    )

    residual = _clamp(log("first_price") - col("usual"), _MAX_MARKUP)
    markup = (F.sum(residual) / (count("*") + _SELLER_PRIOR)).alias("markup")
    seller_markups = save(
        with_baseline.filter(is_training).groupBy("seller_id").agg(markup)
    )
    log_estimate = _clamp(col("usual") + coalesce("markup", lit(0.0)), _MAX_LOG_PRICE)
    return (
        with_baseline.filter("is_new")
        .join(seller_markups.rows, "seller_id", "left")
        .select("product_id", "first_price", exp(log_estimate).alias("estimate"))
    )
