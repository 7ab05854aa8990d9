"""Predicates and aggregates over the event columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, lower, nullif, struct, trim, when

from marketmesh.schema import INTENT, LIKE, PURCHASE


def is_action(*actions: str) -> Column:
    return col("action_type").isin(*actions)


def finite_price() -> Column:
    """Return the price, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return when(F.abs("price") < float("inf"), col("price"))


def has_usable_price() -> Column:
    """Check that the price is finite and positive, and therefore safe to sum and compare."""
    return (col("price") > 0) & (col("price") < float("inf"))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a town or category, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    condition = lit(True)
    for col_name in columns:
        condition &= col(col_name).isNotNull()
    return condition


def earliest_non_null(col_name: str) -> Column:
    """Aggregate to the first non-null value by event time, breaking ties by smallest value."""
    return F.min(when(all_not_null(col_name), struct("event_time", col_name)))[col_name]


def action_counts() -> list[Column]:
    """Return the count aggregates ``likes``, ``intents`` and ``purchases``."""
    return [
        count_if(is_action(LIKE)).alias("likes"),
        count_if(is_action(INTENT)).alias("intents"),
        count_if(is_action(PURCHASE)).alias("purchases"),
    ]


def revenue() -> Column:
    """Sum the finite, positive purchase prices as ``revenue``."""
    amount = when(is_action(PURCHASE) & has_usable_price(), col("price")).otherwise(0.0)
    return F.sum(amount).alias("revenue")


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(col_name).alias(col_name) for col_name in columns]
