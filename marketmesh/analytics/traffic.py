"""Traffic analytics: rollups, gap-filled time series, spike detection and daily heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_distinct,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from marketmesh.functions.events import action_counts, all_not_null, sums
from marketmesh.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    period_number,
    period_start,
    utc_date,
)
from marketmesh.operators.windows import window_action_counts
from marketmesh.schema import WINDOW_SECONDS
from marketmesh.storage.scratch import save

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def window_rollups(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Roll up action counts by minute, hour and day, with the peak window (earliest on ties)."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            period_start("window_start", seconds).alias("period_start"),
        )
        for grain, seconds in GRAINS.items()
    )
    peak_window = F.min(struct(-col("count"), "window_start"))
    return (
        window_action_counts(events, window_seconds)
        .select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "action_type")
        .agg(
            F.sum("count").alias("count"),
            F.count("*").alias("active_windows"),
            F.max("count").alias("peak_count"),
            peak_window["window_start"].alias("peak_start"),
        )
    )


def dense_series(events: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Return gap-filled windows for dates with events, with rolling-minute and daily running totals.

    The series is partitioned by date. The last windows of each date are replicated into the next
    one at negative slots, so that the rolling total carries across midnight.
    """
    if MINUTE % window_seconds:
        raise ValueError("a minute must be a whole number of windows")
    slots_per_day = DAY // window_seconds
    lookback = MINUTE // window_seconds - 1
    count_cols = ("likes", "intents", "purchases", "total_actions")
    day, slot = col("day"), col("slot")
    counts = save(
        events.filter(all_not_null("event_time"))
        .groupBy(
            period_number("event_time", DAY).alias("day"),
            pmod(period_number("event_time", window_seconds), lit(slots_per_day)).alias(
                "slot"
            ),
        )
        .agg(*action_counts(), F.count("*").alias("total_actions"))
    ).rows
    day_offsets = sequence(lit(0), (slot >= slots_per_day - lookback).cast("int"))
    counts_with_overlap = counts.withColumn("ahead", explode(day_offsets)).select(
        (day + col("ahead")).alias("day"),
        (slot - col("ahead") * slots_per_day).alias("slot"),
        *count_cols,
    )
    all_slots = explode(sequence(lit(0), lit(slots_per_day - 1))).alias("slot")
    time_spine = counts.select("day").distinct().select("day", all_slots)

    day_window = Window.partitionBy("day").orderBy("slot")
    same_day_actions = when(slot >= 0, col("total_actions"))
    return (
        counts_with_overlap.unionByName(time_spine, allowMissingColumns=True)
        .fillna(0, count_cols)
        .repartition("day")
        .groupBy("day", "slot")
        .agg(*sums(*count_cols))
        .withColumn(
            "last_minute",
            F.sum("total_actions").over(day_window.rangeBetween(-lookback, 0)),
        )
        .withColumn("day_so_far", F.sum(same_day_actions).over(day_window))
        .filter(slot >= 0)
        .withColumn(
            "window_start", timestamp_seconds(day * DAY + slot * window_seconds)
        )
        .select("window_start", *count_cols, "last_minute", "day_so_far")
    )


def traffic_spikes(
    events: DataFrame, min_events: int = 5, factor: int = 5
) -> DataFrame:
    """Find minutes in which a product's event count exceeds ``factor`` times its prior-hour mean.

    The window function runs over one row per product and minute, regardless of event volume.
    """
    minutes_per_hour = HOUR // MINUTE
    prior_hour_window = (
        Window.partitionBy("product_id")
        .orderBy("minute")
        .rangeBetween(-minutes_per_hour, -1)
    )
    count = col("events")
    return (
        events.filter(all_not_null("product_id", "event_time"))
        .groupBy("product_id", period_number("event_time", MINUTE).alias("minute"))
        .agg(F.count("*").alias("events"), count_distinct("user_id").alias("users"))
        .withColumn(
            "prior_hour", coalesce(F.sum(count).over(prior_hour_window), lit(0))
        )
        .filter(
            (count >= min_events)
            & (count * minutes_per_hour > col("prior_hour") * factor)
        )
        .withColumn("minute_start", timestamp_seconds(col("minute") * MINUTE))
        .select("product_id", "minute_start", "events", "prior_hour", "users")
    )


def hot_products(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find products with at least ``share`` of a date's events, using one sketch per date.

    Products below half that share are never returned. A frequent-items sketch tracking
    ``16 / share`` items has an error under a quarter of the share, so the cutoff is three quarters.
    """
    k = int(2 / share)
    max_items_tracked = int(16 / share)
    top_products = call_function(
        "approx_top_k", col("product_id"), lit(k), lit(max_items_tracked)
    )
    return (
        events.filter(all_not_null("product_id", "event_time"))
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(top_products.alias("leaders"), F.count("*").alias("day_events"))
        .select("event_date", inline("leaders"), "day_events")
        .toDF("event_date", "product_id", "events_estimate", "day_events")
        .filter(col("events_estimate") >= col("day_events") * share * 0.75)
    )
