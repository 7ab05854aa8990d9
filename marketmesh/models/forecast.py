"""Forecast a day's hourly action counts as a daily level times an hour-of-day profile."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    lit,
    pmod,
    timestamp_seconds,
    try_divide,
    unix_date,
    weekday,
    when,
)

from marketmesh.functions.events import all_not_null, is_action
from marketmesh.functions.time import DAY, HOUR, period_number, utc_date
from marketmesh.schema import USER_ACTIONS
from marketmesh.storage.scratch import save

# A past day's weight in the daily level decays by this factor per day of age. The weight is boosted
# if the day has the same type (weekday or weekend) as the forecast day.
_DAILY_DECAY = 0.8
_SAME_DAY_TYPE_BOOST = 4.0
_SATURDAY = 5


def forecast_day(events: DataFrame, day: date) -> DataFrame:
    """Return the ``actual`` and ``forecast`` counts for each action and UTC hour of ``day``.

    The forecast uses only earlier days. The hourly profile is pooled across all actions and days,
    which smooths out noise from rare actions and traffic spikes.
    """
    hours_per_day = DAY // HOUR
    counts = save(
        events.filter(is_action(*USER_ACTIONS) & all_not_null("event_time"))
        .groupBy(
            utc_date("event_time").alias("date"),
            pmod(period_number("event_time", HOUR), lit(hours_per_day)).alias("hour"),
            "action_type",
        )
        .count()
    ).rows
    age = datediff(lit(day), "date")
    is_same_day_type = (weekday("date") >= _SATURDAY) == (day.weekday() >= _SATURDAY)
    weight = when(
        age > 0,
        _DAILY_DECAY**age * when(is_same_day_type, _SAME_DAY_TYPE_BOOST).otherwise(1.0),
    )
    total_weight = counts.select("date").distinct().agg(F.sum(weight)).scalar()

    hour_action_grid = events.sparkSession.range(hours_per_day, numPartitions=1).select(
        col("id").alias("hour"), explode(lit(list(USER_ACTIONS))).alias("action_type")
    )
    hourly_totals = (
        counts.unionByName(hour_action_grid, allowMissingColumns=True)
        .groupBy("hour", "action_type")
        .agg(
            F.sum(when(age == 0, col("count")).otherwise(0)).alias("actual"),
            F.sum(when(age > 0, col("count"))).alias("past"),
            F.sum(weight * col("count")).alias("weighted"),
        )
    )
    # These window functions run over only the 72 result rows.
    level = try_divide(
        F.sum("weighted").over(Window.partitionBy("action_type")), total_weight
    )
    hour_window = Window.partitionBy("hour")
    global_window = Window.partitionBy()
    profile = F.sum("past").over(hour_window) / F.sum("past").over(global_window)
    midnight = unix_date(lit(day)).cast("long") * DAY
    hour_start = timestamp_seconds(midnight + col("hour") * HOUR)
    return hourly_totals.select(
        hour_start.alias("hour_start"),
        "action_type",
        "actual",
        coalesce(level * profile, lit(0.0)).alias("forecast"),
    )
