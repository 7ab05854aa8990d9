"""User analytics: activity bursts, conversion funnel, purchase attribution and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    col,
    collect_set,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from marketmesh.functions.events import all_not_null, is_action
from marketmesh.functions.time import (
    DAY,
    MINUTE,
    period_number,
    period_start,
    plus_seconds,
    seconds_between,
    utc_date,
)
from marketmesh.operators.ordering import with_running_aggregates
from marketmesh.operators.skew import salted_join
from marketmesh.schema import INTENT, LIKE, PURCHASE, USER_ACTIONS, WINDOW_SECONDS
from marketmesh.storage.scratch import save

USER_PRODUCT_KEY = ["user_id", "product_id"]


def burst_users(
    events: DataFrame, min_events: int = 10, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Find users with at least ``min_events`` in one window, with burst and total product counts."""
    window_start = period_start("event_time", window_seconds).alias("window_start")
    actions = events.filter(all_not_null("user_id")).select(
        *USER_PRODUCT_KEY, window_start
    )
    # Materialize so that Spark knows the size and can broadcast it if small or split skewed joins.
    bursts = save(
        actions.filter(all_not_null("window_start"))
        .groupBy("user_id", "window_start")
        .count()
        .filter(col("count") >= min_events)
    ).rows
    product_counts = (
        actions.join(bursts, "user_id", "left_semi")
        .join(bursts, ["user_id", "window_start"], "left")
        .groupBy(*USER_PRODUCT_KEY)
        .agg(bool_or(col("count").isNotNull()).alias("in_burst"))
        .groupBy("user_id")
        .agg(
            F.count(when(col("in_burst"), col("product_id"))).alias("burst_products"),
            F.count("product_id").alias("all_products"),
        )
    )
    summary = bursts.groupBy("user_id").agg(
        F.count("*").alias("burst_windows"),
        F.max("count").alias("peak_events"),
        F.min("window_start").alias("first_burst"),
    )
    return summary.join(product_counts, "user_id")


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count user-product pairs at each funnel stage (like, intent, purchase) per category.

    A pair enters at its first like, under the smallest non-null category at that timestamp. Each
    later stage is the first matching action at or after the previous stage.
    """
    funnel_events = save(
        events.filter(
            all_not_null(*USER_PRODUCT_KEY, "event_time")
            & is_action(LIKE, INTENT, PURCHASE)
        )
        .groupBy(*USER_PRODUCT_KEY, "action_type", "event_time")
        .agg(F.min("product_cat").alias("product_cat"))
    ).rows
    first_like = F.min(struct("event_time", isnull("product_cat"), "product_cat"))
    likes = save(
        funnel_events.filter(is_action(LIKE))
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            first_like["product_cat"].alias("product_cat"),
            first_like["event_time"].alias("entered"),
        )
    ).rows.withColumn("reached", col("entered"))

    def advance_stage(pairs: DataFrame, action: str) -> DataFrame:
        stage_events = funnel_events.filter(is_action(action)).select(
            *USER_PRODUCT_KEY, "event_time"
        )
        return (
            salted_join(stage_events, pairs, USER_PRODUCT_KEY)
            .filter(col("event_time") >= col("reached"))
            .groupBy(*USER_PRODUCT_KEY, "product_cat", "entered")
            .agg(F.min("event_time").alias("reached"))
        )

    def label_stage(pairs: DataFrame, stage: str) -> DataFrame:
        elapsed_seconds = seconds_between("entered", "reached").alias("seconds")
        return pairs.select("product_cat", lit(stage).alias("stage"), elapsed_seconds)

    intents = save(advance_stage(likes, INTENT)).rows
    purchases = advance_stage(intents, PURCHASE)
    stages = (
        label_stage(likes, "liked")
        .union(label_stage(intents, "wanted"))
        .union(label_stage(purchases, "bought"))
    )
    counts = {
        name: count_if(col("stage") == name) for name in ("liked", "wanted", "bought")
    }
    return stages.groupBy("product_cat").agg(
        *(count.alias(name) for name, count in counts.items()),
        (counts["bought"] / counts["liked"]).alias("conversion"),
        avg(when(col("stage") == "bought", col("seconds"))).alias("mean_seconds"),
    )


def purchase_attribution(events: DataFrame, lookback_seconds: int = DAY) -> DataFrame:
    """Return each purchase with its touch count and last touch within the lookback window.

    A touch is a like or an intent. To avoid a range join, each touch emits +1 when it occurs and -1
    when it expires, and each purchase reads the running sum. Intents take precedence over likes
    with the same timestamp.
    """
    is_touch = ~is_action(PURCHASE)
    deltas = when(is_touch, array(lit(1), lit(-1))).otherwise(array(lit(0)))
    offset_seconds = when(col("step") < 0, lookback_seconds).otherwise(0)
    timeline = (
        events.filter(
            all_not_null(*USER_PRODUCT_KEY, "event_time") & is_action(*USER_ACTIONS)
        )
        .select(*USER_PRODUCT_KEY, "event_time", "action_type")
        .distinct()
        .withColumn("step", explode(deltas))
        .withColumn("at", plus_seconds("event_time", offset_seconds))
    )
    running_touches = with_running_aggregates(
        timeline,
        USER_PRODUCT_KEY,
        block=period_number("at", MINUTE),
        order=["at", desc("step")],
        touches=(F.sum, col("step")),
        last_like=(F.max, when(is_action(LIKE), col("event_time"))),
        last_intent=(F.max, when(is_action(INTENT), col("event_time"))),
    )
    touch_time = when(col("touches") > 0, greatest("last_like", "last_intent"))
    touch_action = when(touch_time == col("last_intent"), INTENT).when(
        touch_time == col("last_like"), LIKE
    )
    return running_touches.filter(col("step") == 0).select(
        *USER_PRODUCT_KEY,
        col("event_time").alias("purchase_time"),
        "touches",
        touch_time.alias("touch_time"),
        touch_action.alias("touch_action"),
    )


def daily_retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of users grouped by first active date.

    Each user's date set and each cohort's window partition are bounded by the number of dates.
    """
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy("user_id")
        .agg(collect_set(utc_date("event_time")).alias("dates"))
        .select(array_min("dates").alias("cohort_date"), explode("dates").alias("date"))
        .groupBy("cohort_date", datediff("date", "cohort_date").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )
