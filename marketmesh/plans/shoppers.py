"""User behaviour analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from marketmesh.analytics import shoppers
from marketmesh.analytics.lookalikes import lookalike_users
from marketmesh.plans import sql
from marketmesh.sources.tables import read_events

_MOMENTS = """moments AS (
    SELECT DISTINCT user_id, product_id, event_time, action_type FROM ev
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
)"""


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with ten or more events in one 10-second window and summarise their bursts."""
    return shoppers.burst_users(read_events(spark, data_dir))


BURST_USERS_SQL = f"""
WITH {sql.EVENTS},
paced AS (
    SELECT user_id, product_id, {sql.WINDOW_START} AS window_start,
           count(event_time) OVER (PARTITION BY user_id, {sql.WINDOW_START}) AS pace
    FROM ev WHERE user_id IS NOT NULL
)
SELECT user_id, count(DISTINCT window_start) FILTER (pace >= 10) AS burst_windows,
       max(pace) AS peak_events, min(window_start) FILTER (pace >= 10) AS first_burst,
       count(DISTINCT product_id) FILTER (pace >= 10) AS burst_products,
       count(DISTINCT product_id) AS all_products
FROM paced GROUP BY user_id HAVING max(pace) >= 10
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the like-intent-purchase funnel and mean time to conversion per category."""
    return shoppers.conversion_funnel(read_events(spark, data_dir))


CONVERSION_FUNNEL_SQL = f"""
WITH {sql.EVENTS}, {_MOMENTS},
likes AS (
    SELECT user_id, product_id, product_cat, event_time AS liked_at FROM ev
    WHERE action_type = 'AIME'
        AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id ORDER BY event_time, product_cat NULLS LAST) = 1
), intents AS (
    SELECT *, (SELECT min(event_time) FROM moments AS m
               WHERE m.user_id = likes.user_id AND m.product_id = likes.product_id
                   AND action_type = 'VOUT' AND event_time >= liked_at) AS wanted_at
    FROM likes
), purchases AS (
    SELECT *, (SELECT min(event_time) FROM moments AS m
               WHERE m.user_id = intents.user_id AND m.product_id = intents.product_id
                   AND action_type = 'ACHAT' AND event_time >= wanted_at) AS bought_at
    FROM intents
)
SELECT product_cat, count(*) AS liked, count(wanted_at) AS wanted, count(bought_at) AS bought,
       count(bought_at) / count(*) AS conversion,
       avg(epoch_us(bought_at) - epoch_us(liked_at)) / 1e6 AS mean_seconds
FROM purchases GROUP BY product_cat
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the last like or intent on that product in the prior 24 hours."""
    return shoppers.purchase_attribution(read_events(spark, data_dir))


PURCHASE_ATTRIBUTION_SQL = f"""
WITH {sql.EVENTS}, {_MOMENTS}
SELECT purchase.user_id, purchase.product_id, purchase.event_time AS purchase_time,
       count(touch.event_time) AS touches, max(touch.event_time) AS touch_time,
       last(touch.action_type ORDER BY touch.event_time, touch.action_type) AS touch_action
FROM moments AS purchase
LEFT JOIN (SELECT * FROM moments WHERE action_type IN ('AIME', 'VOUT')) AS touch
    ON touch.user_id = purchase.user_id AND touch.product_id = purchase.product_id
    AND touch.event_time BETWEEN purchase.event_time - INTERVAL 24 HOUR AND purchase.event_time
WHERE purchase.action_type = 'ACHAT' GROUP BY 1, 2, 3
"""


def daily_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts defined by first active date."""
    return shoppers.daily_retention(read_events(spark, data_dir))


DAILY_RETENTION_SQL = f"""
WITH {sql.EVENTS},
active AS (
    SELECT DISTINCT user_id, event_time::DATE AS day FROM ev
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), cohorts AS (
    SELECT user_id, min(day) AS cohort_date, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM active GROUP BY user_id
)
SELECT cohort_date, (day - cohort_date)::INT AS day_offset, count(*) AS active_users, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) GROUP BY cohort_date, day, cohort_size
"""


def approx_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with five or more products each and at least 60% product overlap."""
    return lookalike_users(read_events(spark, data_dir))
