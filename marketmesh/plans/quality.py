"""Data quality audits of the event feed and the published window documents."""

from pyspark.sql import DataFrame, SparkSession

from marketmesh.analytics import quality
from marketmesh.plans import sql
from marketmesh.sources.tables import read_events, read_table


def event_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid values per landing date and field."""
    return quality.field_profile(read_events(spark, data_dir))


EVENT_QUALITY_PROFILE_SQL = f"""
WITH {sql.EVENTS},
checks AS (
    SELECT landed_at::DATE AS landed_date,
           unnest(['event_time', 'user_id', 'product_id', 'seller_id',
                   'user_city', 'product_cat', 'action_type', 'price']) AS field,
           unnest([event_time > landed_at,
                   NOT regexp_full_match(user_id, 'usr_[0-9]+'),
                   NOT regexp_full_match(product_id, 'prod_[0-9]+'),
                   NOT regexp_full_match(seller_id, 'sel_[0-9]+'),
                   user_city = '' OR user_city <> trim(user_city, ' '),
                   product_cat = '' OR product_cat <> trim(product_cat, ' '),
                   action_type NOT IN ('AIME', 'VOUT', 'ACHAT'),
                   isnan(price) OR price < 5 OR price > 2500]) AS is_odd
    FROM ev
)
SELECT landed_date, field, count(*) AS row_count,
       count(*) FILTER (is_odd IS NULL) AS null_count, count(*) FILTER (is_odd) AS odd_count
FROM checks GROUP BY ALL
"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events the live window job would drop at each of seven watermark delays."""
    return quality.late_events(read_events(spark, data_dir))


LATE_EVENT_AUDIT_SQL = f"""
WITH {sql.EVENTS},
clocked AS (
    SELECT landed_at::DATE AS landed_date, {sql.WINDOW_START} + INTERVAL 10 SECOND AS window_end,
           max(event_time) OVER (
               ORDER BY time_bucket(INTERVAL 10 SECOND, landed_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 10 SECOND PRECEDING) AS clock
    FROM ev WHERE event_time IS NOT NULL
)
SELECT landed_date, delay_seconds, count(*) AS dated_rows,
       count(*) FILTER (window_end <= clock - to_seconds(delay_seconds)) AS late_rows,
       count(DISTINCT window_end) FILTER (
           window_end <= clock - to_seconds(delay_seconds)) AS windows_hit
FROM (SELECT *, unnest([0, 10, 30, 60, 300, 3600, 86400]) AS delay_seconds FROM clocked)
GROUP BY ALL
"""


def audit_metric_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each window file against counts recomputed from the archive.

    The status is the first match among ``missing``, ``unreadable``, ``misnamed``,
    ``bad_total``, ``no_events``, ``stale`` and ``ok``.
    """
    metric_files = read_table(spark, data_dir, "metric_files")
    return quality.reconcile_metric_files(metric_files, read_events(spark, data_dir))


AUDIT_METRIC_FILES_SQL = f"""
WITH {sql.EVENTS}, {sql.documents()},
bodies AS MATERIALIZED (
    SELECT file_name, CASE WHEN json_valid(body) THEN body END AS body FROM metric_files
), stated AS (
    SELECT file_name,
           coalesce(json_type(body, 'window_start') = 'VARCHAR'
               AND json_type(body, 'window_end') = 'VARCHAR'
               AND json_type(body, 'actions') = 'OBJECT'
               AND json_type(body, 'total_actions') IN ('BIGINT', 'UBIGINT')
               AND list_has_all(['BIGINT', 'UBIGINT'], json_type(body, '$.actions.*')),
               false) AS is_readable,
           replace('window_' || (body ->> 'window_start') || '__' || (body ->> 'window_end')
               || '.json', ':', '-') AS stated_name,
           try_cast(json_extract(body, 'actions') AS MAP(VARCHAR, BIGINT)) AS stated_actions,
           try_cast(body ->> 'total_actions' AS BIGINT) AS stated_total
    FROM bodies
), recount AS (
    SELECT window_key || '.json' AS file_name, total_actions,
           actions::JSON::MAP(VARCHAR, BIGINT) AS actions
    FROM documents
)
SELECT file_name,
       CASE WHEN is_readable IS NULL THEN 'missing'
            WHEN NOT is_readable THEN 'unreadable'
            WHEN stated_name <> file_name THEN 'misnamed'
            WHEN stated_total <> coalesce(list_sum(map_values(stated_actions)), 0) THEN 'bad_total'
            WHEN total_actions IS NULL THEN 'no_events'
            WHEN list_sort(map_entries(stated_actions)) <> map_entries(actions) THEN 'stale'
            ELSE 'ok' END AS status,
       CASE WHEN is_readable THEN stated_total END AS stored_total,
       coalesce(total_actions, 0) AS actual_total
FROM stated FULL JOIN recount USING (file_name)
"""
