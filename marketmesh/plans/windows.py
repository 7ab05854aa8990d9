"""Time-window aggregations over the event archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from marketmesh.analytics import traffic
from marketmesh.functions.documents import window_key
from marketmesh.operators import windows
from marketmesh.plans import sql
from marketmesh.schema import WINDOW_SECONDS
from marketmesh.sources.tables import read_events, read_table
from marketmesh.storage.metrics import MetricFileTable, export_files, read_files
from marketmesh.storage.scratch import bound_task_size, create_scratch_folder

_COUNTS = f"""counts AS (
    SELECT {sql.WINDOW_START} AS window_start,
           {sql.WINDOW_START} + INTERVAL 10 SECOND AS window_end,
           action_type, count(*) AS count
    FROM ev WHERE event_time IS NOT NULL GROUP BY ALL
)"""


def window_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived events per 10-second window and action."""
    return windows.window_action_counts(read_events(spark, data_dir))


WINDOW_ACTION_COUNTS_SQL = f"WITH {sql.EVENTS}, {_COUNTS} SELECT * FROM counts"


def ordered_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts per 10-second window and action, sorted and with a global row number."""
    return windows.in_series_order(window_action_counts(spark, data_dir))


ORDERED_WINDOW_COUNTS_SQL = f"""
WITH {sql.EVENTS}, {_COUNTS}
SELECT *, row_number() OVER (ORDER BY window_start, action_type NULLS FIRST) AS position FROM counts
"""


def window_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each 10-second window's bounds, action counts and total as compact JSON, in order."""
    documents = windows.window_documents(read_events(spark, data_dir))
    return documents.orderBy("window_start", "window_end").select(
        window_key().alias("window_key"), to_json(struct("*")).alias("document")
    )


WINDOW_JSON_SQL = f"""
WITH {sql.EVENTS}, {sql.documents()}
SELECT window_key,
       printf('{{"window_start":"%s","window_end":"%s","actions":%s,"total_actions":%d}}',
              window_start, window_end, actions, total_actions) AS document
FROM documents
"""


def backfill_window_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute all windows, including late events, and upsert into a copy of the metric files."""
    table = MetricFileTable(
        spark, output_dir or create_scratch_folder(spark, "metrics")
    )
    if not table.exists():
        table.import_files(read_table(spark, data_dir, "metric_files"))
    table.upsert(
        windows.document_files(windows.window_documents(read_events(spark, data_dir)))
    )
    return table.read()


BACKFILL_WINDOW_METRICS_SQL = f"""
WITH {sql.EVENTS}, {sql.documents()}, {sql.FILES}
SELECT file_name,
       CASE WHEN files.body IS NULL THEN 'kept'
            WHEN metric_files.body IS NULL THEN 'inserted' ELSE 'replaced' END AS change,
       coalesce(files.body, metric_files.body) AS body
FROM files FULL JOIN metric_files USING (file_name)
"""


def export_window_files(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one indented JSON file per window, named by window key, and read the files back."""
    documents = windows.window_documents(read_events(spark, data_dir), window_seconds)
    export_dir = output_dir or create_scratch_folder(spark, "window-files")
    export_files(windows.document_files(documents), export_dir)
    return read_files(spark, export_dir).select("file_name", "body")


EXPORT_WINDOW_FILES_SQL = (
    f"WITH {sql.EVENTS}, {sql.documents()}, {sql.FILES} SELECT * FROM files"
)


def window_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the 10-second action counts by minute, hour and day, with each period's peak."""
    return traffic.window_rollups(read_events(spark, data_dir))


WINDOW_ROLLUPS_SQL = f"""
WITH {sql.EVENTS}, {_COUNTS}
SELECT grain, date_trunc(grain, window_start) AS period_start, action_type,
       sum(counts.count)::BIGINT AS count, count(*) AS active_windows,
       max(counts.count) AS peak_count,
       first(window_start ORDER BY counts.count DESC, window_start) AS peak_start
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM counts) AS counts
GROUP BY 1, 2, 3
"""


def dense_window_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled series of 10-second windows for each date with events.

    Each window includes a rolling one-minute total and a running total for the day.
    """
    return traffic.dense_series(read_events(spark, data_dir))


DENSE_WINDOW_SERIES_SQL = f"""
WITH {sql.EVENTS},
grid AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 10 SECOND)) AS window_start
    FROM (SELECT DISTINCT event_time::DATE::TIMESTAMP AS day FROM ev)
), filled AS (
    SELECT window_start, count(*) FILTER (action_type = 'AIME') AS likes,
           count(*) FILTER (action_type = 'VOUT') AS intents,
           count(*) FILTER (action_type = 'ACHAT') AS purchases, count(event_time) AS total_actions
    FROM grid LEFT JOIN ev ON window_start = {sql.WINDOW_START} GROUP BY 1
)
SELECT *,
       (sum(total_actions) OVER (
           ORDER BY window_start RANGE INTERVAL 50 SECOND PRECEDING))::BIGINT AS last_minute,
       (sum(total_actions) OVER (
           PARTITION BY window_start::DATE ORDER BY window_start))::BIGINT AS day_so_far
FROM filled
"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes where a product has at least five events and over 5x its prior-hour mean."""
    return bound_task_size(traffic.traffic_spikes(read_events(spark, data_dir)))


TRAFFIC_SPIKES_SQL = f"""
WITH {sql.EVENTS},
minutes AS (
    SELECT product_id, date_trunc('minute', event_time) AS minute_start,
           count(*) AS events, count(DISTINCT user_id) AS users
    FROM ev WHERE product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT product_id, minute_start, events,
       coalesce(sum(events) OVER (
           PARTITION BY product_id ORDER BY minute_start
           RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
       ), 0)::BIGINT AS prior_hour,
       users
FROM minutes QUALIFY events >= 5 AND 12 * events > prior_hour
"""


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products with at least 0.2% of a day's events, using one small sketch per day."""
    return traffic.hot_products(read_events(spark, data_dir))
