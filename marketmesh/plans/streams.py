"""Queries that run the streaming jobs over the event archive.

When the result depends on arrival order, the archive is replayed as one batch per UTC date of
``landed_at``. Otherwise the archive files are streamed directly.
"""

from pyspark.sql import DataFrame, SparkSession

from marketmesh.operators.windows import document_listing
from marketmesh.plans import sql
from marketmesh.session import cached
from marketmesh.sources.stored_graph import StoredGraph
from marketmesh.sources.tables import read_events, stream_table
from marketmesh.storage.scratch import create_scratch_folder
from marketmesh.streaming.graph import (
    DegreeChangelogJob,
    DegreeEstimateJob,
    GraphDeltaJob,
    RecentGraphJob,
)
from marketmesh.streaming.intents import IntentOutcomeJob
from marketmesh.streaming.job import StreamJob, run_available_now, replay_by_day
from marketmesh.streaming.listings import ListingJob
from marketmesh.streaming.novelty import NoveltyJob, build_known_keys
from marketmesh.streaming.sessions import SessionJob
from marketmesh.streaming.sightings import DeduplicateEventsJob
from marketmesh.streaming.windows import (
    ActiveIdsJob,
    SlidingActivityJob,
    WindowChangelogJob,
    WindowMetricsJob,
)

_ON_TIME = f"""on_time AS (
    SELECT * FROM delivered WHERE {sql.WINDOW_START} + INTERVAL 10 SECOND > watermark
)"""


def _run_daily_replay(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark, "stream"))
    return replay_by_day(job, read_events(spark, data_dir))


def _run_on_archive_stream(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark, "stream"), **options)
    return run_available_now(job, stream_table(spark, data_dir, "interactions"))


def stream_window_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the running count of every window and action updated by each daily batch."""
    return _run_daily_replay(WindowChangelogJob, spark, data_dir)


STREAM_WINDOW_CHANGELOG_SQL = f"""
WITH {sql.EVENTS}, {sql.DELIVERED}, {_ON_TIME}
SELECT delivery_date, window_start, action_type,
       (sum(count(*)) OVER (
           PARTITION BY window_start, action_type ORDER BY delivery_date))::BIGINT AS count
FROM (SELECT *, {sql.WINDOW_START} AS window_start FROM on_time) GROUP BY 1, 2, 3
"""


def stream_watermark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update window documents with late events until the watermark closes each window."""
    return document_listing(_run_daily_replay(WindowMetricsJob, spark, data_dir)).drop(
        "window_key"
    )


STREAM_WATERMARK_DOCUMENTS_SQL = f"""
WITH {sql.EVENTS}, {sql.DELIVERED}, {_ON_TIME}, {sql.documents("on_time")}
SELECT * EXCLUDE (window_key) FROM documents
"""


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, purchases and revenue per category in 60s windows sliding every 10s."""
    return _run_daily_replay(SlidingActivityJob, spark, data_dir)


STREAM_SLIDING_ACTIVITY_SQL = f"""
WITH {sql.EVENTS}, {sql.DELIVERED}
SELECT window_start, product_cat, count(*) AS events,
       count(*) FILTER (action_type = 'ACHAT') AS purchases,
       coalesce(sum(price) FILTER (action_type = 'ACHAT' AND {sql.USABLE_PRICE}), 0) AS revenue
FROM (SELECT *, {sql.WINDOW_START} - to_seconds(unnest(range(0, 60, 10))) AS window_start
      FROM delivered)
WHERE window_start + INTERVAL 60 SECOND > watermark
GROUP BY ALL
"""


def stream_graph_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each vertex and edge exactly once, with the date of the first batch containing it."""
    return _run_daily_replay(GraphDeltaJob, spark, data_dir).drop("label")


STREAM_GRAPH_DELTAS_SQL = f"""
WITH {sql.ARCHIVE_GRAPH}
SELECT kind, id, type, src, dst, action, min(landed_at)::DATE AS delivery_date
FROM (SELECT 'vertex' AS kind, * FROM vertex_mentions
      UNION ALL BY NAME SELECT 'edge' AS kind, * FROM edge_mentions)
GROUP BY ALL
"""


def stream_degree_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the updated degree of every id that gained an edge in each daily batch."""
    return _run_daily_replay(DegreeChangelogJob, spark, data_dir)


STREAM_DEGREE_CHANGELOG_SQL = f"""
WITH {sql.ARCHIVE_GRAPH},
new_edges AS (
    SELECT src, dst, min(landed_at)::DATE AS delivery_date
    FROM edge_mentions GROUP BY src, dst, action
)
SELECT delivery_date, id,
       (sum(count(*)) OVER (PARTITION BY id ORDER BY delivery_date))::BIGINT AS degree
FROM (SELECT delivery_date, unnest([src, dst]) AS id FROM new_edges) GROUP BY 1, 2
"""


def stream_recent_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain only the edges seen in the last 24 hours of event time to bound the graph size."""
    return _run_daily_replay(RecentGraphJob, spark, data_dir)


STREAM_RECENT_GRAPH_SQL = f"""
WITH {sql.ARCHIVE_GRAPH}
SELECT src, dst, action, max(event_time) AS last_seen FROM edge_mentions GROUP BY ALL
HAVING last_seen > (SELECT max(event_time) FROM ev) - INTERVAL 24 HOUR
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, regardless of how late a duplicate arrives."""
    return _run_daily_replay(DeduplicateEventsJob, spark, data_dir)


STREAM_DROP_RESENDS_SQL = f"""
WITH {sql.EVENTS}
SELECT * EXCLUDE (landed_at), min(landed_at)::DATE AS delivery_date FROM ev GROUP BY ALL
"""


def stream_listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each product's latest seller, category and price from out-of-order events."""
    return _run_daily_replay(ListingJob, spark, data_dir)


STREAM_LISTING_UPSERT_SQL = f"""
WITH {sql.EVENTS}
SELECT product_id, seller_id, product_cat, price,
       min(event_time) OVER (PARTITION BY product_id) AS first_seen, event_time AS last_seen,
       count(*) OVER (PARTITION BY product_id) AS events
FROM ev WHERE product_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY event_time DESC, landed_at DESC, seller_id DESC NULLS LAST,
             product_cat DESC NULLS LAST, price DESC NULLS LAST) = 1
"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's events into sessions that end after more than 30 minutes of inactivity."""
    return _run_on_archive_stream(SessionJob, spark, data_dir)


STREAM_SESSIONS_SQL = f"""
WITH {sql.EVENTS},
marked AS (
    SELECT *, event_time > lag(event_time) OVER (
               PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM ev WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(DISTINCT product_id) AS products,
       count(*) FILTER (action_type = 'ACHAT') AS purchases
FROM numbered GROUP BY user_id, visit
"""


def stream_intent_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each purchase intent as bought within one hour, abandoned, or still open."""
    return _run_on_archive_stream(IntentOutcomeJob, spark, data_dir)


STREAM_INTENT_OUTCOMES_SQL = f"""
WITH {sql.EVENTS}
SELECT intent.user_id, intent.product_id, intent.event_time AS intent_time,
       min(purchase.event_time) AS purchase_time,
       CASE WHEN min(purchase.event_time) IS NOT NULL THEN 'bought'
            WHEN intent.event_time + INTERVAL 1 HOUR < (SELECT max(event_time) FROM ev)
            THEN 'abandoned' ELSE 'open' END AS outcome
FROM ev AS intent LEFT JOIN (SELECT * FROM ev WHERE action_type = 'ACHAT') AS purchase
    ON purchase.user_id = intent.user_id AND purchase.product_id = intent.product_id
    AND purchase.event_time BETWEEN intent.event_time AND intent.event_time + INTERVAL 1 HOUR
WHERE intent.action_type = 'VOUT' AND intent.user_id IS NOT NULL
    AND intent.product_id IS NOT NULL AND intent.event_time IS NOT NULL
GROUP BY 1, 2, 3
"""


def stream_novelty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour whose user, product or edge is not in the stored graph."""
    graph = StoredGraph.load(spark, data_dir)
    with cached(build_known_keys(graph.vertex_rows(), graph.edge_rows())) as known_keys:
        return _run_on_archive_stream(NoveltyJob, spark, data_dir, known=known_keys)


STREAM_NOVELTY_COUNTS_SQL = f"""
WITH {sql.EVENTS}, {sql.STORE}
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events,
       count(user_id) FILTER (
           user_id NOT IN (SELECT id FROM kept_vertices WHERE type = 'user')) AS new_user_events,
       count(product_id) FILTER (
           product_id NOT IN (SELECT id FROM kept_vertices WHERE type = 'product')
       ) AS new_product_events,
       count(user_id || product_id || action_type) FILTER (src IS NULL) AS new_edge_events
FROM ev LEFT JOIN kept_edges ON src = user_id AND dst = product_id AND action = action_type
WHERE event_time IS NOT NULL GROUP BY 1
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly distinct users, products and sellers without keeping their ids in state."""
    return _run_on_archive_stream(ActiveIdsJob, spark, data_dir)


def approx_stream_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every id's degree from a bounded sketch instead of keeping every edge in state."""
    return _run_on_archive_stream(DegreeEstimateJob, spark, data_dir)
