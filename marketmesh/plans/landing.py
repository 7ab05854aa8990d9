"""Queries that ingest and export events in the JSON landing format."""

from pyspark.sql import DataFrame, SparkSession

from marketmesh.plans import sql
from marketmesh.schema import EVENT_FIELDS
from marketmesh.sources.landing import decode_files, land_events, read_landing
from marketmesh.sources.tables import read_events, read_table, stream_table
from marketmesh.storage.scratch import create_scratch_folder
from marketmesh.streaming.ingest import IngestJob
from marketmesh.streaming.job import run_available_now


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every non-blank line of the raw files, keeping any fields that can be parsed."""
    return decode_files(read_table(spark, data_dir, "landing_files"))


DECODE_EVENTS_SQL = (
    f"WITH {sql.LANDED_EVENTS} SELECT * EXCLUDE (landed_at, is_object) FROM ev"
)


def ingest_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw files into typed and quarantine tables, and report daily ingestion counts."""
    job = IngestJob(spark, output_dir or create_scratch_folder(spark, "ingest"))
    return run_available_now(job, stream_table(spark, data_dir, "landing_files"))


INGEST_EVENTS_SQL = f"""
WITH {sql.LANDED_EVENTS}
SELECT make_timestamp(epoch_us(files.landed_at))::DATE AS landed_date,
       CASE WHEN line_no IS NULL THEN 'empty_file'
            WHEN NOT is_object THEN 'malformed'
            WHEN event_time IS NULL THEN 'bad_timestamp'
            WHEN user_id IS NULL THEN 'bad_user_id'
            WHEN user_city IS NULL THEN 'bad_user_city'
            WHEN product_id IS NULL THEN 'bad_product_id'
            WHEN product_cat IS NULL THEN 'bad_product_cat'
            WHEN seller_id IS NULL THEN 'bad_seller_id'
            WHEN action_type IS NULL THEN 'bad_action_type'
            WHEN price IS NULL THEN 'bad_price'
            ELSE 'accepted' END AS outcome,
       count(*) AS record_count, count(DISTINCT file_name) AS file_count
FROM landing_files AS files LEFT JOIN ev USING (file_name)
GROUP BY ALL
"""


def land_events_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive as landing files that streaming jobs can replay, and read them back."""
    output_path = output_dir or create_scratch_folder(spark, "landing")
    land_events(read_events(spark, data_dir), output_path)
    return read_landing(spark, output_path).select(*EVENT_FIELDS)


LAND_EVENTS_JSON_SQL = f"""
WITH {sql.EVENTS}
SELECT * EXCLUDE (landed_at) REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM ev
"""
