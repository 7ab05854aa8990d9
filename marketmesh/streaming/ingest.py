"""Ingest raw landing files into a typed event table and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from marketmesh.functions.time import utc_date
from marketmesh.schema import EVENT_DDL, EVENT_FIELDS, JSON_KEYS
from marketmesh.session import cached, ensure_min_parallelism
from marketmesh.sources.landing import decode_lines, empty_files, split_lines
from marketmesh.storage.tables import VersionedTable
from marketmesh.streaming.job import StreamJob

ACCEPTED = "accepted"


def validate_files(files: DataFrame) -> DataFrame:
    """Return a record with a validation ``outcome`` for each non-blank line and each blank file.

    The outcome is ``empty_file``, ``malformed``, ``bad_<key>`` for the first key with a missing or
    unparseable value, or ``accepted``. Rejected records keep their ``raw_text``.
    """
    outcome = when(isnull("line"), "empty_file").when(~col("is_object"), "malformed")
    for column, json_key in JSON_KEYS.items():
        outcome = outcome.when(isnull(column), f"bad_{json_key}")
    records = decode_lines(split_lines(files)).withColumn(
        "outcome", outcome.otherwise(ACCEPTED)
    )
    raw_text = when(col("outcome") != ACCEPTED, col("line")).alias("raw_text")
    return records.select(
        "file_name", "line_no", "landed_at", "outcome", raw_text, *EVENT_FIELDS
    )


class IngestJob(StreamJob):
    """Validates a stream of files and appends each record to ``events`` or ``quarantine``.

    If the stream monitors a folder, pass it as ``landing_dir`` so that zero-byte files are also
    quarantined.
    """

    input_columns = ("file_name", "landed_at", "body")
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, landing_dir: str | None = None):
        super().__init__(spark, path)
        self.landing_dir = landing_dir
        metadata_ddl = "landed_at timestamp, file_name string, line_no int"
        self.events = VersionedTable(
            spark, self.folder.child("events"), f"{EVENT_DDL}, {metadata_ddl}"
        )
        self.quarantine = VersionedTable(
            spark,
            self.folder.child("quarantine"),
            f"{metadata_ddl}, raw_text string, outcome string",
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if (
            self.landing_dir
            and (empty_files_df := empty_files(self.spark, self.landing_dir))
            is not None
        ):
            quarantined_df = self.quarantine.read_before(batch_id).filter(
                "outcome = 'empty_file'"
            )
            batch_df = batch_df.unionByName(
                empty_files_df.join(quarantined_df, "file_name", "left_anti")
            )
        is_accepted = col("outcome") == ACCEPTED
        with cached(validate_files(ensure_min_parallelism(batch_df))) as records:
            self.events.append(records.filter(is_accepted), batch_id)
            self.quarantine.append(records.filter(~is_accepted), batch_id)

    def result(self) -> DataFrame:
        """Return the load report: stored record and file counts by landing date and outcome."""
        columns = [utc_date("landed_at").alias("landed_date"), "outcome", "file_name"]
        accepted_df = self.events.read().withColumn("outcome", lit(ACCEPTED))
        return (
            accepted_df.select(*columns)
            .unionByName(self.quarantine.read().select(*columns))
            .groupBy("landed_date", "outcome")
            .agg(
                count("*").alias("record_count"),
                count_distinct("file_name").alias("file_count"),
            )
        )
