"""Deduplicate a stream, emitting each distinct row exactly once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from marketmesh.functions.time import utc_date
from marketmesh.schema import EVENT_DDL, EVENT_FIELDS
from marketmesh.storage.tables import VersionedTable
from marketmesh.streaming.job import STATE_ON_DISK, StreamJob

# Spark rejects chained aggregations in update mode, as rows may be re-emitted or arrive late at the
# second operator. Deduplicated rows are emitted once and have no watermark, so neither applies.
SKIP_CORRECTNESS_CHECK_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def batch_marker() -> Column:
    """Return a timestamp identifying the micro-batch. It is checkpointed, so stable across replays.

    The clock is not monotonic, so markers are only compared for equality.
    """
    return current_timestamp()


def delivery_date() -> Column:
    return utc_date("landed_at").alias("delivery_date")


def flag_first_seen(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each batch's distinct keys with ``is_first`` and the minimum of each non-key column.

    Requires update mode. Streaming ``dropDuplicates`` would shuffle every row of a hot key to one
    task, whereas partial aggregation combines them before the shuffle. ``is_first`` is true while
    all of a key's batch markers are equal. There is no watermark, so state is never evicted.
    """
    min_exprs = [F.min(name).alias(name) for name in stream.columns if name not in keys]
    return (
        stream.withColumn("_mark", batch_marker())
        .groupBy(*keys)
        .agg((F.min("_mark") == F.max("_mark")).alias("is_first"), *min_exprs)
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key only in the first batch that contains it, however late duplicates arrive."""
    return flag_first_seen(stream, keys).filter("is_first").drop("is_first")


class DeduplicateEventsJob(StreamJob):
    """Appends each distinct event once, with the delivery date of its first occurrence."""

    input_columns = (*EVENT_FIELDS, "landed_at")
    default_settings = STATE_ON_DISK

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{EVENT_DDL}, delivery_date date"
        self.events = VersionedTable(spark, self.folder.child("events"), schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select(*EVENT_FIELDS, delivery_date()), EVENT_FIELDS
        )

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        self.events.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.events.read()
