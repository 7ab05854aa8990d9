"""Count streaming events whose user, product or edge is missing from a reference graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from marketmesh.functions.events import all_not_null, sums
from marketmesh.functions.time import HOUR, period_start
from marketmesh.session import spread
from marketmesh.storage.tables import VersionedTable
from marketmesh.streaming.job import StreamJob

_LOOKUP_KEY_COLUMNS = ["subject", "first", "second", "third"]

# Counter column for each subject's unmatched keys. ``event`` never matches, so it gives the total.
_COUNTERS = {
    "event": "events",
    "user": "new_user_events",
    "product": "new_product_events",
    "edge": "new_edge_events",
}


def _lookup_key(subject: Column, *columns: str) -> Column:
    """Build a lookup struct, padded with empty strings so all subjects use the same join columns."""
    parts = [subject, *map(col, columns), *[lit("")] * (3 - len(columns))]
    return struct(*(part.alias(name) for part, name in zip(parts, _LOOKUP_KEY_COLUMNS)))


def build_known_keys(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the graph's distinct lookup keys.

    They are partitioned and sorted by join key so that, once cached, they need no per-batch shuffle.
    """
    entities = vertices.filter(col("type").isin("user", "product"))
    keys = entities.select(_lookup_key(col("type"), "id").alias("probe")).union(
        edges.select(_lookup_key(lit("edge"), "src", "dst", "action"))
    )
    return spread(
        keys.select("probe.*").distinct(), *_LOOKUP_KEY_COLUMNS
    ).sortWithinPartitions(*_LOOKUP_KEY_COLUMNS)


class NoveltyJob(StreamJob):
    """Keeps hourly counts of all events and those whose user, product or edge is not in ``known``."""

    input_columns = ("event_time", "user_id", "product_id", "action_type")
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, known: DataFrame):
        super().__init__(spark, path)
        self.known = known
        counters_ddl = ", ".join(f"{name} bigint" for name in _COUNTERS.values())
        self.counts = VersionedTable(
            spark, self.folder.child("counts"), f"hour_start timestamp, {counters_ddl}"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_not_null("event_time"))

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        keys = array(
            _lookup_key(lit("event")),
            _lookup_key(lit("user"), "user_id"),
            _lookup_key(lit("product"), "product_id"),
            _lookup_key(lit("edge"), "user_id", "product_id", "action_type"),
        )
        # Aggregate before the join so that a hot product needs only one lookup per hour.
        unmatched = (
            batch.select(
                period_start("event_time", HOUR).alias("hour_start"), inline(keys)
            )
            .filter(all_not_null(*_LOOKUP_KEY_COLUMNS))
            .groupBy("hour_start", *_LOOKUP_KEY_COLUMNS)
            .count()
            .join(self.known, _LOOKUP_KEY_COLUMNS, "left_anti")
        )
        agg_exprs = (
            F.sum(when(col("subject") == subject, col("count")).otherwise(0)).alias(
                name
            )
            for subject, name in _COUNTERS.items()
        )
        self.counts.append(unmatched.groupBy("hour_start").agg(*agg_exprs), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().groupBy("hour_start").agg(*sums(*_COUNTERS.values()))
