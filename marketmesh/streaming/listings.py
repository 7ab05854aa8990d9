"""Maintain the current state of each listing from out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from marketmesh.functions.events import all_not_null
from marketmesh.storage.tables import KeyedTable
from marketmesh.streaming.job import STATE_ON_DISK, StreamJob

# Ordering columns for picking a listing's latest event. Later columns break ties.
_PRECEDENCE = ("event_time", "landed_at", "seller_id", "product_cat", "price")


class ListingJob(StreamJob):
    """Upserts each product's latest seller, category and price, ordered by event time."""

    input_columns = ("product_id", *_PRECEDENCE)
    default_settings = STATE_ON_DISK

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.listings = KeyedTable(
            spark,
            self.folder.child("listings"),
            "product_id string, seller_id string, product_cat string, price double,"
            " first_seen timestamp, last_seen timestamp, events bigint",
            ["product_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(all_not_null("product_id", "event_time"))
            .groupBy("product_id")
            .agg(
                F.max(struct(*_PRECEDENCE)).alias("latest"),
                F.min("event_time").alias("first_seen"),
                count("*").alias("events"),
            )
            .select("product_id", "latest.*", "first_seen", "events")
            .withColumnRenamed("event_time", "last_seen")
        )

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        self.listings.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.listings.read()
