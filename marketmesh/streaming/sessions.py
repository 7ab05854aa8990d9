"""Sessionize each user's events without dropping late data.

Spark's built-in session windows either drop late events or rewrite every session in each batch, and
would hold all of a crawler's products in one state row. This job buckets events into time slots the
length of the inactivity gap, so a user's events in one slot always belong to the same session.
Sessions are built from at most one interval per user and slot, regardless of event volume, and
their metrics come from a regular aggregation.

Both tables are organized by day, and a session is stored under every day it spans. A batch reads
only the days around its own events, regardless of their lateness or the size of the history.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from marketmesh.functions.events import all_not_null, is_action, sums
from marketmesh.functions.time import DAY, MINUTE, period_number, plus_seconds
from marketmesh.schema import PURCHASE
from marketmesh.storage.history import (
    KeyedUserHistory,
    UserHistory,
    days_spanned,
    user_filter,
)
from marketmesh.storage.scratch import save
from marketmesh.streaming.job import StreamJob

_BOUNDS = ("session_start", "session_end")


class SessionJob(StreamJob):
    """Maintains a table of open and closed sessions. Late events can extend or merge them."""

    input_columns = ("user_id", "event_time", "product_id", "action_type")
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 30 * MINUTE):
        super().__init__(spark, path)
        self.gap_seconds = gap_seconds
        self.activity = UserHistory(
            spark,
            self.folder.child("activity"),
            "user_id string, day bigint, slot bigint, product_id string,"
            " first_time timestamp, last_time timestamp, events bigint, purchases bigint",
        )
        self.sessions = KeyedUserHistory(
            spark,
            self.folder.child("sessions"),
            "user_id string, day bigint, session_start timestamp, session_end timestamp,"
            " events bigint, products bigint, purchases bigint",
            ["user_id", "session_start", "day"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_not_null("user_id", "event_time"))

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        self.activity.append(self._summarise(batch), batch_id)
        new_activity = self.activity.read_batch(batch_id)
        nearby_days = days_spanned(
            self._day(col("slot") - 1), self._day(col("slot") + 1)
        )
        if not (days := new_activity.agg(nearby_days).first()[0]):
            return
        user_predicate = user_filter(new_activity)
        first_day, last_day = (self._day(self._slot(bound)) for bound in _BOUNDS)
        changed = save(
            self._merge(
                self._spans(
                    new_activity, self.sessions.read_days(days).filter(user_predicate)
                )
            ),
            days=days_spanned(first_day, last_day),
        )
        activity = self.activity.read_days(changed.measures["days"]).filter(
            user_predicate
        )
        updates = self._count(changed.rows, activity)
        updates = updates.withColumn("day", explode(sequence(first_day, last_day)))
        # When a session's start moves earlier, write a tombstone (null values) under its old key.
        tombstones = changed.rows.select(
            "user_id", explode("former_starts").alias("session_start")
        )
        tombstones = tombstones.withColumn("day", first_day)
        self.sessions.upsert(
            updates.unionByName(tombstones, allowMissingColumns=True), batch_id
        )
        changed.discard()

    def result(self) -> DataFrame:
        is_start_day = col("day") == self._day(self._slot("session_start"))
        return (
            self.sessions.read()
            .filter(all_not_null("session_end") & is_start_day)
            .drop("day")
        )

    def _slot(self, timestamp_col: str) -> Column:
        return period_number(timestamp_col, self.gap_seconds)

    def _day(self, slot: Column) -> Column:
        """Return the day number on which a slot starts."""
        return floor(slot * self.gap_seconds / DAY)

    def _summarise(self, events: DataFrame) -> DataFrame:
        slot = self._slot("event_time")
        bucketed = events.withColumns({"day": self._day(slot), "slot": slot})
        return bucketed.groupBy("user_id", "day", "slot", "product_id").agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("events"),
            count_if(is_action(PURCHASE)).alias("purchases"),
        )

    def _spans(self, new_activity: DataFrame, nearby_sessions: DataFrame) -> DataFrame:
        """Union the batch's intervals per user and slot with those users' nearby stored sessions."""
        incoming = new_activity.groupBy("user_id", "slot").agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
        )
        # Superseded sessions are safe to include, as each is contained in its replacement.
        existing = nearby_sessions.filter(all_not_null("session_end")).join(
            incoming, "user_id", "left_semi"
        )
        columns = ["user_id", *_BOUNDS]
        return incoming.select(*columns, lit(True).alias("is_new")).unionByName(
            existing.select(*columns, lit(False).alias("is_new"))
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals at most ``gap_seconds`` apart and return sessions with new activity."""
        window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
        prev_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = prev_end.isNull() | (
            col("session_start") > plus_seconds(prev_end, self.gap_seconds)
        )
        is_superseded = ~col("is_new") & (col("session_start") != col("opening"))
        return (
            intervals.withColumn("opening", when(starts_session, col("session_start")))
            .withColumn("opening", F.max("opening").over(window))
            .groupBy("user_id", "opening")
            .agg(
                F.max("session_end").alias("session_end"),
                bool_or("is_new").alias("has_news"),
                collect_set(when(is_superseded, col("session_start"))).alias(
                    "former_starts"
                ),
            )
            .filter("has_news")
            .withColumnRenamed("opening", "session_start")
        )

    def _count(self, sessions: DataFrame, activity: DataFrame) -> DataFrame:
        slot_range = sequence(*map(self._slot, _BOUNDS))
        session_slots = sessions.select(
            "user_id", *_BOUNDS, explode(slot_range).alias("slot")
        )
        # Both sides of the join are read from files, so AQE can split a skewed slot.
        return (
            activity.join(session_slots, ["user_id", "slot"])
            .groupBy("user_id", *_BOUNDS)
            .agg(
                *sums("events", "purchases"),
                count_distinct("product_id").alias("products"),
            )
        )
