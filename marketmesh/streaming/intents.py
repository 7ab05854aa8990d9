"""Track purchase intents until they convert or are abandoned, without dropping late events.

A stream-stream join would pair every intent with every purchase for a hot user-product key, and
needs a watermark that drops late purchases. Instead, each batch looks up the next purchase only for
the intents it can affect, so a purchase that arrives days late still updates its intent.

Purchases and outcomes are partitioned by day, and a batch reads only the days around its events.
Open intents are stored separately, sorted by time, so expired ones can be found efficiently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_micros, when

from marketmesh.functions.events import all_not_null, is_action
from marketmesh.functions.time import (
    DAY,
    HOUR,
    MICROS,
    MINUTE,
    period_number,
    plus_seconds,
)
from marketmesh.operators.ordering import with_running_aggregates
from marketmesh.schema import INTENT, PURCHASE
from marketmesh.session import cached
from marketmesh.storage.history import (
    ExpiringTable,
    KeyedUserHistory,
    UserHistory,
    days_spanned,
    user_filter,
)
from marketmesh.storage.scratch import save, scratch_scope
from marketmesh.streaming.job import StreamJob

_USER_PRODUCT_KEY = ["user_id", "product_id"]
_EVENT_KEY = [*_USER_PRODUCT_KEY, "event_time"]
_INTENT_KEY = [*_USER_PRODUCT_KEY, "intent_time"]


def _day(offset_seconds: int = 0) -> Column:
    return period_number(plus_seconds("event_time", offset_seconds), DAY)


def _select_action_events(events: DataFrame, action: str) -> DataFrame:
    return events.filter(is_action(action) & all_not_null(*_EVENT_KEY)).select(
        *_EVENT_KEY
    )


class IntentOutcomeJob(StreamJob):
    """Maintains a table of intents that are ``bought``, ``abandoned`` or still ``open``."""

    input_columns = (*_EVENT_KEY, "action_type")
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, timeout_seconds: int = HOUR):
        super().__init__(spark, path)
        self.patience_seconds = timeout_seconds
        key_ddl = "user_id string, product_id string"
        self.purchases = UserHistory(
            spark,
            self.folder.child("purchases"),
            f"{key_ddl}, event_time timestamp, day bigint",
        )
        self.outcomes = KeyedUserHistory(
            spark,
            self.folder.child("outcomes"),
            f"{key_ddl}, intent_time timestamp, purchase_time timestamp, outcome string, day bigint",
            _INTENT_KEY,
        )
        # The timeout is inclusive: an intent is still open exactly at its deadline.
        ttl_micros = timeout_seconds * MICROS + 1
        self.waiting = ExpiringTable(
            spark,
            self.folder.child("waiting"),
            f"{key_ddl}, intent_time timestamp",
            ttl_micros,
        )

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as events, scratch_scope():
            start_day = when(is_action(PURCHASE), _day(-self.patience_seconds))
            max_event_time = F.max(unix_micros("event_time"))
            max_event_time, affected_days = events.agg(
                max_event_time, days_spanned(start_day, _day())
            ).first()
            if max_event_time is None:
                return
            clock = self.waiting.latest().advanced_clock(max_event_time)
            # Skip if already committed: a replay would miss the intents that have since expired.
            if self.outcomes.latest().batch_id != batch_id:
                purchases = _select_action_events(events, PURCHASE).distinct()
                self.purchases.append(purchases.withColumn("day", _day()), batch_id)
                affected_intents = self._revised(
                    self.purchases.read_batch(batch_id), affected_days
                )
                expired_intents = self.waiting.expiring(clock).select(*_INTENT_KEY)
                intents = (
                    _select_action_events(events, INTENT)
                    .union(affected_intents)
                    .union(expired_intents)
                    .distinct()
                )
                self.outcomes.upsert(
                    self._settle(self._timeline(intents), clock), batch_id
                )
        open_intents = (
            self.outcomes.read_batch(batch_id)
            .filter("outcome = 'open'")
            .select(*_INTENT_KEY)
        )
        intent_micros = unix_micros("intent_time")
        self.waiting.touch(
            open_intents.withColumn("seen", intent_micros), batch_id, clock
        )

    def result(self) -> DataFrame:
        return self.outcomes.read().drop("day")

    def _revised(self, new_purchases: DataFrame, days: list[int]) -> DataFrame:
        """Return the stored intents that match a new purchase on user and product."""
        stored_df = self.outcomes.read_days(days).filter(user_filter(new_purchases))
        return stored_df.join(new_purchases, _USER_PRODUCT_KEY, "left_semi").select(
            *_INTENT_KEY
        )

    def _timeline(self, intents: DataFrame) -> DataFrame:
        """Union the intents with the stored purchases that could match them.

        Both join sides are read from files, so adaptive execution can split skewed partitions.
        """
        saved = save(intents, days=days_spanned(_day(), _day(self.patience_seconds)))
        stored_df = self.purchases.read_days(saved.measures["days"]).filter(
            user_filter(saved.rows)
        )
        purchases = stored_df.join(saved.rows, _USER_PRODUCT_KEY, "left_semi").select(
            *_EVENT_KEY, lit(False)
        )
        return save(saved.rows.withColumn("is_intent", lit(True)).union(purchases)).rows

    def _settle(self, timeline: DataFrame, clock: int) -> DataFrame:
        # In descending time order, the running minimum of purchase time is the next purchase.
        with_next_purchase = with_running_aggregates(
            timeline,
            _USER_PRODUCT_KEY,
            block=-period_number("event_time", MINUTE),
            order=[desc("event_time"), "is_intent"],
            next_purchase=(F.min, when(~col("is_intent"), col("event_time"))),
        )
        deadline = plus_seconds("event_time", self.patience_seconds)
        is_converted = col("next_purchase") <= deadline
        is_expired = unix_micros(deadline) < clock
        return with_next_purchase.filter("is_intent").select(
            *_USER_PRODUCT_KEY,
            col("event_time").alias("intent_time"),
            when(is_converted, col("next_purchase")).alias("purchase_time"),
            when(is_converted, "bought")
            .when(is_expired, "abandoned")
            .otherwise("open")
            .alias("outcome"),
            _day().alias("day"),
        )
