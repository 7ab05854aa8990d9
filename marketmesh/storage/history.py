"""State tables that a streaming job can query in every micro-batch without a full scan."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    lit,
    sequence,
)

from marketmesh.storage.folders import OwnedPath
from marketmesh.storage.tables import KeyedTable, Segment, VersionedTable

_MAX_FILTER_USERS = 200


def user_filter(df: DataFrame) -> Column:
    """Build a pushdown predicate for the users in ``df``; match all rows if there are too many."""
    users = df.select("user_id").distinct().limit(_MAX_FILTER_USERS + 1).collect()
    if len(users) > _MAX_FILTER_USERS:
        return lit(True)
    return col("user_id").isin([row.user_id for row in users])


def days_spanned(start_day: Column, end_day: Column) -> Column:
    """Aggregate the rows' inclusive day ranges into an array of distinct day numbers."""
    return array_distinct(flatten(collect_set(sequence(start_day, end_day))))


class UserHistory(VersionedTable):
    """A table partitioned by ``day`` number and sorted by ``user_id``."""

    read_options = {"recursiveFileLookup": "true"}

    def read_days(self, days: Iterable[int]) -> DataFrame:
        """Read all rows in the given day partitions, without a shuffle."""
        segments = self.latest().segments
        paths = (
            f"{segment.folder}/of_day={day}" for day in days for segment in segments
        )
        return self._scan([Segment(path) for path in paths if self.folder.holds(path)])

    def _write(
        self, df: DataFrame, totals: dict[str, Column], split_by: Sequence[str] = ()
    ) -> tuple[OwnedPath, dict[str, int]]:
        rebalanced_df = df.withColumn("of_day", col("day")).hint("rebalance", "of_day")
        return super()._write(
            rebalanced_df.sortWithinPartitions("of_day", "user_id"), totals, ["of_day"]
        )


class KeyedUserHistory(UserHistory, KeyedTable):
    """A history that keeps the latest row per key. ``read_days`` also returns superseded rows."""


class ExpiringTable(VersionedTable):
    """A table of keys that expire ``horizon`` after they were last ``seen``, both in microseconds.

    Each batch appends only its own keys and commits the event-time clock, which readers use to
    filter out expired keys. The table is compacted twice per horizon to purge expired rows.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: str, horizon: int):
        super().__init__(spark, path, f"{key_schema}, seen bigint")
        self.horizon = horizon

    def touch(self, df: DataFrame, batch_id: int, clock: int) -> None:
        """Record when keys were seen and advance the clock. This operation is idempotent."""
        previous_clock = self.latest().clock
        compaction_interval = self.horizon // 2 + 1
        if (
            previous_clock is None
            or previous_clock // compaction_interval == clock // compaction_interval
        ):
            self.append(self._live(df, clock), batch_id, clock)
        else:
            stored_df = self._scan(self.latest().segments)
            self.replace(self._live(stored_df.unionByName(df), clock), clock=clock)

    def expiring(self, clock: int) -> DataFrame:
        """Return the currently unexpired rows that will have expired by ``clock``."""
        current = self.latest()
        previous_clock = clock if current.clock is None else current.clock
        is_expiring = col("seen").between(
            previous_clock - self.horizon + 1, clock - self.horizon
        )
        return self._scan(current.segments).filter(is_expiring)

    def _resolve(self, segments: Sequence[Segment]) -> DataFrame:
        return self._live(self._scan(segments), self.latest().clock or 0)

    def _live(self, df: DataFrame, clock: int) -> DataFrame:
        unexpired_df = df.filter(col("seen") > clock - self.horizon)
        return unexpired_df.groupBy(*self.schema.fieldNames()[:-1]).agg(
            F.max("seen").alias("seen")
        )

    def _write(
        self, df: DataFrame, totals: dict[str, Column], split_by: Sequence[str] = ()
    ) -> tuple[OwnedPath, dict[str, int]]:
        return super()._write(df.sortWithinPartitions("seen"), totals, split_by)
