"""Output tables with atomic commits, so readers never see partial writes.

Spark writes each change to a new subfolder, a *segment*. A small manifest that lists the current
segments is then published with a single file rename. Nothing is overwritten, a failed write is
never listed, and no folder rename is needed, so the same layout works on object stores. A table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import time
from collections import Counter, deque
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from marketmesh.functions.time import HOUR
from marketmesh.storage.folders import Folder, OwnedPath
from marketmesh.storage.scratch import measured

logger = logging.getLogger(__name__)

# How long a superseded version remains readable.
RETENTION_SECONDS = 6 * HOUR

# Readers only need a manifest at the start of a read.
_KEPT_MANIFESTS = 30

_MANIFESTS = "_versions"
_SEGMENT = "segment"


@dataclass(frozen=True)
class Segment:
    folder: str
    batch_id: int | None = None
    partition: str | None = None
    totals: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """A published snapshot of a table. Version 0 is the empty table before any write.

    ``clock`` is an event time, in epoch microseconds, that a job can commit along with its rows.
    """

    number: int = 0
    segments: tuple[Segment, ...] = ()
    clock: int | None = None

    @property
    def batch_id(self) -> int:
        """The id of the latest batch with rows in the table, or -1 if there is none."""
        return max(
            (s.batch_id for s in self.segments if s.batch_id is not None), default=-1
        )

    @property
    def folders(self) -> set[str]:
        """The names of the table's subfolders that this version references."""
        return {segment.folder.partition("/")[0] for segment in self.segments}

    def total(self, name: str) -> int:
        """Sum ``count``, or a table-specific total, across all segments."""
        return sum(segment.totals.get(name, 0) for segment in self.segments)

    def advanced_clock(self, event_time: int) -> int:
        """Return the clock advanced to ``event_time``. The clock never decreases."""
        return event_time if self.clock is None else max(self.clock, event_time)


def _read_version(manifests: Folder, name: str) -> Version:
    manifest = json.loads(manifests.read_text(name))
    segments = tuple(Segment(**segment) for segment in manifest["segments"])
    return Version(manifest["number"], segments, manifest["clock"])


def leftovers(spark: SparkSession, path: str, kept_versions: int = 1) -> list[str]:
    """List the paths that a table's latest versions do not reference, for the caller to delete.

    Call this only when no writer is active, since in-progress writes are also unreferenced.
    """
    folder = Folder(spark, path)
    manifests = Folder(spark, folder.child(_MANIFESTS))
    manifest_names = manifests.names()
    if not manifest_names or kept_versions < 1:
        raise ValueError(f"no published version of {folder.path} would be kept")
    retained_versions = (
        _read_version(manifests, name) for name in manifest_names[-kept_versions:]
    )
    referenced_names = {
        name for version in retained_versions for name in version.folders
    }
    segment_names = [name for name in folder.names() if name.startswith(f"{_SEGMENT}-")]
    orphan_paths = [
        folder.child(name) for name in segment_names if name not in referenced_names
    ]
    return orphan_paths + [
        manifests.child(name) for name in manifest_names[:-kept_versions]
    ]


class VersionedTable:
    """A file-based table with atomic, idempotent appends and overwrites."""

    file_format = "parquet"
    read_options: dict[str, str] = {}
    max_segments = 32
    retention_seconds: float = RETENTION_SECONDS

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.folder = Folder(spark, path)
        self._manifests = Folder(spark, self.folder.child(_MANIFESTS))
        self._own_manifests: deque[OwnedPath] = deque()
        self._own_segments: dict[str, OwnedPath] = {}
        self._superseded: deque[tuple[float, OwnedPath]] = deque()

    def totals(self) -> dict[str, Column]:
        """Return the additive aggregates to record in the manifest on every write."""
        return {}

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._manifests.names())

    def latest(self) -> Version:
        manifest_names = self._manifests.names()
        return (
            _read_version(self._manifests, manifest_names[-1])
            if manifest_names
            else Version()
        )

    def read(self) -> DataFrame:
        """Read the latest published version, or an empty DataFrame if there is none."""
        return self._resolve(self.latest().segments)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        return self._scan(
            [s for s in self.latest().segments if s.partition in partitions]
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of ``batch_id``, which must be the most recently appended batch."""
        return self._scan([s for s in self.latest().segments if s.batch_id == batch_id])

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the table as it was before a batch, even if that batch is being replayed."""
        return self._resolve(
            [s for s in self.latest().segments if s.batch_id != batch_id]
        )

    def append(self, df: DataFrame, batch_id: int, clock: int | None = None) -> None:
        """Append a batch, replacing its rows on replay. An empty batch only updates the clock."""
        current = self.latest()
        if batch_id < current.batch_id:
            raise ValueError(
                f"{self.folder.path} already holds batch {current.batch_id}, so batch {batch_id} "
                "comes from another or a reset checkpoint"
            )
        segment_dir, totals = self._write(df, self.totals())
        if totals["count"] == 0:
            segment_dir.discard()
            if clock != current.clock:
                self._publish(current, current.segments, [], clock)
            return
        prior_segments = [
            segment for segment in current.segments if segment.batch_id != batch_id
        ]
        written_dirs = [segment_dir]
        if len(prior_segments) >= self.max_segments:
            prior_segments, compacted_dir = self._fold_small_segments(prior_segments)
            written_dirs.append(compacted_dir)
        new_segment = Segment(segment_dir.name, batch_id, totals=totals)
        self._publish(current, [*prior_segments, new_segment], written_dirs, clock)

    def replace(
        self, df: DataFrame, split_by: Sequence[str] = (), clock: int | None = None
    ) -> None:
        """Overwrite the whole table, partitioning it by the ``split_by`` columns."""
        current = self.latest()
        segment_dir, totals = self._write(df, self.totals(), split_by)
        self._publish(
            current, [Segment(segment_dir.name, totals=totals)], [segment_dir], clock
        )

    def replace_partitions(self, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions in ``df``. ``partition_col`` must be a string column."""
        current = self.latest()
        segment_dir, totals = self._write(df, {}, [partition_col])
        if totals["count"] == 0:
            segment_dir.discard()
            return
        segments = {segment.partition: segment for segment in current.segments}
        for name in Folder(self.spark, segment_dir.path).names():
            partition = name.removeprefix(f"{partition_col}=")
            segments[partition] = Segment(
                f"{segment_dir.name}/{name}", partition=partition
            )
        self._publish(
            current, [segments[key] for key in sorted(segments)], [segment_dir]
        )

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        if not segments:
            null_columns = (
                lit(None).cast(f.dataType).alias(f.name) for f in self.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        paths = [self.folder.child(segment.folder) for segment in segments]
        df = self.spark.read.load(
            paths, self.file_format, self.schema, **self.read_options
        )
        return df.select(*self.schema.fieldNames())

    def _resolve(self, segments: Sequence[Segment]) -> DataFrame:
        """Merge the given segments into the table's logical rows."""
        return self._scan(segments)

    def _write(
        self, df: DataFrame, totals: dict[str, Column], split_by: Sequence[str] = ()
    ) -> tuple[OwnedPath, dict[str, int]]:
        segment_dir = self.folder.fresh(_SEGMENT)
        observed_df, observation = measured(df, totals)
        output_df = observed_df.select(
            *dict.fromkeys([*self.schema.fieldNames(), *split_by])
        )
        output_df.write.format(self.file_format).partitionBy(*split_by).save(
            segment_dir.path
        )
        return segment_dir, observation.get

    def _fold_small_segments(
        self, segments: list[Segment]
    ) -> tuple[list[Segment], OwnedPath]:
        """Compact recent segments, skipping leading ones larger than all later segments combined.

        This bounds the number of files to read without rewriting a large base segment just to merge
        a few small batches.
        """
        sizes = [segment.totals["count"] for segment in segments]
        max_start = len(sizes) - 2
        start = next(
            (i for i in range(max_start) if sizes[i] <= sum(sizes[i + 1 :])), max_start
        )
        to_compact = segments[start:]
        segment_dir, metrics = self._write(
            self._resolve(to_compact).hint("rebalance"), {}
        )
        totals = (
            dict(sum((Counter(segment.totals) for segment in to_compact), Counter()))
            | metrics
        )
        return [
            *segments[:start],
            Segment(segment_dir.name, to_compact[-1].batch_id, totals=totals),
        ], segment_dir

    def _publish(
        self,
        current: Version,
        segments: Sequence[Segment],
        written_dirs: Sequence[OwnedPath],
        clock: int | None = None,
    ) -> None:
        version = Version(current.number + 1, tuple(segments), clock)
        summary = {name: version.total(name) for name in self.totals()}
        manifest = self._manifests.publish_text(
            f"{version.number:012d}.json",
            json.dumps(summary | asdict(version), indent=2),
        )
        logger.info(
            "%s is at version %d %s", self.folder.path, version.number, summary or ""
        )
        self._own_manifests.append(manifest)
        self._own_segments |= {
            segment_dir.name: segment_dir for segment_dir in written_dirs
        }
        self._retire(version)

    def _retire(self, latest_version: Version) -> None:
        """Delete this writer's superseded files once past retention. Keep earlier runs' files."""
        now = time.monotonic()
        for name in self._own_segments.keys() - latest_version.folders:
            self._superseded.append((now, self._own_segments.pop(name)))
        while (
            self._superseded and now - self._superseded[0][0] >= self.retention_seconds
        ):
            self._superseded.popleft()[1].discard()
        if len(self._own_manifests) > _KEPT_MANIFESTS:
            self._own_manifests.popleft().discard()


class KeyedTable(VersionedTable):
    """A merge-on-read table that returns the latest row for each key.

    An upsert writes only the changed rows, so its cost does not grow with the table. Superseded
    rows are hidden from readers and removed during compaction.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, f"{schema}, batch_id bigint")
        self.key = list(key)

    def upsert(self, df: DataFrame, batch_id: int, clock: int | None = None) -> None:
        """Insert or update the rows in ``df``, which must be unique by key."""
        self.append(
            df.withColumn("batch_id", lit(batch_id).cast("long")), batch_id, clock
        )

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")

    def _resolve(self, segments: Sequence[Segment]) -> DataFrame:
        df = self._scan(segments)
        if len(segments) < 2:
            return df
        values = struct(*(name for name in df.columns if name not in self.key))
        latest_df = df.groupBy(*self.key).agg(
            max_by(values, "batch_id").alias("newest")
        )
        return latest_df.select(*self.key, "newest.*").select(*df.columns)
