"""Base class for streaming jobs, with helpers to run them concurrently and replay archives."""

import logging
import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketmesh.functions.time import utc_date
from marketmesh.schema import TRIGGER_SECONDS
from marketmesh.session import (
    MANY_KEYS,
    SHUFFLE_PARTITIONS,
    static_partition_count,
    runs_locally,
    scheduler_pool,
    settings,
    get_unset_defaults,
)
from marketmesh.sources.replay import Replay
from marketmesh.storage.folders import Folder
from marketmesh.storage.tables import VersionedTable

logger = logging.getLogger(__name__)

_STREAMING = "spark.sql.streaming"
_EXECUTION = "org.apache.spark.sql.execution.streaming"

# Keep state that grows with the data in RocksDB on executor disks, with changelog checkpointing.
STATE_ON_DISK = {
    f"{_STREAMING}.stateStore.providerClass": f"{_EXECUTION}.state.RocksDBStateStoreProvider",
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    **MANY_KEYS,
}

# By default Spark filters late rows using the previous batch's watermark, so results depend on
# whether a no-data batch ran in between. Use the current watermark, which covers all earlier input.
CURRENT_WATERMARK = {f"{_STREAMING}.statefulOperator.allowMultiple": "false"}

# On a local disk Hadoop already checksums every file, and the default checkpoint file manager would
# spawn a shell process for every rename. Clusters keep Spark's defaults, even on a mounted disk.
_LOCAL_CHECKPOINTS = {
    f"{_STREAMING}.checkpoint.fileChecksum.enabled": "false",
    f"{_STREAMING}.checkpointFileManagerClass": (
        f"{_EXECUTION}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# A job stopped while logging its first batch leaves a temporary file in its checkpoint folder,
# which would fail Spark's empty-directory check on every restart.
_BEFORE_FIRST_COMMIT = {f"{_STREAMING}.verifyCheckpointDirectoryEmptyOnStart": "false"}

# Each state partition groups its share of a batch in memory. This is about 400,000 replayed events.
PARTITION_BATCH_BYTES = 16 * 2**20

_POLL_SECONDS = 0.02


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    A job created on an earlier job's folder resumes from its checkpoint. Spark replays the last
    batch after a crash, so ``publish`` must be idempotent.
    """

    input_columns: tuple[str, ...]
    output_mode = "update"
    required_settings: dict[str, str] = {}
    default_settings: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._min_width = 1

    def admit(self, stream: DataFrame) -> DataFrame:
        """Select the job's input columns, since Spark cannot prune columns through ``publish``."""
        return stream.select(*self.input_columns)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally using its state store."""
        return stream

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows. An exception fails the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def retain(self, seconds: float) -> None:
        """Set the retention period for superseded versions of the job's tables."""
        for table in vars(self).values():
            if isinstance(table, VersionedTable):
                table.retention_seconds = seconds

    def expect(self, batch_bytes: int) -> None:
        """Set the minimum partition count for this batch size. It is fixed on the first start."""
        self._min_width = math.ceil(batch_bytes / PARTITION_BATCH_BYTES)

    def start(
        self,
        stream: DataFrame,
        trigger_seconds: float | None = TRIGGER_SECONDS,
        idle_batches: bool = True,
    ) -> StreamingQuery:
        """Start a background query. With no trigger interval, process available input and stop.

        ``idle_batches`` enables no-data micro-batches, which evict the state of closed windows.
        """
        is_local = self.folder.is_local and runs_locally(self.spark)
        defaults = self.default_settings | (_LOCAL_CHECKPOINTS if is_local else {})
        if not Folder(self.spark, self.folder.child("checkpoint/commits")).names():
            defaults |= _BEFORE_FIRST_COMMIT
        query_conf = get_unset_defaults(self.spark, defaults) | self.required_settings
        query_conf[SHUFFLE_PARTITIONS] = str(
            max(static_partition_count(self.spark), self._min_width)
        )
        query_conf[f"{_STREAMING}.noDataMicroBatches.enabled"] = str(
            idle_batches
        ).lower()
        writer = (
            self.transform(self.admit(stream))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.folder.child("checkpoint"))
            .foreachBatch(self._run_batch)
        )
        if trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
            )
        # A query copies the session config and scheduler pool when it starts.
        with settings(self.spark, query_conf), scheduler_pool(
            self.spark, type(self).__name__
        ):
            return writer.start()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        self.publish(batch_df, batch_id)
        elapsed = time.monotonic() - start_time
        logger.info(
            "%s finished batch %d in %.1f s", type(self).__name__, batch_id, elapsed
        )


def run_jobs(
    jobs: Sequence[StreamJob],
    stream: DataFrame,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    run_seconds: float | None = None,
) -> None:
    """Run jobs concurrently on one stream, each with its own checkpoint, and stop them together.

    They stop after ``run_seconds`` or when any job fails or is stopped, and failures are re-raised.
    Without a trigger interval, they stop once all have processed the available input. Other queries
    in the session are not affected.
    """
    should_stop = all if trigger_seconds is None else any
    with ExitStack() as cleanup_stack:
        queries = []
        for job in jobs:
            queries.append(job.start(stream, trigger_seconds))
            cleanup_stack.callback(queries[-1].stop)
        deadline = time.monotonic() + (math.inf if run_seconds is None else run_seconds)
        while not should_stop(
            [query.awaitTermination(_POLL_SECONDS) for query in queries]
        ):
            if time.monotonic() >= deadline:
                break
    for query in queries:
        if error := query.exception():
            raise error


def run_available_now(job: StreamJob, stream: DataFrame) -> DataFrame:
    """Run a job on all available input and return its published output."""
    run_jobs([job], stream, trigger_seconds=None)
    return job.result()


def replay_by_day(
    job: StreamJob,
    archive: DataFrame,
    decode: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replay an archive, one micro-batch per UTC ``landed_at`` date, and return the job's result.

    If the archive's rows are not events, pass ``decode`` to convert them within the stream.
    """
    columns = archive.columns if decode else job.input_columns
    replay = Replay(archive, utc_date("landed_at"), columns)
    job.expect(replay.largest_bytes)
    stream = decode(replay.stream) if decode else replay.stream
    if not replay.releases_atomically:
        for batch in replay.deliveries:
            replay.release(batch)
            run_available_now(job, stream)
        return job.result()

    # The next batch follows immediately and evicts expired state, so no-data batches aren't needed.
    query = job.start(stream, trigger_seconds=0, idle_batches=False)
    try:
        for batch in replay.deliveries:
            replay.release(batch)
            # The first call can return early if a trigger listed the folder before the release.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    return job.result()
