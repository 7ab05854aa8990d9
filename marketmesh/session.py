"""Spark session configuration, partition sizing and temporary config overrides."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MERGED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# About 250,000 events. A task that groups them after a shuffle needs a few hundred MB.
TASK_INPUT_BYTES = 4 * 2**20

# Approximate ratio of shuffled data size to Parquet size.
_SHUFFLE_GROWTH = 4
_MEASURED_FILES = 200

# Two-level aggregation tries a small hash map first, which is wasted work on high-cardinality keys.
MANY_KEYS = {"spark.sql.codegen.aggregate.map.twolevel.enabled": "false"}

_settings_lock = RLock()


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for this library. The settings do not affect results."""
    return SparkSession.builder.appName("marketmesh").config(
        map={
            # Recording the Python call site of every column expression triples planning time.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Prevent a large graph batch from blocking the window job's small batches.
            "spark.scheduler.mode": "FAIR",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # Let streaming queries and loops reuse compiled code from the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.files.openCostInBytes": "1m",
            # Unlike the default INT96, this type supports predicate pushdown on timestamps.
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.sql.session.timeZone": "UTC",
            # Listing a backlog of small files would otherwise launch one task per file.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
            **MANY_KEYS,
        }
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age, overriding the 7-day default."""
    return spark.readStream.option("maxFileAge", "365000d")


def read_with_split_size(
    spark: SparkSession, split_bytes: int, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read`` with input splits capped at ``split_bytes``, or one row group if larger.

    A scan uses the split size its originating session has at execution time. The files are
    therefore read in a cloned session, leaving the caller's configuration unchanged.
    """
    clone = _clone_session(spark)
    clone.conf.set(
        SPLIT_BYTES, min(split_bytes, _parse_byte_size(spark.conf.get(SPLIT_BYTES)))
    )
    return bind_to_session(spark, read(clone))


def scale_shuffle_partitions(rows: DataFrame) -> DataFrame:
    """Scale a DataFrame's shuffle partition count to its input size before writing it.

    Adaptive query execution (AQE) coalesces partitions but never splits those of an aggregation,
    so with a fixed partition count, task memory grows with the input. If the input is too large
    for the caller's settings, the DataFrame is bound to a reconfigured clone of the session.
    Otherwise it is returned unchanged.
    """
    spark = rows.sparkSession
    required = ceil(_estimate_input_bytes(rows) / TASK_INPUT_BYTES)
    current = int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(SHUFFLE_PARTITIONS)
    )
    if required <= min(current, spark.sparkContext.defaultParallelism):
        return rows
    advisory_bytes = _SHUFFLE_GROWTH * TASK_INPUT_BYTES
    configured_bytes = _parse_byte_size(
        spark.conf.get(_MERGED_BYTES, str(advisory_bytes))
    )
    clone = _clone_session(spark)
    clone.conf.set(_MERGED_BYTES, min(advisory_bytes, configured_bytes))
    for key in (SHUFFLE_PARTITIONS, _INITIAL_PARTITIONS):
        clone.conf.set(key, max(current, required))
    return bind_to_session(clone, rows)


def _estimate_input_bytes(rows: DataFrame) -> float:
    """Estimate the total size of the input files, extrapolating from a sample if there are many."""
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    to_uri = getattr(spark._jvm, "java.net.URI")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = [
        to_path(to_uri(file)) for file in files[:: 1 + len(files) // _MEASURED_FILES]
    ]
    sizes = [
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    ]
    return sum(sizes) * len(files) / max(1, len(sizes))


def _clone_session(spark: SparkSession) -> SparkSession:
    clone = spark.newSession()
    for key, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        clone.conf.set(key, value)
    return clone


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame bound to the given session."""
    if rows.sparkSession is spark:
        return rows
    # A union inherits the session of its left side. That side is empty, so Spark prunes it.
    return spark.createDataFrame([], rows.schema).limit(0).union(rows)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def runs_locally(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def static_partition_count(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot resize.

    Uses the session's setting, or the core count if the session is local and the setting is unset.
    """
    if runs_locally(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by key into a fixed number of partitions before a step that fans out rows.

    AQE sizes tasks by their input, so it would give such a step too few partitions.
    """
    return rows.repartition(static_partition_count(rows.sparkSession), *keys)


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the DataFrame has fewer partitions than cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore the previous values on exit.

    A lock is held throughout so that one thread cannot revert another's overrides.
    """
    with _settings_lock:
        previous = {key: spark.conf.get(key, None) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run jobs started in the block in the named fair-scheduler pool, unless one is already set."""
    context = spark.sparkContext
    key = "spark.scheduler.pool"
    previous_pool = context.getLocalProperty(key)
    context.setLocalProperty(key, previous_pool or name)
    try:
        yield
    finally:
        context.setLocalProperty(key, previous_pool)


def get_unset_defaults(spark: SparkSession, defaults: dict[str, str]) -> dict[str, str]:
    """Return the defaults whose keys are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block without truncating its lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
