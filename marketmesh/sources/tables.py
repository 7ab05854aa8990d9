"""Parquet table readers. Table NAME is the file or folder ``NAME.parquet`` in the data folder."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketmesh.schema import EVENT_DDL
from marketmesh.session import file_stream, read_with_split_size

TABLE_SCHEMAS = {
    "interactions": f"{EVENT_DDL}, landed_at timestamp",
    "landing_files": "file_name string, landed_at timestamp, body string",
    "metric_files": "file_name string, written_at timestamp, body string",
    "stored_vertices": "vertex_id string, vertex_label string, vertex_type string, batch_id bigint",
    "stored_edges": "src string, dst string, edge_action string, batch_id bigint",
    "graph_commits": "batch_id bigint, started_at timestamp, committed_at timestamp",
}

BYTES_PER_CORE_AND_BATCH = 512 * 2**20

# About a million events. Parquet compresses them so well that a task needs roughly 15 times the
# split size in memory to aggregate or sort its split.
EVENT_SPLIT_BYTES = 16 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, regardless of its partition layout."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet").to(schema)


def read_in_splits(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a large table in splits small enough for a task to aggregate or sort in memory."""
    return read_with_split_size(
        spark, EVENT_SPLIT_BYTES, lambda session: read_table(session, data_dir, name)
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event archive, which has the eight event columns and ``landed_at``."""
    return read_in_splits(spark, data_dir, "interactions")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in place, in micro-batches sized to the cluster.

    File order is not guaranteed, so use this for jobs that do not drop late data.
    """
    batch_bytes = BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    reader = (
        file_stream(spark)
        .schema(TABLE_SCHEMAS[name])
        .options(maxBytesPerTrigger=batch_bytes)
    )
    # The file source rejects the path of a single file, but accepts a glob that matches it.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    pattern = f"{escaped_dir}/{{{name}.parquet}}"
    return reader.parquet(pattern, recursiveFileLookup=True)
