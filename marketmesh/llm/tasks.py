"""Helpers for processing Arrow batches in Spark tasks and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from marketmesh.llm.arrays import lengths_to_offsets
from marketmesh.session import settings
from marketmesh.storage.package import ship_package
from marketmesh.storage.scratch import WRITE_OPTIONS, MaterializedResult, save

Batches = Iterable[pa.RecordBatch]

# Approximate amount of text a task processes at a time, to bound Python worker memory.
SLICE_BYTES = 8 * 2**20

# Write options for multi-megabyte rows. By default Parquet buffers 100 rows before checking size.
_PACKED_OPTIONS = WRITE_OPTIONS | {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def map_batches(
    df: DataFrame, func: Callable[..., Batches], schema: str, /, **kwargs: Any
) -> DataFrame:
    """Call ``func(batches, **kwargs)`` on the Arrow batches of every partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(func, **kwargs), schema)


def text_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices of at most ``slice_bytes`` of text, plus one document."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        target_offsets = np.linspace(
            0, offsets[-1], offsets[-1] // slice_bytes + 1, endpoint=False
        )
        boundaries = np.unique(
            np.append(np.searchsorted(offsets, target_offsets), len(batch))
        )
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, stop - start)


def packed_rows(batches: Batches) -> Iterator[dict[str, Any]]:
    """Yield rows one at a time as dicts, for tables where each row holds a large block of data."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def dropping_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that cleans up each query's shuffle files as soon as it ends."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def save_packed_rows(df: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize large packed rows with ``save`` and clean up the upstream shuffle files."""
    with dropping_shuffles(df.sparkSession):
        return save(df, _PACKED_OPTIONS, **metrics)
