"""Intermediate results that outlive executors, kept under ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketmesh.session import bind_to_session, runs_locally, scale_shuffle_partitions
from marketmesh.storage.folders import Folder, OwnedPath

# Scratch tables are short-lived and mostly ids, so dictionary encoding is not worth the cost.
WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="marketmesh-")).as_uri()


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder. Only local sessions fall back to a temp folder."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path is None and not runs_locally(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Folder(spark, path or _local_temp_folder())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch data created in the block when it exits, rather than at application exit.

    A job's result may depend on that data, so write or collect it inside the block.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def _register_cleanup(place: OwnedPath) -> None:
    place.discard_on_exit()
    if (cleanup_stack := _scope.get()) is not None:
        cleanup_stack.callback(place.discard)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage, deleted on scope exit, and return its path."""
    scratch_dir = get_checkpoint_folder(spark).fresh(purpose)
    Folder(spark, scratch_dir.path).create()
    _register_cleanup(scratch_dir)
    return scratch_dir.path


def measured(
    rows: DataFrame, measures: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``count`` and ``measures`` during the next action."""
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return (
        rows.observe(observation, F.count("*").alias("count"), *metric_exprs),
        observation,
    )


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame backed by scratch storage, with the metrics observed while writing it."""

    rows: DataFrame
    measures: dict[str, Any]
    place: OwnedPath

    @property
    def count(self) -> int:
        return self.measures["count"]

    def discard(self) -> None:
        self.place.discard()


def save(
    rows: DataFrame, options: Mapping[str, str] = WRITE_OPTIONS, /, **measures: Column
) -> MaterializedResult:
    """Truncate the lineage of ``rows`` by materializing them to scratch space as Parquet.

    Unlike a checkpointed RDD, the table supports column pruning, gives the planner accurate size
    statistics and can be deleted as soon as it is superseded. The measures are computed during the
    write, so an iterative algorithm needs no second pass to check its stopping condition.
    """
    spark = rows.sparkSession
    scratch_dir = get_checkpoint_folder(spark).fresh("saved")
    observed_df, observation = measured(rows, measures)
    observed_df.write.options(**options).parquet(scratch_dir.path)
    _register_cleanup(scratch_dir)
    return MaterializedResult(
        spark.read.schema(rows.schema).parquet(scratch_dir.path),
        observation.get,
        scratch_dir,
    )


def bound_task_size(rows: DataFrame) -> DataFrame:
    """Return the same rows in the same session, computed with a bounded input size per task.

    If ``scale_shuffle_partitions`` has to add partitions, the rows are materialized eagerly.
    Otherwise they stay lazy.
    """
    scaled_df = scale_shuffle_partitions(rows)
    return (
        rows
        if scaled_df is rows
        else bind_to_session(rows.sparkSession, save(scaled_df).rows)
    )
