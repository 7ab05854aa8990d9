"""Helpers for collecting Spark shuffle and input metrics."""

from uuid import uuid4

from py4j.protocol import Py4JJavaError


def recorded_stages(store, stage_ids):
    """Yield the last attempt of each stage that is still in the status store.

    In long sessions Spark evicts skipped stages first. They process no data, so are safe to omit.
    """
    for stage_id in stage_ids:
        try:
            yield store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.util.NoSuchElementException"
            ):
                raise


def collect_stage_metrics(spark, action) -> list:
    """Call ``action`` and return the metrics of the stages it runs."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return list(
        recorded_stages(store, {stage_id for job in jobs for stage_id in job.stageIds})
    )


def bytes_shuffled(spark, action) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def rows_shuffled(spark, action) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def rows_read(spark, action) -> int:
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))
