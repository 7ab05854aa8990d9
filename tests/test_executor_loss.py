"""Tests that results are unchanged when shuffle output and cached blocks are lost mid-job."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from marketmesh.catalogue import build_catalogue
from tests.test_queries import check_result

LOSSES = 3
STAGES_BETWEEN_LOSSES = 3


@contextmanager
def losing_executors(spark):
    """Simulate executor loss every few stages by dropping shuffle output and cached blocks."""
    sc = spark.sparkContext
    stop_event = Event()
    losses = []
    spark_env = sc._jsc.sc().env()

    def inject_failures():
        stage_ids = set()
        while len(losses) < LOSSES and not stop_event.wait(0.005):
            stage_ids.update(sc.statusTracker().getActiveStageIds())
            if len(stage_ids) >= STAGES_BETWEEN_LOSSES * (len(losses) + 1) ** 2:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in list(sc._jsc.getPersistentRDDs()):
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                losses.append(len(stage_ids))

    thread = Thread(target=inject_failures)
    thread.start()
    try:
        yield losses
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("name", ["pagerank", "viewer_top_subgraph"])
def test_lost_intermediate_results_are_recomputed(spark, odd_tables, name):
    with losing_executors(spark) as losses:
        result = build_catalogue()[name].run(spark, odd_tables)
    assert losses
    check_result(result, name, odd_tables)
