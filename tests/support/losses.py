"""Simulate executor loss by dropping shuffle output and cached blocks while a job runs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_executors(spark: SparkSession, stages_between: int) -> Iterator[list[int]]:
    """Drop all shuffle output and cached blocks every ``stages_between`` stages.

    Yields a list that accumulates the stage IDs at which a loss was injected.
    """
    sc = spark.sparkContext
    stop_event = Event()
    loss_stage_ids = []
    spark_env = sc._jsc.sc().env()

    def inject_losses() -> None:
        while not stop_event.wait(0.005):
            latest_stage_id = max(sc.statusTracker().getActiveStageIds(), default=None)
            if latest_stage_id is not None and (
                not loss_stage_ids
                or latest_stage_id >= loss_stage_ids[-1] + stages_between
            ):
                loss_stage_ids.append(latest_stage_id)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in sc._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_losses)
        try:
            yield loss_stage_ids
        finally:
            stop_event.set()
    future.result()
