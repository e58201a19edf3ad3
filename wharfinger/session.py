"""Helpers for SparkSession setup, shared temporary storage and concurrent Spark actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wharfinger.run import new_id

T = TypeVar("T")

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run or a single micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

TUNING_CONFIG = {
    # Whole-stage codegen for the 90 invoice columns exceeds the JIT method size limit and runs interpreted.
    "spark.sql.codegen.maxFields": "64",
    # Daily extracts and reports are repetitive and compress 10-30x. Partitions are sized in compressed
    # bytes, so Spark's defaults would give each task gigabytes of data and leave other cores idle.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, a table that is small on disk may be far too large to broadcast.
    "spark.sql.sources.fileCompressionFactor": "20",
    # Detect skew when one key holds a third of all rows, even with a low partition count.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. Job results do not depend on these settings, so any session works."""
    builder = SparkSession.builder.appName("wharfinger").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING_CONFIG`` to a running session without overriding explicitly set values."""
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; only local sessions may leave it unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="wharfinger-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{new_id()}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    _get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for reuse across actions and unpersist it on exit. Lost blocks are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def repartition_by_key(
    frame: DataFrame, key: str, min_partitions: int = 1
) -> DataFrame:
    """Repartition ``frame`` by ``key``, using ``min_partitions`` if it exceeds ``spark.sql.shuffle.partitions``."""
    if min_partitions > int(
        frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return frame.repartition(min_partitions, key)
    return frame.repartition(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Every action runs to completion even if another fails. The first exception is then raised,
    with the others attached as notes.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    errors = [error for future in futures if (error := future.exception())]
    for other_error in errors[1:]:
        errors[0].add_note(f"another step failed too: {other_error}")
    return [future.result() for future in futures]
