"""Sessionize events without sorting each key's individual events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.functions.times import wall_clock_seconds
from wharfinger.operators.joins import lookup_join


def with_session_start(
    events: DataFrame, key: str, time: str, gap: timedelta
) -> DataFrame:
    """Add each event's session start time as ``started_at``. A session ends after inactivity longer than ``gap``.

    Events are grouped into time buckets no longer than the gap, so only a bucket's first event can
    start a session. The window runs over each key's buckets, whose count is bounded by the time range,
    so the events of a hot key such as a bot stay distributed across the cluster.
    """
    bucket_seconds = int(gap.total_seconds()) // 2
    if bucket_seconds < 1:
        raise ValueError("the gap must be at least two seconds")
    bucketed = events.withColumn(
        "_slot", F.floor(wall_clock_seconds(F.col(time)) / bucket_seconds)
    )
    window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = F.col("_first") - F.lag("_last").over(window) <= F.lit(gap)
    session_starts = (
        bucketed.groupBy(key, "_slot")
        .agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
        .withColumn("_start", F.when(is_same_session, None).otherwise(F.col("_first")))
        .select(key, "_slot", F.max("_start").over(window).alias("started_at"))
    )
    return lookup_join(bucketed, session_starts, [key, "_slot"], "inner").drop("_slot")
