"""Skew-tolerant lag and lead over time-ordered rows.

A window sorts all rows of a key in one task. Hot keys are therefore split into hourly slices that are
distributed across the cluster, and each slice is joined to the boundary value of the next or previous slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.functions.times import wall_clock_seconds
from wharfinger.session import checkpoint

_SLICE_SECONDS = 3600

# Any key beyond this limit holds under 0.1% of the rows. The choice of hot keys never affects results.
_MAX_HOT_KEYS = 1000


def find_hot_keys(df: DataFrame, key: str, least_rows: int = 50_000) -> list[str]:
    """Return the keys with more than ``least_rows`` rows, where slicing is worth the extra passes on any cluster."""
    return inspect_keys(df, key, F.lit(False), least_rows)[0]


def inspect_keys(
    df: DataFrame, key: str, condition: Column, least_rows: int = 50_000
) -> tuple[list[str], bool]:
    """Return the hot keys and whether any row with a non-null key meets ``condition``, in a single scan."""
    key_stats = (
        df.dropna(subset=[key])
        .groupBy(key)
        .agg(F.count("*").alias("size"), F.max(condition).alias("meets"))
    )
    # Collapse all non-hot keys into a single null group, which sorts first.
    hot_key_stats = key_stats.groupBy(
        F.when(F.col("size") > least_rows, F.struct("size", key)).alias("busy")
    ).agg(F.max("meets"))
    top_rows = hot_key_stats.orderBy(F.desc_nulls_first("busy")).take(_MAX_HOT_KEYS + 1)
    return [hot_key[key] for hot_key, _ in top_rows if hot_key], any(
        has_match for _, has_match in top_rows
    )


@dataclass(frozen=True)
class Timelines:
    """Window specification for lag and lead with hot-key handling.

    Attributes:
        keys: The partition columns that identify a timeline.
        order: The columns that sort a timeline without ties. If ``busy`` is set, the last is a timezone-naive time.
        busy: The hot values of the last key column, from ``find_hot_keys``. Their timelines are sliced.
    """

    keys: Sequence[str]
    order: Sequence[str]
    busy: Sequence[str] = ()

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's ``value`` as ``output_col`` (null for the first row). ``value`` must be non-null."""
        return self._with_neighbour(df, output_col, value, 1)

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's ``value`` as ``output_col`` (null for the last row). ``value`` must be non-null."""
        return self._with_neighbour(df, output_col, value, -1)

    def _with_neighbour(
        self, df: DataFrame, output_col: str, value: Column, offset: int
    ) -> DataFrame:
        key_window = Window.partitionBy(*self.keys)
        if not self.busy:
            return df.withColumn(
                output_col, F.lag(value, offset).over(key_window.orderBy(*self.order))
            )

        is_hot = F.col(self.keys[-1]).isin(*self.busy)
        slice_key = [*self.keys, "_slice"]
        hour = F.floor(
            wall_clock_seconds(F.col(self.order[-1])) / _SLICE_SECONDS
        ).alias("hour")
        sliced = df.withColumn(
            "_slice", F.when(is_hot, F.struct(*self.order[:-1], hour))
        )
        boundary_value = (F.max_by if offset > 0 else F.min_by)(
            value, F.struct(*self.order)
        )
        boundaries = (
            sliced.filter(is_hot).groupBy(slice_key).agg(boundary_value.alias("_edge"))
        )
        adjacent_boundaries = checkpoint(
            boundaries.withColumn(
                "_edge", F.lag("_edge", offset).over(key_window.orderBy("_slice"))
            )
        )
        lag_in_slice = F.lag(value, offset).over(
            Window.partitionBy(slice_key).orderBy(*self.order)
        )
        joined = sliced.join(adjacent_boundaries, slice_key, "left")
        return joined.withColumn(output_col, F.coalesce(lag_in_slice, "_edge")).drop(
            "_slice", "_edge"
        )
