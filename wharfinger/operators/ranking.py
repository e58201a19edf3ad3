"""Number rows and explode ranges without sending a large group through a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfinger.session import checkpoint

# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
_ROW_BITS = 33


def with_global_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a zero-based global row number, ``position``, sorted by ``order``.

    An unpartitioned window would sort all rows in one task. Instead, each partition numbers its own
    range, and only one count per partition is collected to make the numbers consecutive.
    """
    ordered = checkpoint(
        df.orderBy(*order).withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS)
    partition_sizes = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = F.expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    return ordered.withColumn(
        "position", partition_offset + F.col("position") % (1 << _ROW_BITS)
    )


def explode_range(
    df: DataFrame, start_col: str, end_col: str, block: int = 10_000
) -> DataFrame:
    """Explode each row's inclusive range into one row per ``position``, spreading long ranges across tasks."""
    return (
        df.withColumn(
            start_col, F.explode(F.sequence(start_col, end_col, F.lit(block)))
        )
        .hint("rebalance")
        .withColumn(
            "position",
            F.explode(
                F.sequence(start_col, F.least(end_col, F.col(start_col) + (block - 1)))
            ),
        )
        .drop(start_col, end_col)
    )
