"""Projections that prevent the optimizer from duplicating expensive expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_once(
    df: DataFrame, passthrough_columns: Sequence[str], *expensive_columns: Column | str
) -> DataFrame:
    """Select the given columns, evaluating each of ``expensive_columns`` exactly once per row.

    Catalyst inlines a column's expression into every downstream filter on it, and even into lambda
    bodies, where splitting a file would be repeated for each of its lines. It never inlines through a
    generator, so the expensive columns are wrapped in one that yields a single row. Filters on
    ``passthrough_columns`` are still pushed down.
    """
    return df.select(
        *passthrough_columns, F.inline_outer(F.array(F.struct(*expensive_columns)))
    )
