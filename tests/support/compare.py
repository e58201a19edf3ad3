"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

Rows = pa.Table | DataFrame | Iterable


def to_multiset(rows: Rows) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = _cast_to_utc(rows).to_pylist()
    return Counter(map(_to_hashable, rows))


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra like {extra[:2]}, {len(missing)} missing like {missing[:2]}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def _cast_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            field.with_type(utc_type) if getattr(field.type, "tz", None) else field
            for field in table.schema
        )
    )


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in _cast_to_utc(table).schema
    ]


def _to_hashable(value):
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    # Apply a relative epsilon so that short decimal fractions do not fall on a rounding tie.
    return float(f"{value * (1 + 1e-13):.10g}") if isinstance(value, float) else value
