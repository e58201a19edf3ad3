"""Simulate a job crash by injecting a failure into a specific write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_before_writing(table: str) -> Iterator[None]:
    """Fail the first Parquet write to ``table`` and assert that the block raises the injected error."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str) -> None:
        if f"/{table}/" in path:
            raise InterruptedError("stopped on purpose")
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield
