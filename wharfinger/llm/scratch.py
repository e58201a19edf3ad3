"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfinger.paths import resolve_hadoop_path, get_size_bytes
from wharfinger.session import make_temp_path

BROADCAST_BYTES = 8 << 20

# Directories created by ``_write`` in this thread's innermost ``working_tables`` block.
_scratch_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "working_tables"
)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as compressed Parquet and read it back."""
    return _write(df, {"compression": "zstd"})[0]


@contextmanager
def working_tables() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, even after an error. Other tables are unaffected."""
    created_tables = []
    token = _scratch_tables.set(created_tables)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for spark, directory in created_tables:
            file_system, path = resolve_hadoop_path(spark, directory)
            file_system.delete(path, True)


def materialize_result(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of ``step`` and delete the intermediate tables it created."""
    with working_tables():
        result = stored(step(*args))
        result_entry = _scratch_tables.get().pop()
    _scratch_tables.get([]).append(result_entry)
    return result


def materialize_large_table(df: DataFrame) -> DataFrame:
    """Materialize a join input that scales with the corpus, preventing a broadcast even if it compresses well."""
    return stored(df).hint("merge")


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join, with a broadcast hint if its size is at most ``BROADCAST_BYTES``.

    Larger tables use a shuffle join, where adaptive execution handles skewed keys. Intended for lookups that
    avoid shuffling texts. Use ``materialize_large_table`` if the row count scales with the total word count.
    """
    table, is_small = _materialize_and_check_size(df)
    return F.broadcast(table) if is_small else table


def prefilter_by_key(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` is in ``table``. No-op if the keys are too large to broadcast."""
    distinct_keys, is_small = _materialize_and_check_size(table.select(key).distinct())
    return df.join(F.broadcast(distinct_keys), key, "left_semi") if is_small else df


def sparse_left_join(df: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left join ``table``, shuffling only rows that match on the first join key if its values can be broadcast."""
    distinct_keys, is_small = _materialize_and_check_size(
        table.select(keys[0]).distinct()
    )
    if not is_small:
        return df.join(table, keys, "left")
    matched, unmatched = (
        df.join(F.broadcast(distinct_keys), keys[0], how)
        for how in ("left_semi", "left_anti")
    )
    return matched.join(table, keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized table and whether it is small enough to broadcast.

    Compression and dictionary encoding are disabled so that the file size reflects the raw data size.
    """
    table, path = _write(
        df, {"compression": "none", "parquet.enable.dictionary": "false"}
    )
    return table, get_size_bytes(df.sparkSession, path) <= BROADCAST_BYTES


def _write(df: DataFrame, options: dict[str, str]) -> tuple[DataFrame, str]:
    path = make_temp_path(df.sparkSession, "table")
    _scratch_tables.get([]).append((df.sparkSession, path))
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path
