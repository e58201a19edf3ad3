"""Deduplicate rows by key and report duplicates. All key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.operators.joins import (
    lookup_join,
    bloom_filter_rows,
    split_by_bloom_filter,
)
from wharfinger.schemas import LINEAGE_COLUMNS, LOAD_TIMESTAMP_COLUMN
from wharfinger.session import repartition_by_key


def load_order() -> list[Column]:
    """Return a total ordering of raw rows: load time descending, file name descending, then row index ascending."""
    return [F.desc(LOAD_TIMESTAMP_COLUMN), F.desc("source_file"), F.asc("row_idx")]


def recency(time: str) -> Column:
    """Return an ordering key for ``max_by`` that selects the same row as ``current_state``."""
    return F.struct(
        time,
        LOAD_TIMESTAMP_COLUMN,
        "source_file",
        (-F.col("row_idx")).alias("earliness"),
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order``.

    Spark plans this as a top-1 on both sides of the shuffle, so a hot key shuffles one row per input
    partition rather than all of its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def deduplicate_by_load_order(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently loaded row for each key."""
    return first_per_key(df, keys, load_order())


def current_state(df: DataFrame, key: str, time: str) -> DataFrame:
    """Return the latest row for each entity by ``time``. Rows with a null time rank last."""
    return first_per_key(df, [key], [F.desc_nulls_last(time), *load_order()])


def wide_current_state(df: DataFrame, key: str, time: str) -> DataFrame:
    """Compute ``current_state`` for a wide table, ranking only the key, time and lineage columns."""
    lookup_keys = [key, time, *LINEAGE_COLUMNS]
    return fetch_rows_by_key(
        df, current_state(df.select(lookup_keys), key, time), lookup_keys
    )


def fetch_rows_by_key(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    partition_key: Column | None = None,
) -> DataFrame:
    """Return one matching row of ``df`` per key in ``keys_df``, with the other columns of ``keys_df`` appended.

    ``keys_df`` must be unique on ``keys``. Use this to fetch wide rows after selecting on a narrow projection.
    A Bloom filter drops most unmatched rows at the scan. The rest are shuffled once, by all ``keys``, so
    no task sorts a whole split or all rows of a hot entity. If given, ``partition_key`` must be a function
    of the keys; rows with the same value are co-located in one partition.
    """
    return fetch_prefiltered_rows(
        bloom_filter_rows(df, keys_df, keys), keys_df, keys, partition_key
    )


def fetch_prefiltered_rows(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    partition_key: Column | None = None,
    min_partitions: int = 1,
) -> DataFrame:
    """Run the exact-match step of ``fetch_rows_by_key`` on rows that are already prefiltered."""
    extra_columns = [name for name in keys_df.columns if name not in keys]
    markers = keys_df.select(
        *keys, F.struct(F.lit(True), *extra_columns).alias("_wanted")
    )
    marker_first_window = Window.partitionBy(*keys, "_together").orderBy(
        F.isnull("_wanted")
    )
    partition_key = F.xxhash64(*keys) if partition_key is None else partition_key
    combined = df.unionByName(markers, allowMissingColumns=True).withColumn(
        "_together", partition_key
    )
    return (
        repartition_by_key(combined, "_together", min_partitions)
        .withColumn("_wanted", F.lag("_wanted").over(marker_first_window))
        .filter("_wanted IS NOT NULL")
        .selectExpr(*df.columns, *(f"_wanted.{name}" for name in extra_columns))
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], position: str, *aggregations: Column
) -> DataFrame:
    """Return one row per duplicate key with ``copies``, ``first_<position>`` and any extra ``aggregations``."""
    row_count = F.count("*").alias("copies")
    min_position = F.min(position).alias(f"first_{position}")
    return (
        df.groupBy(*keys)
        .agg(row_count, min_position, *aggregations)
        .filter("copies > 1")
    )


def drop_duplicate_rows(
    df: DataFrame, duplicates: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Keep the row with the lowest ``position`` for each key, given ``duplicates`` from ``find_duplicate_keys``.

    Faster than ``first_per_key`` when duplicates are rare. The input is read twice, but only possible duplicates
    are joined, so the other rows are neither sorted nor shuffled even if ``duplicates`` is too large to broadcast.
    """
    first = f"first_{position}"
    candidates, unique_rows = split_by_bloom_filter(df, duplicates, keys)
    joined = lookup_join(candidates, duplicates.select(*keys, first), keys)
    return unique_rows.unionByName(
        joined.filter(F.isnull(first) | (F.col(first) == F.col(position))).drop(first)
    )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], position: str, hash_col: str
) -> DataFrame:
    """Return every row with a duplicate key, adding ``copies``, ``kept`` and ``conflicting``.

    ``kept`` flags the lowest ``position`` in a group, and ``conflicting`` flags groups whose hashes
    differ. Groups are aggregated and joined back, which lets Spark split a heavily skewed group.
    """
    first = f"first_{position}"
    duplicates = find_duplicate_keys(
        df, keys, position, (F.min(hash_col) != F.max(hash_col)).alias("conflicting")
    )
    return (
        lookup_join(df, duplicates, keys, "inner")
        .withColumn("kept", F.col(position) == F.col(first))
        .drop(first)
    )
