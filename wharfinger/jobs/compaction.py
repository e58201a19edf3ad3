"""Small-file compaction for raw tables, so read cost scales with row count rather than the number of loads."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfinger.feeds.spec import Feed
from wharfinger.functions.sql import quoted
from wharfinger.session import run_concurrently
from wharfinger.sinks.ledger import file_ledger
from wharfinger.sinks.warehouse import Warehouse

logger = logging.getLogger(__name__)


class FileCounts(NamedTuple):
    """Number of active data files in a table before and after compaction."""

    before: int
    after: int


def compact_raw(warehouse: Warehouse, feeds: Sequence[Feed]) -> dict[str, FileCounts]:
    """Compact the raw tables of ``feeds`` into as few files as their sizes require. Return file counts per table.

    A compacted table replaces the original only after it has been validated against it. Safe to run
    concurrently with loads and other compactions.
    """
    tables = [feed.raw_table for feed in feeds]
    return dict(
        zip(
            tables,
            run_concurrently(
                warehouse.spark,
                (partial(_compact_table, warehouse, table) for table in tables),
            ),
        )
    )


def batch_checksums(raw_df: DataFrame) -> DataFrame:
    """Return the row count, source file count and a checksum reproducible in any SQL engine for each ``batch_id``."""
    string_casts = ", ".join(f"string({quoted(name)})" for name in raw_df.columns)
    checksum = F.expr(
        f"sum(bigint(conv(left(md5(array_join(array({string_casts}), '|', '')), 8), 16, 10))) AS checksum"
    )
    count_aggs = F.count("*").alias("row_count"), F.count_distinct("source_file").alias(
        "source_files"
    )
    return raw_df.groupBy("batch_id").agg(*count_aggs, checksum)


def _compact_table(warehouse: Warehouse, table: str) -> FileCounts:
    ledger = file_ledger(warehouse)
    if (raw_table := ledger.raw(table)).is_blank():
        return FileCounts(0, 0)
    raw_table.compact(
        lambda original_df, compacted_df: _fingerprint(original_df)
        == _fingerprint(compacted_df)
    )
    counts = FileCounts(
        *(
            len(snapshot.read(None).inputFiles())
            for snapshot in (raw_table, ledger.raw(table))
        )
    )
    logger.info("%s went from %d to %d data files", table, *counts)
    return counts


def _fingerprint(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum that distinguishes nulls from empty strings."""
    return tuple(
        df.agg(
            F.count("*"),
            F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")),
        ).first()
    )
