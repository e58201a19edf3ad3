"""Feed definitions independent of the library. Column names are read from the stored raw table schemas."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq

RAW_TABLES = {
    **{feed: f"raw_reads_{feed}" for feed in "abcde"},
    "Transaction": "raw_transactions",
    "Actions": "raw_actions",
    "KPI": "raw_kpi",
}

# Strings treated as null when they match an entire field.
NULL_TOKENS = {
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
}


def _read_feed_columns(table: str) -> tuple[str, ...]:
    """Return a raw table's column names, excluding the four trailing load metadata columns.

    The result is empty if ``TEST_DATA_DIR`` is unset, since no test needs the columns in that case.
    """
    root = os.environ.get("TEST_DATA_DIR")
    return (
        tuple(
            pq.ParquetDataset(Path(root, "sf0.001", f"{table}.parquet")).schema.names[
                :-4
            ]
        )
        if root
        else ()
    )


COLUMNS = {target: _read_feed_columns(table) for target, table in RAW_TABLES.items()}
