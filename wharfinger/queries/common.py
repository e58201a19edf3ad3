"""Shared query helpers: fixed run dates, the scratch warehouse and projections of wide results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wharfinger.feeds.receivables import TRANSACTION_FEED
from wharfinger.functions.sql import column_array, quoted
from wharfinger.jobs.receivables import day_tokens
from wharfinger.plans.receivables import ACTIONS, TRANSACTIONS, Extract
from wharfinger.run import new_id
from wharfinger.schemas import LOAD_TIMESTAMP_COLUMN
from wharfinger.session import make_temp_path
from wharfinger.sinks.warehouse import PROD, Warehouse
from wharfinger.sources.tables import TableFolder

FILES_RUN_TIME = datetime(2025, 11, 10, 16, tzinfo=UTC)
ADS_RUN_TIME = datetime(2025, 3, 12, 10, tzinfo=UTC)
MISSED_DAYS = day_tokens(date(2025, 10, 31), FILES_RUN_TIME.date())

_NAMED_ITEM_COLUMNS = 14


def input_tables(spark: SparkSession, data_dir: str) -> TableFolder:
    """Return the tables in ``data_dir``, read with the caller's session without changing its configuration."""
    return TableFolder(spark, data_dir)


def create_scratch_warehouse(
    tables: TableFolder, *seed_tables: str, env: str = PROD
) -> Warehouse:
    """Create a warehouse in shared scratch space, seeded with the named input tables."""
    return Warehouse(
        tables.spark,
        make_temp_path(tables.spark, "warehouse"),
        env,
        inherited={name: tables.path(name) for name in seed_tables},
        view_database=f"trial_{new_id()[:8]}",
    )


def union_histories(get_history: Callable[[Extract], DataFrame]) -> DataFrame:
    """Union the validity intervals and hashes of all invoice item and action versions."""
    version_cols = (
        "valid_from",
        "valid_to",
        "row_hash",
        "scd_id",
        LOAD_TIMESTAMP_COLUMN,
    )
    items, actions = (
        get_history(extract).selectExpr(
            f"'{extract.feed.target}' AS target",
            f"{extract.key} AS entity_key",
            *version_cols,
        )
        for extract in (TRANSACTIONS, ACTIONS)
    )
    return items.union(actions)


def pack_item_details(items: DataFrame) -> DataFrame:
    """Pack the last 75 feed columns of invoice items into an ``other_values`` array for readability."""
    detail_cols = TRANSACTION_FEED.columns[_NAMED_ITEM_COLUMNS:]
    array_expr = f"{column_array(detail_cols)} AS other_values"
    output_cols = [name for name in items.columns if name not in detail_cols[1:]]
    return items.selectExpr(
        *(
            array_expr if name == detail_cols[0] else quoted(name)
            for name in output_cols
        )
    )
