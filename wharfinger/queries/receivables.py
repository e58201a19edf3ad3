"""Queries for the receivables jobs and models, and reports on invoices and collection actions."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfinger.feeds import ACTION_FEED, KPI_FEED, RECEIVABLES_FEEDS, TRANSACTION_FEED
from wharfinger.feeds.receivables import (
    BALANCE_COL,
    BUYER_KEY_COL,
    COMPANY_KEY_COL,
    EXTRACTION_DATE_COL,
    ITEM_KEY_COL,
    UNIT_COL,
)
from wharfinger.functions.sql import quoted
from wharfinger.jobs import receivables as jobs
from wharfinger.jobs.file_load import read_raw
from wharfinger.plans import changes, collections, load_audits
from wharfinger.plans.receivables import (
    ACTIONS,
    TRANSACTIONS,
    Extract,
    find_hot_entities,
    current_rows,
    filter_valid_times,
    full_history,
    history_for_columns,
    latest_in_scope,
    wide_history,
)
from wharfinger.queries.common import (
    FILES_RUN_TIME,
    MISSED_DAYS,
    union_histories,
    pack_item_details,
    input_tables,
    create_scratch_warehouse,
)
from wharfinger.run import Run
from wharfinger.schemas import LINEAGE_COLUMNS, LOAD_TIMESTAMP_COLUMN
from wharfinger.session import run_concurrently
from wharfinger.sinks.ledger import file_ledger
from wharfinger.sinks.warehouse import Warehouse
from wharfinger.sources.landing import resolve_target_feed
from wharfinger.sources.tables import TableFolder

FIRST_EXTRACT_DAY = date(2025, 10, 1)
LAST_EXTRACT_DAY = date(2025, 10, 30)
AS_OF_DAY = date(2025, 10, 17)
CHANGES_SINCE = date(2025, 10, 26)
DEV_TOKEN = "202510"


def _create_raw_warehouse(
    spark: SparkSession, data_dir: str, extract: Extract
) -> Warehouse:
    """Create a scratch warehouse containing only the extract's raw table."""
    return create_scratch_warehouse(
        input_tables(spark, data_dir), extract.feed.raw_table
    )


def _create_warehouse_with_snapshot(
    tables: TableFolder, *extracts: Extract
) -> Warehouse:
    """Create a scratch warehouse with the raw tables, the file ledger and one snapshot per extract."""
    warehouse = create_scratch_warehouse(
        tables, "file_ledger", *(feed.raw_table for feed in RECEIVABLES_FEEDS)
    )
    run_concurrently(
        tables.spark,
        (partial(jobs.take_snapshot, warehouse, extract) for extract in extracts),
    )
    return warehouse


def _build_daily_history(tables: TableFolder, extract: Extract) -> DataFrame:
    warehouse = _create_warehouse_with_snapshot(tables, extract)
    jobs.run_extract(warehouse, tables.landing(), extract, Run(FILES_RUN_TIME))
    return warehouse.table(extract.history_table).read(extract.history_schema)


def _build_backfill_history(tables: TableFolder, extract: Extract) -> DataFrame:
    warehouse = _create_warehouse_with_snapshot(tables, extract)
    jobs.run_backfill(
        warehouse, tables.landing(), extract, Run(FILES_RUN_TIME), MISSED_DAYS
    )
    return warehouse.table(extract.history_table).read(extract.history_schema)


def _build_two_snapshot_history(warehouse: Warehouse, extract: Extract) -> DataFrame:
    earlier_loads_df = read_raw(warehouse, extract.feed).filter(
        F.col(LOAD_TIMESTAMP_COLUMN) < CHANGES_SINCE.isoformat()
    )
    jobs.take_snapshot(warehouse, extract, current_rows(earlier_loads_df, extract))
    return jobs.take_snapshot(warehouse, extract)


def _read_raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_tables(spark, data_dir).raw(TRANSACTION_FEED)


def get_current_invoice_items(tables: TableFolder) -> DataFrame:
    """Return the latest in-scope record for each invoice item, cast to reporting types."""
    return collections.invoice_items(tables.raw(TRANSACTION_FEED))


def model_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the extract log of collection actions."""
    return jobs.build_log(_create_raw_warehouse(spark, data_dir, ACTIONS), ACTIONS)


def model_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the extract log of invoice items."""
    return pack_item_details(
        jobs.build_log(
            _create_raw_warehouse(spark, data_dir, TRANSACTIONS), TRANSACTIONS
        )
    )


def model_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the KPI table using the current schema of its raw table."""
    return jobs.build_kpi(
        create_scratch_warehouse(input_tables(spark, data_dir), KPI_FEED.raw_table)
    )


def model_actions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the latest record for each collection action."""
    return jobs.build_current(_create_raw_warehouse(spark, data_dir, ACTIONS), ACTIONS)


def model_transactions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the latest record for each invoice item, if that record is in scope."""
    return pack_item_details(
        jobs.build_current(
            _create_raw_warehouse(spark, data_dir, TRANSACTIONS), TRANSACTIONS
        )
    )


def model_actions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the action history from two snapshots: loads before ``CHANGES_SINCE``, then all loads."""
    return _build_two_snapshot_history(
        _create_raw_warehouse(spark, data_dir, ACTIONS), ACTIONS
    )


def model_transactions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the invoice item history from two snapshots: loads before ``CHANGES_SINCE``, then all loads."""
    return pack_item_details(
        _build_two_snapshot_history(
            _create_raw_warehouse(spark, data_dir, TRANSACTIONS), TRANSACTIONS
        )
    )


def actions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full SCD Type 2 history of collection actions from all stored extracts."""
    return jobs.rebuild_history(
        _create_raw_warehouse(spark, data_dir, ACTIONS), ACTIONS
    )


def transactions_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full SCD Type 2 history of invoice items from all stored extracts."""
    return pack_item_details(
        jobs.rebuild_history(
            _create_raw_warehouse(spark, data_dir, TRANSACTIONS), TRANSACTIONS
        )
    )


def job_actions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily collection action job after an initial snapshot and return the history."""
    return _build_daily_history(input_tables(spark, data_dir), ACTIONS)


def job_transactions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily invoice item job after an initial snapshot and return the history."""
    return pack_item_details(
        _build_daily_history(input_tables(spark, data_dir), TRANSACTIONS)
    )


def job_actions_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill eleven days of action extracts and return the history, including all intermediate versions."""
    return _build_backfill_history(input_tables(spark, data_dir), ACTIONS)


def job_transactions_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill eleven days of invoice extracts and return the history, including all intermediate versions."""
    return pack_item_details(
        _build_backfill_history(input_tables(spark, data_dir), TRANSACTIONS)
    )


def job_kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new KPI extracts and return the table, listing values of new columns as ``name=value``."""
    tables = input_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables, "file_ledger", KPI_FEED.raw_table)
    jobs.run_kpi(warehouse, tables.landing(), Run(FILES_RUN_TIME))
    kpi_df = warehouse.table(jobs.KPI).read()
    new_columns = [
        name for name in kpi_df.columns if name not in KPI_FEED.raw_schema.names
    ]
    name_value_pairs = F.array(
        *(F.concat(F.lit(f"{name}="), F.col(quoted(name))) for name in new_columns)
    ).cast("array<string>")
    return kpi_df.select(
        *KPI_FEED.columns,
        F.sort_array(F.array_compact(name_value_pairs)).alias("new_columns"),
        *LINEAGE_COLUMNS,
    )


def job_receivables_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for all three extracts and return row and entity counts for the seven output tables."""
    tables = input_tables(spark, data_dir)
    run = Run(FILES_RUN_TIME)
    warehouse = _create_warehouse_with_snapshot(tables, TRANSACTIONS, ACTIONS)
    jobs.run_daily(warehouse, tables.landing(), run)

    def get_table_counts(table_name: str, key: str) -> DataFrame:
        return (
            warehouse.table(table_name)
            .read(f"{key} string, {LOAD_TIMESTAMP_COLUMN} string")
            .agg(
                F.lit(table_name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_distinct(key).alias("entities"),
                F.count_if(F.col(LOAD_TIMESTAMP_COLUMN) == run.load_stamp).alias(
                    "new_rows"
                ),
            )
        )

    count_dfs = [
        get_table_counts(table_name, extract.key)
        for extract in (TRANSACTIONS, ACTIONS)
        for table_name in (extract.name, extract.current_table, extract.history_table)
    ]
    return reduce(
        DataFrame.union, [*count_dfs, get_table_counts(jobs.KPI, COMPANY_KEY_COL)]
    )


def job_receivables_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process one month of extracts in the dev environment and return the new ledger entries."""
    tables = input_tables(spark, data_dir)
    run = Run(FILES_RUN_TIME)
    warehouse = create_scratch_warehouse(tables, "file_ledger", env="dev")
    jobs.run_daily(warehouse, tables.landing(), run, token=DEV_TOKEN)
    entries_df = (
        file_ledger(warehouse).entries().filter(F.col("batch_id") == run.batch_id)
    )
    return load_audits.with_row_counts(
        entries_df, partial(read_raw, warehouse), RECEIVABLES_FEEDS
    ).select(
        "file_name",
        "folder_name",
        "env",
        "file_last_modified_timestamp",
        "current_time_utc",
        "batch_id",
        resolve_target_feed(RECEIVABLES_FEEDS).alias("target"),
        "row_count",
    )


def job_receivables_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload corrected extracts redelivered under the same file names and return both updated histories."""
    tables = input_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(
        tables, "file_ledger", *(feed.raw_table for feed in RECEIVABLES_FEEDS)
    )
    jobs.run_corrections(warehouse, tables.landing(), Run(FILES_RUN_TIME))
    return union_histories(
        lambda extract: warehouse.table(extract.history_table).read(
            extract.history_schema
        )
    )


def actions_snapshot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the action history by replaying one snapshot per daily run, for migration validation."""
    return changes.replay_snapshots(
        input_tables(spark, data_dir).raw(ACTION_FEED), ACTIONS
    )


def actions_lost_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find action versions that daily snapshots missed and a full history rebuild would recover."""
    return changes.find_missed_versions(
        input_tables(spark, data_dir).raw(ACTION_FEED), ACTIONS
    )


def extract_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no loaded invoice extract for each sending unit, for backfill planning."""
    return load_audits.find_delivery_gaps(
        filter_valid_times(_read_raw_items(spark, data_dir)),
        UNIT_COL,
        EXTRACTION_DATE_COL,
        FILES_RUN_TIME.date(),
    )


def extract_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unit's daily invoice item count with its prior 7-day average to detect truncated files."""
    return load_audits.delivery_volumes(
        filter_valid_times(_read_raw_items(spark, data_dir)),
        UNIT_COL,
        EXTRACTION_DATE_COL,
        ITEM_KEY_COL,
    )


def action_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize collection action state transitions and the time spent in each state."""
    return changes.state_transitions(input_tables(spark, data_dir).raw(ACTION_FEED))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each invoice item as new, changed, unchanged or no longer in scope since ``CHANGES_SINCE``."""
    return changes.changes_since(
        _read_raw_items(spark, data_dir), TRANSACTIONS, CHANGES_SINCE
    )


def transactions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice item's point-in-time state, both as known then and as restated by later loads."""
    return changes.items_as_of(_read_raw_items(spark, data_dir), AS_OF_DAY)


def transaction_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit log of invoice item changes, with timestamps and old and new values."""
    raw_df = _read_raw_items(spark, data_dir)
    hot_keys = find_hot_entities(raw_df, TRANSACTIONS)
    return changes.field_changes(
        wide_history(raw_df, TRANSACTIONS, hot_keys), TRANSACTIONS, hot_keys
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 89 string columns of the raw invoice items."""
    return load_audits.profile_columns(
        _read_raw_items(spark, data_dir), TRANSACTION_FEED.columns
    )


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's open balance by aging bucket."""
    return collections.aging(
        get_current_invoice_items(input_tables(spark, data_dir)), LAST_EXTRACT_DAY
    )


def aging_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each aging bucket that was settled, remained or rolled forward over the month."""
    history_df = history_for_columns(
        _read_raw_items(spark, data_dir), TRANSACTIONS, [BALANCE_COL, "due_date"]
    )
    return collections.roll_rates(history_df, FIRST_EXTRACT_DAY, LAST_EXTRACT_DAY)


def open_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day open and overdue balances for each buyer."""
    history_df = history_for_columns(
        _read_raw_items(spark, data_dir),
        TRANSACTIONS,
        [BUYER_KEY_COL, BALANCE_COL, "due_date"],
    )
    return collections.daily_open_balances(
        history_df, FIRST_EXTRACT_DAY, LAST_EXTRACT_DAY
    )


def balance_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive payments and reversals from balance changes between extracts."""
    raw_df = _read_raw_items(spark, data_dir)
    hot_keys = find_hot_entities(raw_df, TRANSACTIONS)
    return collections.balance_movements(
        history_for_columns(
            raw_df, TRANSACTIONS, [BUYER_KEY_COL, BALANCE_COL], hot_keys
        ),
        hot_keys,
    )


def payment_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every promise to pay found in any extract, with its outcome."""
    return collections.payment_promises(
        _read_raw_items(spark, data_dir), LAST_EXTRACT_DAY
    )


def action_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the buyer's invoices cleared in the week after each completed collection action."""
    actions_df = latest_in_scope(
        input_tables(spark, data_dir).raw(ACTION_FEED), ACTIONS
    )
    return collections.action_follow_up(
        actions_df, get_current_invoice_items(input_tables(spark, data_dir))
    )


def transactions_with_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each invoice item version with the buyer's point-in-time rating and credit limit."""
    raw_kpi_df = input_tables(spark, data_dir).raw(KPI_FEED)
    return collections.versions_with_ratings(
        full_history(_read_raw_items(spark, data_dir), TRANSACTIONS), raw_kpi_df
    )


def vanished_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpaid invoice items that no longer appear in the extracts."""
    return collections.find_stale_open_items(_read_raw_items(spark, data_dir))


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of payment delay in days, by currency and payment method."""
    return collections.delay_quantiles(
        get_current_invoice_items(input_tables(spark, data_dir))
    )
