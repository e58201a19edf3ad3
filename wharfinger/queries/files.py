"""Queries for loading landed files and running pre-load and post-load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfinger.feeds import ALL_FEEDS, HEADED_FEEDS, Feed
from wharfinger.feeds.readership import FEED_A, FEED_B, FEED_C, FEED_D, FEED_E
from wharfinger.feeds.receivables import (
    ACTION_FEED,
    RECEIVABLES_FEEDS,
    TRANSACTION_FEED,
)
from wharfinger.jobs import inspection
from wharfinger.jobs.file_load import load_files, read_raw
from wharfinger.jobs.repair import quarantine_unlogged
from wharfinger.plans import file_audits, load_audits
from wharfinger.plans.pending import build_load_plan
from wharfinger.queries.common import (
    FILES_RUN_TIME,
    pack_item_details,
    input_tables,
    create_scratch_warehouse,
)
from wharfinger.run import Run
from wharfinger.session import checkpoint
from wharfinger.sinks.warehouse import PROD
from wharfinger.sources.landing import route
from wharfinger.sources.opening import read_text_blocks
from wharfinger.sources.records import (
    get_file_outcomes,
    repeated_keys,
    repartition_chunks,
)


def _load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Load a feed's pending files into an empty raw table and return the appended rows."""
    tables = input_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables, "file_ledger")
    load_files(warehouse, tables.landing(), [feed], Run(FILES_RUN_TIME))
    return read_raw(warehouse, feed).drop("batch_id")


def load_readership_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed a's new CSV files, skipping over-long records."""
    return _load_feed(spark, data_dir, FEED_A)


def load_readership_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed B's new zipped pipe-delimited files, repairing titles split by an embedded pipe."""
    return _load_feed(spark, data_dir, FEED_B)


def load_readership_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed C's new workbooks, locating each header row below the banner rows."""
    return _load_feed(spark, data_dir, FEED_C)


def load_readership_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed D's new CSV files, skipping monthly roll-ups and other excluded file names."""
    return _load_feed(spark, data_dir, FEED_D)


def load_readership_e(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed E's new workbooks, accepting either header marker and dropping spacer columns."""
    return _load_feed(spark, data_dir, FEED_E)


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new invoice-item extracts, keeping each file's first record per key."""
    return pack_item_details(_load_feed(spark, data_dir, TRANSACTION_FEED))


def load_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new collection-action extracts, keeping each file's first record per key."""
    return _load_feed(spark, data_dir, ACTION_FEED)


def file_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next production run's load decision for each entry in the landing areas."""
    tables = input_tables(spark, data_dir)
    return build_load_plan(
        tables.landing().listing(), ALL_FEEDS, tables.file_ledger(PROD), FILES_RUN_TIME
    )


def file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure reasons for unreadable feed files and malformed record counts for readable ones."""
    tables = input_tables(spark, data_dir)
    return inspection.validate_files(create_scratch_warehouse(tables), tables.landing())


def skipped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the readership records that loads skip for having too many fields."""
    tables = input_tables(spark, data_dir)
    return inspection.quarantine_long_records(
        create_scratch_warehouse(tables), tables.landing()
    )


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all non-empty cells in landed workbooks, including banners, for layout inspection."""
    feeds = (FEED_C, FEED_E)
    workbooks_df = route(input_tables(spark, data_dir).landing().files(), feeds)
    return file_audits.sheet_cells(checkpoint(read_text_blocks(workbooks_df, feeds)))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, added or reordered columns in landed files relative to their raw table schema."""
    outcomes_df = get_file_outcomes(
        input_tables(spark, data_dir).landing().chunks(HEADED_FEEDS)
    )
    return file_audits.header_drift(outcomes_df, HEADED_FEEDS)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extract records with duplicate keys within a file, to show the sender what is dropped."""
    tables = input_tables(spark, data_dir)
    return inspection.report_duplicates(
        create_scratch_warehouse(tables), tables.landing()
    )


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, duplicate, removed and retained records in each extract file."""
    chunks_df = checkpoint(
        repartition_chunks(
            input_tables(spark, data_dir).landing().chunks(RECEIVABLES_FEEDS)
        )
    )
    duplicate_keys_df = repeated_keys(chunks_df, RECEIVABLES_FEEDS)
    return file_audits.dedup_counts(
        get_file_outcomes(chunks_df).filter("reason IS NULL"), duplicate_keys_df
    )


def extract_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed extract records that would fail the strict models or be excluded from the history table."""
    tables = input_tables(spark, data_dir)
    return inspection.check_keys(create_scratch_warehouse(tables), tables.landing())


def unloaded_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrected invoice extracts that reuse an already loaded file name and count the differing records."""
    tables = input_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(
        tables, "file_ledger", TRANSACTION_FEED.raw_table
    )
    return inspection.report_corrections(warehouse, tables.landing(), TRANSACTION_FEED)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all eight raw tables with the ledger, flagging unlogged, double-logged and empty loads."""
    tables = input_tables(spark, data_dir)
    return load_audits.reconcile_loads(tables.raw, ALL_FEEDS, tables.file_ledger(PROD))


def raw_remove_unlogged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invoice items from unlogged loads and count retained and removed rows per file."""
    warehouse = create_scratch_warehouse(
        input_tables(spark, data_dir), "file_ledger", TRANSACTION_FEED.raw_table
    )
    retained_df, quarantined_df = quarantine_unlogged(warehouse, TRANSACTION_FEED)
    return (
        retained_df.selectExpr("source_file", "true AS kept")
        .union(quarantined_df.selectExpr("source_file", "false"))
        .groupBy("source_file")
        .agg(
            F.count_if("kept").alias("kept_rows"),
            F.count_if(~F.col("kept")).alias("removed_rows"),
        )
    )
