"""Queries that run individual model steps on a full raw table to trace how rows are transformed.

Results retain the lineage columns, which identify the source file and record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharfinger.feeds import (
    ACTION_FEED,
    FEED_A,
    FEED_B,
    FEED_C,
    FEED_D,
    FEED_E,
    KPI_FEED,
    TRANSACTION_FEED,
    Feed,
)
from wharfinger.feeds.receivables import (
    COMPANY_KEY_COL,
    EXTRACTION_DATE_COL,
    ITEM_KEY_COL,
)
from wharfinger.functions import times
from wharfinger.functions.hashing import row_hash
from wharfinger.jobs.receivables import build_current
from wharfinger.operators.dedup import deduplicate_by_load_order
from wharfinger.plans import readership
from wharfinger.plans.receivables import ACTIONS, TRANSACTIONS, latest_records_lenient
from wharfinger.queries.common import input_tables, create_scratch_warehouse
from wharfinger.schemas import LINEAGE_COLUMNS


def _read_raw_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return input_tables(spark, data_dir).raw(feed)


def reads_of_reported_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed B's raw rows, dropping those with an excluded or missing document ID."""
    return readership.drop_excluded_documents(
        _read_raw_table(spark, data_dir, FEED_B), "raw_doc_id"
    )


def buy_side_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter feed D's raw rows to buy-side accounts."""
    return readership.buy_side_reads(_read_raw_table(spark, data_dir, FEED_D))


def newest_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed A's raw rows, keeping the latest record per read key."""
    return deduplicate_by_load_order(
        _read_raw_table(spark, data_dir, FEED_A), readership.READ_KEY_A
    )


def newest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest KPI record for each company."""
    return latest_records_lenient(
        _read_raw_table(spark, data_dir, KPI_FEED), COMPANY_KEY_COL
    )


def loose_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed D's raw and parsed read timestamps, accepting any supported format."""
    parsed_ts = times.loose_time("event_date")
    return _read_raw_table(spark, data_dir, FEED_D).select(
        *LINEAGE_COLUMNS, "event_date", parsed_ts.alias("parsed")
    )


def month_name_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed C's raw and parsed read timestamps, accepting only its month-name format."""
    parsed_ts = times.month_name_time("datetime_read")
    return _read_raw_table(spark, data_dir, FEED_C).select(
        *LINEAGE_COLUMNS, "datetime_read", parsed_ts.alias("parsed")
    )


def extraction_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions' raw and parsed extraction timestamps. A malformed value fails the query."""
    parsed_ts = times.strict_day_first_time(EXTRACTION_DATE_COL)
    return _read_raw_table(spark, data_dir, ACTION_FEED).select(
        *LINEAGE_COLUMNS, EXTRACTION_DATE_COL, parsed_ts.alias("parsed")
    )


def report_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw document IDs from feeds C and E with their extracted report numbers."""
    feed_c_df, feed_e_df = (
        _read_raw_table(spark, data_dir, feed).select(
            *LINEAGE_COLUMNS, column, readership.report_number(feed, column)
        )
        for feed, column in ((FEED_C, "doc_id_contributor"), (FEED_E, "local_doc_id"))
    )
    return feed_c_df.union(feed_e_df).toDF(*LINEAGE_COLUMNS, "raw_doc_id", "doc_id")


def item_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row hash used for change detection in the invoice item history."""
    digest = row_hash(TRANSACTIONS.tracked)
    return _read_raw_table(spark, data_dir, TRANSACTION_FEED).select(
        *LINEAGE_COLUMNS, ITEM_KEY_COL, digest.alias("row_hash")
    )


def published_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the current actions, and read them back through the view as a consumer would."""
    warehouse = create_scratch_warehouse(
        input_tables(spark, data_dir), ACTION_FEED.raw_table
    )
    build_current(warehouse, ACTIONS)
    return spark.table(warehouse.view_name(ACTIONS.current_table))
