"""File load steps, each run in isolation over all landed files, regardless of age.

When a file or record is missing from its raw table, these queries show which step dropped or changed it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wharfinger.feeds import ALL_FEEDS, HEADED_FEEDS, Feed
from wharfinger.feeds.readership import FEED_A, FEED_B, FEED_C, FEED_D, FEED_E
from wharfinger.feeds.receivables import ACTION_FEED, KPI_FEED, TRANSACTION_FEED
from wharfinger.jobs.file_load import load_files, read_raw
from wharfinger.plans import file_audits, pending
from wharfinger.queries.common import (
    FILES_RUN_TIME,
    MISSED_DAYS,
    pack_item_details,
    input_tables,
    create_scratch_warehouse,
)
from wharfinger.run import Run
from wharfinger.session import checkpoint
from wharfinger.sinks.ledger import file_ledger
from wharfinger.sinks.warehouse import PROD
from wharfinger.sources import landing, records

_LISTED = ("file_id", "feed", "file_name", "modified_at")


def _list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return input_tables(spark, data_dir).landing().listing()


def _file_outcomes(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> DataFrame:
    return records.get_file_outcomes(
        input_tables(spark, data_dir).landing().chunks(feeds)
    )


def _read_chunks(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    return records.repartition_chunks(
        input_tables(spark, data_dir).landing().chunks(feeds)
    )


def _read_feed_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return records.parse_feed_records(_read_chunks(spark, data_dir, feed), feed)


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all entries in the landing areas, with their modification time and size."""
    return _list_files(spark, data_dir).drop("content")


def listed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's modification time, both as listed by its server and as a parsed timestamp."""
    entries = input_tables(spark, data_dir).landing().entries
    return entries.select(
        "file_id",
        "feed",
        "listed_time",
        landing.parse_listing_time().alias("modified_at"),
    )


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that match a feed, with that feed as ``target``."""
    return landing.route(_list_files(spark, data_dir), ALL_FEEDS).select(
        *_LISTED, "target"
    )


def recent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files within their feed's lookback window."""
    return route_files(spark, data_dir).filter(
        pending.in_lookback(ALL_FEEDS, FILES_RUN_TIME)
    )


def files_of_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed files whose names contain one of the backfill dates."""
    return route_files(spark, data_dir).filter(pending.name_contains_any(MISSED_DAYS))


def unblocked_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries in feed D's landing area, excluding directories and roll-up files."""
    return landing.route(_list_files(spark, data_dir), [FEED_D]).select(
        *_LISTED, "target"
    )


def unlogged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed files that are not in the production ledger."""
    ledger = input_tables(spark, data_dir).file_ledger(PROD)
    return pending.pending_files(
        _list_files(spark, data_dir), ALL_FEEDS, ledger, run_time=None
    ).select(*_LISTED, "target")


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed files that a load would reject, with the reason."""
    return (
        _file_outcomes(spark, data_dir, ALL_FEEDS)
        .filter("reason IS NOT NULL")
        .select(*_LISTED, "target", "reason")
    )


def column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's source headers, with the column each maps to and its occurrence count."""
    return file_audits.header_counts(_file_outcomes(spark, data_dir, HEADED_FEEDS))


def workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header row detected below each readable workbook's banner, and the record count."""
    workbooks = _file_outcomes(spark, data_dir, [FEED_C, FEED_E]).filter(
        "reason IS NULL"
    )
    return workbooks.select("file_id", "headings", "records")


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields parsed as null, by feed and null token."""
    return file_audits.null_token_counts(
        _read_chunks(spark, data_dir, *ALL_FEEDS), ALL_FEEDS
    )


def comma_separated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed A's records, padding those with too few fields and skipping those with too many."""
    return _read_feed_rows(spark, data_dir, FEED_A)


def quoted_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the action extracts, allowing multiline quoted fields and keeping duplicates."""
    return _read_feed_rows(spark, data_dir, ACTION_FEED)


def unquoted_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the invoice extracts, treating quotes as literal text and keeping duplicates."""
    return pack_item_details(_read_feed_rows(spark, data_dir, TRANSACTION_FEED))


def zipped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of every record in feed B's archives, decoded but otherwise unchanged."""
    lines = records.explode_lines(_read_chunks(spark, data_dir, FEED_B))
    return lines.select(
        "file_name", "row_idx", records.split_fields([FEED_B]).alias("fields")
    )


def records_with_mended_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed B's records, naming columns by position and rejoining split titles."""
    return _read_feed_rows(spark, data_dir, FEED_B)


def records_named_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed C's records, using column position to distinguish the firm's country from the report's."""
    return _read_feed_rows(spark, data_dir, FEED_C)


def records_without_spacers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed E's records, dropping the empty spacer columns of its print layout."""
    return _read_feed_rows(spark, data_dir, FEED_E)


def records_matched_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all KPI extracts, merging their schemas by column name."""
    chunks = checkpoint(_read_chunks(spark, data_dir, KPI_FEED))
    return records.parse_feed_records(
        chunks, KPI_FEED, extra_names=records.find_new_columns(chunks, KPI_FEED)
    )


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each action extract, keeping the first record per key."""
    chunks = checkpoint(_read_chunks(spark, data_dir, ACTION_FEED))
    return records.parse_feed_records(
        chunks,
        ACTION_FEED,
        repeats=checkpoint(records.repeated_keys(chunks, [ACTION_FEED])),
    )


def raw_table_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all feed D files not in the ledger to its stored raw table and return the existing and new rows."""
    tables = input_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables, "file_ledger", FEED_D.raw_table)
    load_files(
        warehouse, tables.landing(), [FEED_D], Run(FILES_RUN_TIME), lookback=False
    )
    return read_raw(warehouse, FEED_D).drop("batch_id")


def file_ledger_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feed A files not in the ledger and return the existing and new production ledger entries."""
    tables = input_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables, "file_ledger")
    load_files(
        warehouse, tables.landing(), [FEED_A], Run(FILES_RUN_TIME), lookback=False
    )
    return file_ledger(warehouse).entries().drop("batch_id")
