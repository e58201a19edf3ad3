"""Exactly-once ingestion of pending files into raw tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfinger.feeds.spec import Feed, belongs_to_feeds
from wharfinger.functions.sql import string_array
from wharfinger.plans import file_audits
from wharfinger.plans.pending import pending_files
from wharfinger.run import Run
from wharfinger.session import cached, checkpoint, run_concurrently
from wharfinger.sinks.ledger import LoadTransaction, file_ledger
from wharfinger.sinks.warehouse import Warehouse
from wharfinger.sources.files import FILE_METADATA_COLUMNS
from wharfinger.sources.landing import LandingZone
from wharfinger.sources.records import (
    parse_feed_records,
    get_file_outcomes,
    find_new_columns,
    repeated_keys,
    repartition_chunks,
)

logger = logging.getLogger(__name__)

# Audit tables for the files and records excluded from a load.
REJECTED_FILES_TABLE = "rejected_files"
DUPLICATE_KEYS_TABLE = "repeated_keys"
DEDUP_COUNTS_TABLE = "dedup_counts"


@dataclass(frozen=True)
class LoadSummary:
    """Counts of loaded and rejected (unreadable) files, by target."""

    loaded: dict[str, int] = field(default_factory=dict)
    rejected: dict[str, int] = field(default_factory=dict)

    @property
    def unreadable(self) -> int:
        return sum(self.rejected.values())


def load_files(
    warehouse: Warehouse,
    landing: LandingZone,
    feeds: Sequence[Feed],
    run: Run,
    *,
    tokens: Sequence[str] | None = None,
    lookback: bool = True,
    check: Callable[[DataFrame], None] | None = None,
) -> LoadSummary:
    """Append the pending files of ``feeds`` to their raw tables as strings and commit them to the ledger.

    Unreadable files are logged to ``rejected_files`` and stay pending for retry. Feeds with a
    record key also write to ``repeated_keys`` and ``dedup_counts``.

    Args:
        tokens: Load only the files whose names contain one of these substrings.
        lookback: Whether to skip files older than their feed's lookback window.
        check: Validation callback, run on each feed's appended rows before the commit. If it raises,
            the files stay pending and the rows never become visible to readers.
    """
    chunks = read_pending_chunks(
        warehouse, landing, feeds, run.at if lookback else None, tokens
    )
    return load_chunks(warehouse, chunks, feeds, run, check=check)


def read_pending_chunks(
    warehouse: Warehouse,
    landing: LandingZone,
    feeds: Sequence[Feed],
    run_time: datetime | None,
    tokens: Sequence[str] | None = None,
) -> DataFrame | None:
    """Read the ``pending_files`` of all ``feeds`` as chunks in a single scan, or return None if there are none."""
    listing = landing.listing()
    return read_file_chunks(
        landing,
        feeds,
        pending_files(
            listing, feeds, file_ledger(warehouse).entries(), run_time, tokens
        ),
    )


def read_file_chunks(
    landing: LandingZone, feeds: Sequence[Feed], files: DataFrame
) -> DataFrame | None:
    """Read ``files`` as chunks checkpointed to shared storage, or return None if there are no files."""
    # Only file names are joined to the ledger. Caching and counting them lets Spark avoid
    # shuffling file contents when the list is small.
    with cached(files.select("file_id")) as file_ids:
        # Read each file once, so rows, audit tables and the ledger stay consistent if a sender overwrites it mid-load.
        return (
            checkpoint(repartition_chunks(landing.chunks(feeds, file_ids)))
            if file_ids.count()
            else None
        )


def load_chunks(
    warehouse: Warehouse,
    chunks: DataFrame | None,
    feeds: Sequence[Feed],
    run: Run,
    *,
    check: Callable[[DataFrame], None] | None = None,
    replacing: bool = False,
) -> LoadSummary:
    """Load the chunks that belong to ``feeds``; see ``load_files``.

    With ``replacing``, the new rows of each readable file atomically replace its previously loaded rows.
    """
    if chunks is None:
        logger.info(
            "batch %s has no pending files for %s",
            run.batch_id,
            [feed.target for feed in feeds],
        )
        return LoadSummary()
    with cached(get_file_outcomes(chunks.filter(belongs_to_feeds(feeds)))) as files:
        load = file_ledger(warehouse).begin(run)
        summary = _summarize_load(files)
        readable = files.filter("reason IS NULL")
        feeds_to_load = [feed for feed in feeds if feed.target in summary.loaded]
        steps = [partial(_append_records, load, chunks, readable, feeds_to_load, check)]
        if replacing:
            steps += [
                partial(
                    load.withdraw,
                    feed.raw_table,
                    readable.filter(belongs_to_feeds([feed])),
                )
                for feed in feeds_to_load
            ]
        if summary.rejected:
            logger.warning(
                "batch %s leaves unreadable files pending: %s",
                run.batch_id,
                summary.rejected,
            )
            rejected = files.filter("reason IS NOT NULL").select(
                *FILE_METADATA_COLUMNS, "reason"
            )
            steps.append(
                partial(load.append, REJECTED_FILES_TABLE, rejected.hint("rebalance"))
            )
        run_concurrently(warehouse.spark, steps)
        if feeds_to_load:
            load.commit(
                readable.withColumnRenamed(
                    "modified_at", "file_last_modified_timestamp"
                )
            )
    logger.info("batch %s loaded %s", run.batch_id, summary.loaded or "no files")
    return summary


def delete_file_rows(
    warehouse: Warehouse, feed: Feed, file_names: Sequence[str], run: Run
) -> None:
    """Delete the given files' rows from a raw table. The files stay in the ledger, so only a correction reloads them."""
    load = file_ledger(warehouse).begin(run)
    spark = warehouse.spark
    load.withdraw(
        feed.raw_table,
        spark.range(1).selectExpr(f"explode({string_array(file_names)}) AS file_name"),
    )
    load.commit(load.ledger.entries().limit(0))


def read_raw(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's raw table: inherited rows plus all committed loads, excluding deleted rows."""
    raw = file_ledger(warehouse).raw(feed.raw_table)
    return raw.read(None if feed.widens and not raw.is_blank() else feed.raw_schema)


def _summarize_load(files: DataFrame) -> LoadSummary:
    counts = files.groupBy("target", F.isnull("reason")).count().collect()
    return LoadSummary(
        loaded={target: count for target, is_readable, count in counts if is_readable},
        rejected={
            target: count for target, is_readable, count in counts if not is_readable
        },
    )


def _append_records(
    load: LoadTransaction,
    chunks: DataFrame,
    files: DataFrame,
    feeds: Sequence[Feed],
    check: Callable[[DataFrame], None] | None,
) -> None:
    """Append each feed's rows. Duplicate keys are written first and then used to deduplicate the records.

    This shuffles only the keys and, if there are too many duplicates to broadcast, the few candidate lines.
    """
    keyed_feeds = [feed for feed in feeds if feed.record_key]
    duplicate_keys = (
        load.append(DUPLICATE_KEYS_TABLE, repeated_keys(chunks, keyed_feeds))
        if keyed_feeds
        else None
    )

    def append_feed(feed: Feed) -> None:
        new_columns = find_new_columns(files, feed) if feed.widens else ()
        records = parse_feed_records(
            chunks,
            feed,
            repeats=duplicate_keys,
            extra_names=new_columns,
            keep_others=not feed.widens,
        )
        appended = load.append(feed.raw_table, records)
        if check:
            check(appended)

    steps = [partial(append_feed, feed) for feed in feeds]
    if keyed_feeds:
        counts = file_audits.dedup_counts(
            files.filter(belongs_to_feeds(keyed_feeds)), duplicate_keys
        )
        steps.append(partial(load.append, DEDUP_COUNTS_TABLE, counts.hint("rebalance")))
    run_concurrently(chunks.sparkSession, steps)
