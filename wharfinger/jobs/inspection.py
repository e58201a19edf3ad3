"""Jobs that look at all landed files, whatever their age, load none, and write their findings as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wharfinger.feeds import ALL_FEEDS, RECEIVABLES_FEEDS, Feed
from wharfinger.jobs.file_load import read_raw
from wharfinger.plans import file_audits, load_audits
from wharfinger.plans.pending import replaced_files
from wharfinger.session import cached, checkpoint
from wharfinger.sinks.ledger import file_ledger
from wharfinger.sinks.warehouse import Warehouse
from wharfinger.sources.landing import LandingZone
from wharfinger.sources.records import (
    parse_feed_records,
    get_file_outcomes,
    extract_record_keys,
    repeated_keys,
    repartition_chunks,
)


def validate_files(
    warehouse: Warehouse, landing: LandingZone, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Write every file's verdict to ``file_validation``, and the unreadable ones to ``unreadable_files``."""
    chunks = repartition_chunks(landing.chunks(feeds))
    verdicts = warehouse.table("file_validation").replace(
        file_audits.validate_files(chunks, feeds)
    )
    rejects = verdicts.filter("NOT readable").select(
        "file_id", "file_name", "target", "reason"
    )
    warehouse.table("unreadable_files").replace(rejects)
    return verdicts


def quarantine_long_records(
    warehouse: Warehouse, landing: LandingZone, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Write the over-long records that loads skip to ``skipped_records``, so that they can be mended."""
    skipping = [feed for feed in feeds if feed.layout.skips_long_records]
    records = file_audits.find_records_with_extra_fields(
        repartition_chunks(landing.chunks(skipping)), skipping
    )
    return warehouse.table("skipped_records").replace(records.hint("rebalance"))


def report_duplicates(
    warehouse: Warehouse,
    landing: LandingZone,
    feeds: Sequence[Feed] = RECEIVABLES_FEEDS,
) -> DataFrame:
    """Write the extract records whose key repeats within their file to ``duplicate_records``."""
    records = file_audits.duplicate_records(
        extract_record_keys(repartition_chunks(landing.chunks(feeds)), feeds), feeds
    )
    return warehouse.table("duplicate_records").replace(records.hint("rebalance"))


def check_keys(
    warehouse: Warehouse,
    landing: LandingZone,
    feeds: Sequence[Feed] = RECEIVABLES_FEEDS,
) -> DataFrame:
    """Write the extract records with a missing key or a missing or malformed date to ``key_problems``."""
    problems = file_audits.find_key_violations(
        extract_record_keys(repartition_chunks(landing.chunks(feeds)), feeds)
    )
    return warehouse.table("key_problems").replace(problems.hint("rebalance"))


def report_corrections(
    warehouse: Warehouse, landing: LandingZone, feed: Feed
) -> DataFrame:
    """Write a feed's files that changed after they were loaded, which no run picks up, to ``<table>_corrections``."""
    replaced = replaced_files(landing.listing(), file_ledger(warehouse).entries())
    with cached(replaced.select("file_id")) as chosen:
        # Once their number is known, the contents of all other files are not shuffled for a short list.
        chosen.count()
        chunks = checkpoint(repartition_chunks(landing.chunks([feed], chosen)))
    readable = get_file_outcomes(chunks).filter("reason IS NULL")
    rows = parse_feed_records(
        chunks,
        feed,
        repeats=checkpoint(repeated_keys(chunks, [feed])) if feed.record_key else None,
    )
    corrections = load_audits.unloaded_corrections(
        readable, rows, read_raw(warehouse, feed), feed
    )
    return warehouse.table(f"{feed.raw_table}_corrections").replace(corrections)
