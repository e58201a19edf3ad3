"""Select the landed files to load in a run."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfinger.feeds.spec import Feed, in_landing_areas, case_by_feed
from wharfinger.sinks.ledger import filter_unlogged
from wharfinger.sources.landing import route, resolve_target_feed

_FILE_KEY = ["feed", "file_name"]


def in_lookback(feeds: Sequence[Feed], run_time: datetime) -> Column:
    """Check whether a routed file is within its feed's lookback window; null if it has no valid timestamp."""
    return case_by_feed(
        feeds, lambda feed: feed.lookback.covers("modified_at", run_time)
    )


def name_contains_any(substrings: Sequence[str]) -> Column:
    """Check whether the file name contains any of the substrings (case-sensitive)."""
    return reduce(
        operator.or_,
        (F.col("file_name").contains(substring) for substring in substrings),
        F.lit(False),
    )


def pending_files(
    files_df: DataFrame,
    feeds: Sequence[Feed],
    ledger_df: DataFrame,
    run_time: datetime | None,
    name_substrings: Sequence[str] | None = None,
) -> DataFrame:
    """Return the files for ``feeds`` that are not yet in one environment's ledger, with their ``target``.

    The lookback filter is skipped if ``run_time`` is None, and the name filter if ``name_substrings`` is None.
    """
    candidates_df = route(files_df, feeds)
    if run_time is not None:
        candidates_df = candidates_df.filter(in_lookback(feeds, run_time))
    if name_substrings is not None:
        candidates_df = candidates_df.filter(name_contains_any(name_substrings))
    return filter_unlogged(
        candidates_df, ledger_df.filter(in_landing_areas(feeds)), _FILE_KEY
    )


def replaced_files(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return files modified after they were loaded. Later runs will not pick up these changes."""
    return _with_latest_ledger_entry(files_df, ledger_df).filter("replaced")


def build_load_plan(
    files_df: DataFrame, feeds: Sequence[Feed], ledger_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the next run's load decision for every landed file, flagging those in ``replaced_files``."""
    decision = (
        F.when(F.isnull("target"), "ignored")
        .when(~F.coalesce(in_lookback(feeds, run_time), F.lit(False)), "stale")
        .when(F.isnotnull("logged_at"), "loaded")
        .otherwise("pending")
    )
    return (
        _with_latest_ledger_entry(files_df, ledger_df)
        .withColumn("target", resolve_target_feed(feeds))
        .withColumn("decision", decision)
        .select(
            "file_id",
            "feed",
            "file_name",
            "modified_at",
            "size_bytes",
            "target",
            "decision",
            "replaced",
        )
    )


def _with_latest_ledger_entry(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    latest_entries_df = ledger_df.groupBy(_FILE_KEY).agg(
        F.max("file_last_modified_timestamp").alias("logged_at")
    )
    is_replaced = F.expr("coalesce(modified_at > logged_at, false)")
    return files_df.join(latest_entries_df, _FILE_KEY, "left").withColumn(
        "replaced", is_replaced
    )
