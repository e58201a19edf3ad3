"""Repair inherited raw tables, which may contain orphaned rows from interrupted runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from wharfinger.feeds.spec import Feed
from wharfinger.jobs.file_load import read_raw
from wharfinger.plans.load_audits import split_by_loads, find_unlogged_loads
from wharfinger.session import run_concurrently
from wharfinger.sinks.ledger import file_ledger
from wharfinger.sinks.warehouse import Warehouse


def quarantine_unlogged(warehouse: Warehouse, feed: Feed) -> list[DataFrame]:
    """Split a raw table into ``<table>_repaired`` and ``<table>_quarantine``, and return both.

    The raw table is not modified. Loads missing from the ledger are first written to ``<table>_unlogged``,
    so Spark knows that table's size and can avoid shuffling the wide raw rows when it is small.
    """
    raw = read_raw(warehouse, feed)
    unlogged, repaired, quarantine = (
        warehouse.table(f"{feed.raw_table}_{suffix}")
        for suffix in ("unlogged", "repaired", "quarantine")
    )
    valid_rows, orphaned_rows = split_by_loads(
        raw,
        unlogged.replace(
            find_unlogged_loads(raw, feed, file_ledger(warehouse).entries())
        ),
    )
    return run_concurrently(
        warehouse.spark,
        [
            partial(repaired.replace, valid_rows),
            partial(quarantine.replace, orphaned_rows),
        ],
    )
