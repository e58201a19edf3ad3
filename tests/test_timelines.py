"""Tests that splitting a hot key's timeline into time buckets does not change results. All data is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import made_up
from tests.support.compare import assert_same_rows
from wharfinger.feeds import TRANSACTION_FEED
from wharfinger.feeds.receivables import BALANCE_COL, EXTRACTION_DATE_COL, ITEM_KEY_COL
from wharfinger.operators.history import build_history, extend_history, spells
from wharfinger.operators.timelines import find_hot_keys, inspect_keys
from wharfinger.plans.changes import field_changes
from wharfinger.plans.collections import balance_movements
from wharfinger.plans.receivables import TRANSACTIONS, full_history, wide_history
from wharfinger.session import checkpoint


@pytest.fixture(scope="module")
def sightings() -> list[tuple]:
    """Return time-ordered states per key around the Unix epoch, including hours with no rows or no state change."""
    rng, rows = random.Random(3), []
    for key, num_rows in {"busy": 400, "other": 60, "quiet": 5}.items():
        timestamp, state = datetime(1969, 12, 30), None
        for _ in range(num_rows):
            timestamp += timedelta(seconds=rng.choice([1, 600, 1799, 3600, 20_000]))
            state = rng.choice([state] * 6 + ["1", "2", None])
            rows.append((key, timestamp, state))
    return rows


@pytest.fixture(scope="module")
def observed(spark, sightings):
    return made_up.make_df(
        spark, sightings, "key string, time timestamp_ntz, row_hash string"
    )


def test_hot_keys_are_detected_by_absolute_row_count(observed):
    assert find_hot_keys(observed, "key", least_rows=60) == ["busy"]
    assert find_hot_keys(observed, "key", least_rows=59) == ["busy", "other"]
    assert find_hot_keys(observed, "key") == []
    assert inspect_keys(observed, "key", F.col("key") == "quiet", least_rows=60) == (
        ["busy"],
        True,
    )


@pytest.mark.parametrize("busy", [(), ("busy",), ("busy", "quiet", "absent")])
def test_validity_intervals_match_reference_implementation(sightings, observed, busy):
    interval_starts = [
        next(group) for _, group in groupby(sightings, lambda row: (row[0], row[2]))
    ]
    expected = [
        (*row, next_row[1] if next_row[0] == row[0] else None)
        for row, next_row in pairwise([*interval_starts, (None, None)])
    ]
    result_df = spells(observed, ["key"], "time", F.col("row_hash"), busy=busy)
    assert_same_rows(
        result_df.select("key", "valid_from", "row_hash", "valid_to"), expected
    )


def test_hot_key_splitting_orders_open_version_before_older_observations(observed):
    history_df = checkpoint(
        build_history(observed.filter("day(time) = 2"), "key", "time")
    )
    assert_same_rows(
        *(
            extend_history(history_df, observed, "key", "time", hot_keys)
            for hot_keys in (["busy"], [])
        )
    )


def test_reports_match_with_and_without_hot_key_splitting(spark, sightings):
    rows = (
        {
            ITEM_KEY_COL: key,
            EXTRACTION_DATE_COL: f"{timestamp:%d/%m/%Y %H:%M:%S}",
            BALANCE_COL: state,
            TRANSACTIONS.scope_column: "1-PB",
        }
        for key, timestamp, state in sightings
    )
    raw_df = made_up.make_raw_df(spark, TRANSACTION_FEED, *rows)
    history_df = checkpoint(full_history(raw_df, TRANSACTIONS))
    assert_same_rows(full_history(raw_df, TRANSACTIONS, ["busy"]), history_df)
    assert_same_rows(wide_history(raw_df, TRANSACTIONS, ["busy"]), history_df)
    assert_same_rows(
        field_changes(history_df, TRANSACTIONS, ["busy"]),
        field_changes(history_df, TRANSACTIONS),
    )
    assert_same_rows(
        balance_movements(history_df, ["busy"]), balance_movements(history_df)
    )
