"""Tests that streaming results match the batch models regardless of order, batch boundaries, replays and restarts."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from tests.support.compare import assert_same_rows
from tests.support.made_up import (
    make_ad,
    make_campaign,
    make_df,
    make_raw_df,
    make_ad_report,
)
from wharfinger import schemas
from wharfinger.jobs.file_load import REJECTED_FILES_TABLE, read_raw
from wharfinger.jobs.receivables import run_daily
from wharfinger.plans.receivables import (
    full_history,
    latest_in_scope,
    filter_untrackable,
)
from wharfinger.sinks.ledger import file_ledger
from wharfinger.streaming.ads import LiveSpend


def test_final_response_fully_replaces_provisional_and_failures_are_quarantined(
    spark, warehouse
):
    def make_response(
        response_id: int, account_id: int, fetch_day: int, status: int, body: str
    ) -> tuple:
        return (
            response_id,
            account_id,
            date(2025, 3, 1),
            datetime(2025, 3, fetch_day, tzinfo=UTC),
            status,
            body,
        )

    provisional_body = make_ad_report(
        make_campaign("kept", [make_ad("a", 1)]), make_campaign("dropped")
    )
    batches = {
        "early": [
            make_response(1, 1, 2, 200, provisional_body),
            make_response(2, 2, 2, 200, provisional_body),
        ],
        "final": [
            make_response(
                3,
                1,
                3,
                200,
                make_ad_report(
                    make_campaign("kept", [make_ad("a", 2)], [make_ad("a", 2)])
                ),
            ),
            make_response(4, 2, 3, 200, make_ad_report()),
        ],
        "failed": [make_response(5, 1, 4, 200, provisional_body[:-9])],
    }
    live_spend = LiveSpend(warehouse)
    for tag in ("early", "final", "failed", "failed", "final", "early"):
        live_spend.apply(make_df(spark, batches[tag], schemas.AD_RESPONSES_SCHEMA), tag)

    assert_same_rows(
        live_spend.spend().select("account_id", "campaign_id", "clicks", "is_final"),
        [(1, "kept", 4, True)],
    )
    assert_same_rows(live_spend.quarantined(), batches["failed"])
