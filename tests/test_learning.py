"""Tests that the models avoid data leakage, can be reloaded and report evaluation metrics."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows
from tests.support.made_up import make_df
from wharfinger.jobs import training
from wharfinger.learning import late_payment

ITEMS_SCHEMA = """item_technical_number string, technical_buyer_code string, initial_amount decimal(18,2), due_on date,
    cleared_on date, issued_on date, item_currency string, method_of_payment_code string"""
METRICS_SCHEMA = "account_id long, campaign_id string, snapshot_date date, campaign_status string, cost decimal(18,6)"
CUT_OFF = date(2025, 10, 21)


def test_late_payment_scores_ignore_holdout_labels_and_match_saved_model(
    spark, warehouse
):
    def make_item(index: int, due_on: date, flip_label: bool = False) -> tuple:
        delay = timedelta(days=5 if (index % 10 < 5) != flip_label else -5)
        return (
            f"{due_on} {index}",
            str(index % 10),
            Decimal(100),
            due_on,
            due_on + delay,
        )

    def train_and_score(flip_label: bool):
        rows = [make_item(i, date(2025, 10, 1)) for i in range(50)]
        rows += [make_item(i, date(2025, 10, 26), flip_label) for i in range(10)]
        return training.train_late_payment(
            warehouse, make_df(spark, rows, ITEMS_SCHEMA), CUT_OFF
        ).drop("was_late")

    expected_df = train_and_score(flip_label=False)
    assert warehouse.table("late_payment_quality").read().first()[:3] == (10, 5, 1.0)
    assert_same_rows(train_and_score(flip_label=True), expected_df)

    _, unpaid_df = late_payment.split_items(
        make_df(
            spark,
            [make_item(n, date(2025, 10, 26))[:4] for n in range(10)],
            ITEMS_SCHEMA,
        ),
        CUT_OFF,
    )
    assert_same_rows(
        late_payment.score(
            *training.load_late_payment_model(warehouse), unpaid_df
        ).drop("was_late"),
        expected_df,
    )


@pytest.mark.parametrize(
    "delays", [[3, 3, 3], [-20, -20, 40], [-30, -29, 0, 1, 30, 31, 60, 61]]
)
def test_segments_are_ordered_by_mean_delay_even_with_few_buyers(
    spark, warehouse, delays
):
    rows = [
        (str(n), str(n), Decimal("0.10"), CUT_OFF, CUT_OFF + timedelta(days=delay))
        for n, delay in enumerate(delays)
    ]
    delay_buckets = sorted({delay // 10 for delay in delays})
    buyers_df = training.segment_buyers(warehouse, make_df(spark, rows, ITEMS_SCHEMA))
    assert_same_rows(
        buyers_df.select("mean_delay", "segment"),
        [(delay, delay_buckets.index(delay // 10)) for delay in delays],
    )
    assert warehouse.table("buyer_segment_means").read().count() == len(delay_buckets)
    assert (
        warehouse.table("buyer_segment_scaling")
        .read()
        .filter("feature = 'log_amount'")
        .first()
        .deviation
        == 0
    )


def test_forecasts_reflect_weekends_and_pauses_without_leaking_future_data(
    spark, warehouse
):
    last_train_date, rows = date(2025, 3, 3), []
    for day in (last_train_date + timedelta(days=offset) for offset in range(-139, 8)):
        cost = Decimal(
            9999 if day > last_train_date else 50 if day.weekday() > 4 else 100
        )
        rows += [(account_id, "steady", day, "live", cost) for account_id in range(5)]
        rows.append(
            (
                9,
                "paused",
                day,
                *(("paused", None) if day == last_train_date else ("live", cost)),
            )
        )
        rows.append((9, "refunded", day, None, Decimal(-5)))
    forecasts = training.forecast_campaigns(
        warehouse, make_df(spark, rows, METRICS_SCHEMA), last_train_date
    ).collect()

    assert (
        len(forecasts)
        == 7 * 7
        == warehouse.table("campaign_forecast_quality").read().first().known_days
    )
    for row in forecasts:
        steady_cost = 50 if row.forecast_day.weekday() > 4 else 100
        assert row.forecast_cost == pytest.approx(
            steady_cost if row.campaign_id == "steady" else 0, abs=4
        )


def test_recommendations_are_exact_top_k_even_for_bot_with_few_unread_reports(
    spark, warehouse
):
    rng = random.Random(2)
    analysts = {
        f"{i:02d}": rng.choice([None, "Hot", "Hot", "B", "C"]) for i in range(60)
    }
    read_ages = {
        (f"{rng.randrange(25)}@example.test", rng.choice(list(analysts))): rng.randint(
            1, 9
        )
        for _ in range(300)
    }
    read_ages |= {("robot@example.test", report): 9 for report in list(analysts)[4:]}
    train_reads = [
        (*pair, analysts[pair[1]], datetime(2025, 10, 21, 12) - timedelta(days=age))
        for pair, age in read_ages.items()
    ]
    holdout_reads = [
        ("robot@example.test", "00", "Other", datetime(2025, 10, 21)),
        ("new@example.test", "99", "B", datetime(2025, 10, 22)),
    ]

    popularity = Counter()
    analyst_counts = Counter(analysts[report] for _, report in read_ages)
    for (_, report), age in read_ages.items():
        popularity[report] += 0.5**age
    expected = []
    for email in {email for email, _ in read_ages}:
        reader_analyst_counts = Counter(
            analysts[report]
            for reader, report in read_ages
            if reader == email and analysts[report]
        )
        affinity = {
            report: max(
                20,
                reader_analyst_counts[analysts[report]]
                * (len(read_ages) / analyst_counts[analysts[report]]),
            )
            for report in popularity
        }
        candidates = sorted(
            (-affinity[report] * popularity[report], report)
            for report in popularity
            if (email, report) not in read_ages
        )
        expected += [
            (email, rank, report) for rank, (_, report) in enumerate(candidates[:10], 1)
        ]

    reads_df = make_df(
        spark,
        train_reads + holdout_reads * 20,
        "email string, doc_id string, analyst string, read_at timestamp_ntz",
    )
    assert_same_rows(training.recommend_reports(warehouse, reads_df, CUT_OFF), expected)
    assert warehouse.table("recommendation_quality").read().first() == (1, 1.0, 1.0)
