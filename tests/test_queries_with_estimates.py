"""Check approximate aggregations and ML models against quality thresholds, as they have no exact expected output."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, assert_same_table
from wharfinger.queries import predictions, readership, receivables
from wharfinger.queries.ads_sql import CAMPAIGN_DAILY_SPEND
from wharfinger.queries.readership_sql import EXACT_DOCUMENT_REACH, READERSHIP_UNIFIED
from wharfinger.queries.receivables_sql import INVOICE_ITEMS_SQL


@pytest.mark.parametrize("query", [readership.approx_document_reach])
def test_estimated_reach_is_within_five_percent(result, duck):
    expected = duck.sql(EXACT_DOCUMENT_REACH).to_arrow_table()
    assert_same_table(result.drop_columns("readers"), expected.drop_columns("readers"))
    exact_counts = {
        (row["doc_id"], row["week_start"]): row["readers"]
        for row in expected.to_pylist()
    }
    for row in result.to_pylist():
        assert row["readers"] == pytest.approx(
            exact_counts[row["doc_id"], row["week_start"]], rel=0.05
        )


@pytest.mark.parametrize("query", [receivables.approx_payment_delay_quantiles])
def test_delay_quantile_rank_error_is_within_one_percent(result, duck):
    groups = duck.sql(f"""
        SELECT item_currency, method_of_payment_code, list(cleared_on - due_on ORDER BY cleared_on - due_on)
        FROM ({INVOICE_ITEMS_SQL}) WHERE cleared_on - due_on IS NOT NULL GROUP BY ALL
    """).fetchall()
    sorted_delays = {(currency, method): delays for currency, method, delays in groups}
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        delays = sorted_delays[row["item_currency"], row["method_of_payment_code"]]
        count = len(delays)
        assert row["cleared_items"] == count
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in [
                delay
                for rank, delay in enumerate(delays, 1)
                if abs(rank - quantile * count) <= count / 100 + 1
            ]


@pytest.mark.parametrize("query", [predictions.late_payment_model])
def test_late_payment_model_meets_auc_threshold_on_holdout_set(result, duck):
    holdout = duck.sql(f"""
        SELECT item_technical_number, cleared_on > due_on AS was_late FROM ({INVOICE_ITEMS_SQL})
        WHERE due_on IS NOT NULL AND (cleared_on IS NULL OR cleared_on >= '2025-10-21')
    """).to_arrow_table()
    assert_same_table(result.drop_columns("p_late"), holdout)
    rows = result.to_pylist()
    assert all(0 <= row["p_late"] <= 1 for row in rows)
    late_scores, on_time_scores = (
        np.sort([row["p_late"] for row in rows if row["was_late"] is label])
        for label in (True, False)
    )
    if min(len(late_scores), len(on_time_scores)) >= 20:
        assert (
            np.searchsorted(on_time_scores, late_scores).mean() / len(on_time_scores)
            >= 0.7
        )


@pytest.mark.parametrize("query", [predictions.buyer_payment_segments])
def test_segments_are_compact_and_buyers_are_assigned_to_nearest_centroid(result, duck):
    profiles = duck.sql(f"""
        SELECT technical_buyer_code, count(*) AS cleared_items, avg(cleared_on - due_on) AS mean_delay,
            avg(initial_amount) AS mean_amount
        FROM ({INVOICE_ITEMS_SQL})
        WHERE technical_buyer_code IS NOT NULL AND initial_amount > 0 AND cleared_on - due_on IS NOT NULL GROUP BY ALL
    """).to_arrow_table()
    assert_same_table(result.drop_columns("segment"), profiles)
    labels = result["segment"].to_numpy()
    assert set(labels) <= {0, 1, 2, 3}
    if result.num_rows >= 40:
        features = np.column_stack(
            [
                result["mean_delay"],
                np.log(result["cleared_items"]),
                np.log(result["mean_amount"]),
            ]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        squared_distances = np.column_stack(
            [
                ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(4)
            ]
        )
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(features)), labels].sum()
            <= 0.6 * (features**2).sum()
        )


@pytest.mark.parametrize("query", [predictions.campaign_cost_forecast])
def test_forecast_outperforms_historical_mean_baseline(result, duck):
    costs = defaultdict(dict)
    for account, campaign, day, cost, *_ in duck.sql(CAMPAIGN_DAILY_SPEND).fetchall():
        costs[account, campaign][day] = cost
    forecast_dates = [date(2025, 3, day) for day in range(4, 11)]
    train_costs = {
        key: [
            float(cost) for day, cost in daily_costs.items() if day < forecast_dates[0]
        ]
        for key, daily_costs in costs.items()
    }
    expected = [
        (*key, day, costs[key].get(day))
        for key in train_costs
        if train_costs[key]
        for day in forecast_dates
    ]
    assert_same_rows(result.drop_columns("forecast_cost"), expected)
    assert all(0 <= cost < float("inf") for cost in result["forecast_cost"].to_pylist())

    eval_rows = result.drop_null().to_pylist()
    if len(eval_rows) >= 100:
        actual = np.array([float(row["actual_cost"]) for row in eval_rows])
        baseline = [
            np.mean(train_costs[row["account_id"], row["campaign_id"]])
            for row in eval_rows
        ]
        assert (
            abs(actual - [row["forecast_cost"] for row in eval_rows]).sum()
            < 0.8 * abs(actual - baseline).sum()
        )


@pytest.mark.parametrize("query", [predictions.report_recommendations])
def test_recommendations_are_unread_and_outperform_popularity_baseline(result, duck):
    train_reads = defaultdict(set)
    holdout_reads = defaultdict(set)
    readers_by_doc = defaultdict(set)
    reads_sql = f"FROM (SELECT email, doc_id, read_at FROM ({READERSHIP_UNIFIED})) WHERE COLUMNS(*) IS NOT NULL"
    for email, doc_id, read_at in duck.sql(reads_sql).fetchall():
        if read_at < datetime(2025, 10, 28):
            train_reads[email].add(doc_id)
            readers_by_doc[doc_id].add(email)
        else:
            holdout_reads[email].add(doc_id)
    recommendations = defaultdict(dict)
    for row in result.to_pylist():
        recommendations[row["email"]][row["doc_id"]] = row["place"]

    docs_by_popularity = sorted(
        readers_by_doc, key=lambda doc_id: (-len(readers_by_doc[doc_id]), doc_id)
    )
    model_hits = baseline_hits = 0
    assert result.num_rows == sum(len(recommendations[email]) for email in train_reads)
    for email, seen_docs in train_reads.items():
        baseline_docs = [
            doc_id
            for doc_id in docs_by_popularity[: len(seen_docs) + 10]
            if doc_id not in seen_docs
        ][:10]
        assert sorted(recommendations[email].values()) == list(
            range(1, len(baseline_docs) + 1)
        )
        assert all(
            doc_id in readers_by_doc and doc_id not in seen_docs
            for doc_id in recommendations[email]
        )
        model_hits += not holdout_reads[email].isdisjoint(recommendations[email])
        baseline_hits += not holdout_reads[email].isdisjoint(baseline_docs)
    assert model_hits > baseline_hits or len(train_reads) < 200
