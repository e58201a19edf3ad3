"""Jobs that build report tables from the warehouse data written by the daily jobs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from wharfinger.feeds import (
    ACTION_FEED,
    ALL_FEEDS,
    FEED_A,
    FEED_C,
    KPI_FEED,
    READERSHIP_FEEDS,
    TRANSACTION_FEED,
)
from wharfinger.feeds.receivables import EXTRACTION_DATE_COL, ITEM_KEY_COL, UNIT_COL
from wharfinger.jobs.ads import RESPONSES_TABLE
from wharfinger.jobs.file_load import read_raw
from wharfinger.jobs.readership import UNIFIED_TABLE, build_reach_sketches
from wharfinger.plans import (
    ad_reports,
    ads,
    audience,
    changes,
    collections,
    load_audits,
)
from wharfinger.plans.readership import MODELS, READ_KEY_A
from wharfinger.plans.receivables import (
    ACTIONS,
    TRANSACTIONS,
    find_hot_entities,
    filter_valid_times,
    latest_in_scope,
)
from wharfinger.schemas import AD_RESPONSES_SCHEMA
from wharfinger.session import checkpoint, run_concurrently
from wharfinger.sinks.ledger import date_ledger, file_ledger
from wharfinger.sinks.warehouse import Warehouse


def report_collections(
    warehouse: Warehouse, start_date: date, end_date: date
) -> dict[str, DataFrame]:
    """Write reports on receivables aging as of ``end_date``, balance changes since ``start_date`` and collection outcomes."""
    raw_items = read_raw(warehouse, TRANSACTION_FEED)
    raw_actions = read_raw(warehouse, ACTION_FEED)
    history = warehouse.table(TRANSACTIONS.history_table).read(
        TRANSACTIONS.history_schema
    )
    items = checkpoint(collections.invoice_items(raw_items))
    hot_entities = find_hot_entities(history, TRANSACTIONS)
    reports = {
        "receivables_aging": collections.aging(items, end_date),
        "aging_roll_rates": collections.roll_rates(history, start_date, end_date),
        "open_balance_daily": collections.daily_open_balances(
            history, start_date, end_date
        ),
        "balance_movements": collections.balance_movements(history, hot_entities),
        "payment_promises": collections.payment_promises(raw_items, end_date),
        "payment_delay_quantiles": collections.delay_quantiles(items),
        "vanished_items": collections.find_stale_open_items(raw_items),
        "transactions_with_kpi": collections.versions_with_ratings(
            history, read_raw(warehouse, KPI_FEED)
        ),
        "transaction_field_changes": changes.field_changes(
            history, TRANSACTIONS, hot_entities
        ),
        "action_follow_up": collections.action_follow_up(
            latest_in_scope(raw_actions, ACTIONS), items
        ),
        "action_state_transitions": changes.state_transitions(raw_actions),
    }
    return _write(warehouse, reports)


def report_audience(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the audience reports from the unified reads of the latest readership run."""
    reads = warehouse.table(UNIFIED_TABLE).read()
    feeds = [feed.target for feed in READERSHIP_FEEDS]
    reports = {
        "document_daily_reads": audience.daily_reads(reads),
        "document_reach": audience.estimate_reach(
            build_reach_sketches(warehouse, reads)
        ),
        "analyst_top_reports": audience.top_reports(reads),
        "reader_sessions": audience.sessionize(reads, feeds),
        "feed_overlap": audience.audience_overlap(reads, feeds),
        "reader_identities": audience.resolve_identities(reads),
        "firm_name_matches": audience.fuzzy_match_firm_names(reads),
        "firm_ultimate_parent": audience.resolve_ultimate_parents(
            read_raw(warehouse, FEED_C)
        ),
    }
    return _write(warehouse, reports)


def report_ads(
    warehouse: Warehouse, start_date: date, end_date: date
) -> dict[str, DataFrame]:
    """Write reports on campaign spend up to ``end_date``, campaign changes and missing dates since ``start_date``."""
    responses = warehouse.read_log(RESPONSES_TABLE, AD_RESPONSES_SCHEMA)
    ledger = date_ledger(warehouse).entries()
    metrics = checkpoint(ads.ad_metrics(responses, end_date))
    reports = {
        "campaign_rollup": ad_reports.rollup_metrics(metrics),
        "campaign_daily_spend": ad_reports.running_spend(metrics),
        "ad_performance": ad_reports.ad_performance(responses, end_date),
        "campaign_history": ad_reports.settings_history(responses),
        "ads_restatements": ad_reports.restatements(responses),
        "ads_missing_days": ad_reports.find_missing_days(
            responses, ledger, warehouse.env, start_date, end_date
        ),
    }
    return _write(warehouse, reports)


def report_loads(warehouse: Warehouse, end_date: date) -> dict[str, DataFrame]:
    """Write audit reports on the completeness, timeliness and validity of files loaded up to ``end_date``."""
    read_feed = partial(read_raw, warehouse)
    items = filter_valid_times(read_feed(TRANSACTION_FEED))
    reports = {
        "ledger_reconciliation": load_audits.reconcile_loads(
            read_feed, ALL_FEEDS, file_ledger(warehouse).entries()
        ),
        "extract_gaps": load_audits.find_delivery_gaps(
            items, UNIT_COL, EXTRACTION_DATE_COL, end_date
        ),
        "extract_volumes": load_audits.delivery_volumes(
            items, UNIT_COL, EXTRACTION_DATE_COL, ITEM_KEY_COL
        ),
        "late_reads": load_audits.load_lags(read_feed, MODELS),
        "time_parse_audit": load_audits.profile_time_formats(read_feed, MODELS),
        "redelivery_changes": load_audits.find_redeliveries(
            read_feed(FEED_A), FEED_A, READ_KEY_A
        ),
    }
    return _write(warehouse, reports)


def _write(
    warehouse: Warehouse, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    steps = (partial(warehouse.table(name).replace, df) for name, df in reports.items())
    return dict(zip(reports, run_concurrently(warehouse.spark, steps)))
