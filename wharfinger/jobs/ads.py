"""Ads jobs: load ad reports for finalized days, exactly once per account and day."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from wharfinger.plans import ad_reports, ads
from wharfinger.run import Run, new_id
from wharfinger.session import checkpoint, run_concurrently
from wharfinger.sinks.ledger import date_ledger, filter_unlogged
from wharfinger.sinks.warehouse import Warehouse
from wharfinger.sources.report_api import REQUEST_KEY, Fetcher, build_report_requests

logger = logging.getLogger(__name__)

RAW_TABLE = "raw_ad_spend"
AD_SPEND_TABLE = "ad_spend"
RESPONSES_TABLE = "ad_responses"
FAILED_REQUESTS_TABLE = "failed_requests"


def run_daily(
    warehouse: Warehouse, accounts_df: DataFrame, fetcher: Fetcher, run: Run
) -> dict[str, int]:
    """Load the latest finalized day, then rebuild and publish the ad spend table."""
    report_date = ads.latest_final_day(run.at)
    outcome_counts = load_days(
        warehouse, accounts_df, fetcher, run, report_date, report_date
    )
    build_ad_spend(warehouse)
    return outcome_counts


def load_days(
    warehouse: Warehouse,
    accounts_df: DataFrame,
    fetcher: Fetcher,
    run: Run,
    start_date: date,
    end_date: date,
) -> dict[str, int]:
    """Append a date range's account-days that are not yet in the ledger to the raw table. Return counts by outcome.

    Only successful responses, including empty ones, are committed to the ledger. Failed requests go to
    the ``failed_requests`` log and are retried by the next run that covers their date.
    """
    ledger = date_ledger(warehouse)
    requests_df = filter_unlogged(
        build_report_requests(accounts_df, start_date, end_date),
        ledger.entries(),
        REQUEST_KEY,
    )
    responses_df = checkpoint(ads.fetch_responses(requests_df, fetcher))
    outcome_counts = dict(responses_df.groupBy("outcome").count().collect())
    successful_df = responses_df.filter("outcome = 'good'")
    failed_df = responses_df.filter("outcome != 'good'")

    # Rebalance to avoid skew: a large account would otherwise be written by a single task.
    tables = (
        {RAW_TABLE: ads.to_raw_rows(successful_df).hint("rebalance")}
        if "good" in outcome_counts
        else {}
    )
    if outcome_counts.keys() - {"good"}:
        logger.warning(
            "batch %s leaves failed requests unlogged: %s", run.batch_id, outcome_counts
        )
        tables[FAILED_REQUESTS_TABLE] = failed_df.drop("campaigns").hint("rebalance")
    load = ledger.begin(run)
    run_concurrently(
        warehouse.spark,
        (partial(load.append, table, df) for table, df in tables.items()),
    )
    if "good" in outcome_counts:
        load.commit(successful_df)
    logger.info(
        "batch %s loaded %d account-days", run.batch_id, outcome_counts.get("good", 0)
    )
    return outcome_counts


def save_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Append live API responses to the ``ad_responses`` log for use by reports and the spend stream."""
    return warehouse.log(RESPONSES_TABLE).append(responses, new_id())


def read_raw(warehouse: Warehouse) -> DataFrame:
    """Read the raw table's rows from all committed loads."""
    return date_ledger(warehouse).raw(RAW_TABLE).read(ads.RAW_SCHEMA)


def build_ad_spend(warehouse: Warehouse) -> DataFrame:
    """Rebuild the ad spend table from the raw table and publish it."""
    spend_df = warehouse.table(AD_SPEND_TABLE).replace(
        ads.ad_spend(read_raw(warehouse))
    )
    warehouse.publish(AD_SPEND_TABLE)
    return spend_df


def build_ad_metrics(warehouse: Warehouse, responses: DataFrame, run: Run) -> DataFrame:
    """Rebuild the typed fact table for all finalized days, partitioned by ``snapshot_date``."""
    metrics_df = ads.ad_metrics(responses, ads.latest_final_day(run.at))
    return warehouse.table("ad_metrics").replace(
        metrics_df, partition_by=["snapshot_date"]
    )


def build_ad_performance(
    warehouse: Warehouse, responses: DataFrame, run: Run
) -> DataFrame:
    """Rebuild the ad performance table with each ad's latest settings and totals across all finalized days."""
    return warehouse.table("ad_performance").replace(
        ad_reports.ad_performance(responses, ads.latest_final_day(run.at))
    )
