"""Ad spend loads and reports that replay saved responses instead of calling the API."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wharfinger.jobs import ads as jobs
from wharfinger.plans import ad_reports, ads
from wharfinger.queries.common import (
    ADS_RUN_TIME,
    input_tables,
    create_scratch_warehouse,
)
from wharfinger.run import Run
from wharfinger.sinks.warehouse import PROD
from wharfinger.sources.report_api import SavedResponseFetcher, build_report_requests
from wharfinger.sources.tables import TableFolder

FIRST_DAY = date(2025, 2, 1)
FINAL_DAY = ads.latest_final_day(ADS_RUN_TIME)
BACKFILL_DAYS = (date(2025, 3, 6), date(2025, 3, 8))


def build_replay_api(tables: TableFolder) -> tuple[DataFrame, SavedResponseFetcher]:
    """Return the accounts with saved responses and a fetcher that replays those responses."""
    responses = tables.ad_responses()
    return responses.select("account_id"), SavedResponseFetcher(responses)


def final_metrics(tables: TableFolder) -> DataFrame:
    """Return the ad fact table rows without writing the table."""
    return ads.ad_metrics(tables.ad_responses(), FINAL_DAY)


def job_ads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest finalized day unless already loaded, and return the rebuilt ad spend table."""
    tables = input_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables, "date_ledger")
    jobs.run_daily(warehouse, *build_replay_api(tables), Run(ADS_RUN_TIME))
    return warehouse.table(jobs.AD_SPEND_TABLE).read()


def job_ads_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing data for a three-day range and return the appended rows."""
    tables = input_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables, "date_ledger")
    jobs.load_days(
        warehouse, *build_replay_api(tables), Run(ADS_RUN_TIME), *BACKFILL_DAYS
    )
    return ads.ad_spend(jobs.read_raw(warehouse))


def model_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all finalized days from scratch, then rebuild and publish the ad spend table."""
    tables = input_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables)
    jobs.load_days(
        warehouse, *build_replay_api(tables), Run(ADS_RUN_TIME), FIRST_DAY, FINAL_DAY
    )
    return jobs.build_ad_spend(warehouse)


def ads_report_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request each account's report for every day through the run date and return each request's outcome."""
    accounts, fetcher = build_replay_api(input_tables(spark, data_dir))
    return ads.summarize_responses(
        build_report_requests(accounts, FIRST_DAY, ADS_RUN_TIME.date()), fetcher
    )


def ad_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed fact table for all finalized days."""
    tables = input_tables(spark, data_dir)
    return jobs.build_ad_metrics(
        create_scratch_warehouse(tables), tables.ad_responses(), Run(ADS_RUN_TIME)
    )


def ad_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of ads, with their latest settings, totals and click rates."""
    tables = input_tables(spark, data_dir)
    return jobs.build_ad_performance(
        create_scratch_warehouse(tables), tables.ad_responses(), Run(ADS_RUN_TIME)
    )


def ads_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of finalized days not yet loaded for each account, to plan backfills."""
    tables = input_tables(spark, data_dir)
    return ad_reports.find_missing_days(
        tables.ad_responses(), tables.date_ledger(), PROD, FIRST_DAY, FINAL_DAY
    )


def ads_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare provisional and final metrics to show whether the two-day lag is needed."""
    return ad_reports.restatements(input_tables(spark, data_dir).ad_responses())


def campaign_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend, click rate and cost per conversion by campaign, channel and account."""
    return ad_reports.rollup_metrics(final_metrics(input_tables(spark, data_dir)))


def campaign_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's daily, rolling seven-day and cumulative spend, plus its spend while paused."""
    return ad_reports.running_spend(final_metrics(input_tables(spark, data_dir)))


def campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of campaign settings."""
    return ad_reports.settings_history(input_tables(spark, data_dir).ad_responses())
