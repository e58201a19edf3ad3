"""Ad load steps, each run in isolation over all saved responses to debug missing days or rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfinger.jobs import ads as jobs
from wharfinger.plans import ads
from wharfinger.queries.ads import FINAL_DAY, FIRST_DAY, build_replay_api
from wharfinger.queries.common import (
    ADS_RUN_TIME,
    input_tables,
    create_scratch_warehouse,
)
from wharfinger.run import Run
from wharfinger.sinks.ledger import date_ledger, filter_unlogged
from wharfinger.sinks.warehouse import PROD
from wharfinger.sources.report_api import REQUEST_KEY, build_report_requests


def _latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.latest_responses(input_tables(spark, data_dir).ad_responses())


def final_day_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily run's one-day request window for each account."""
    accounts, _ = build_replay_api(input_tables(spark, data_dir))
    return build_report_requests(accounts, FINAL_DAY, FINAL_DAY)


def all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-day request window for each account and finalized day."""
    accounts, _ = build_replay_api(input_tables(spark, data_dir))
    return build_report_requests(accounts, FIRST_DAY, FINAL_DAY)


def unlogged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests for finalized days that are not in the production ledger."""
    loaded_days = (
        input_tables(spark, data_dir).date_ledger().filter(F.col("env") == PROD)
    )
    return filter_unlogged(all_requests(spark, data_dir), loaded_days, REQUEST_KEY)


def reported_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all campaigns in valid responses, including those without ad groups."""
    return ads.explode_campaigns(_latest_responses(spark, data_dir)).select(
        *REQUEST_KEY, *ads.campaign_columns(ads.FLAT_COLUMNS)
    )


def reported_ad_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad group with its campaign fields and ad count."""
    ad_groups = ads.explode_ad_groups(
        ads.explode_campaigns(_latest_responses(spark, data_dir))
    )
    return ad_groups.withColumn("ads", F.zeroifnull(F.array_size("ads")))


def reported_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exploded report rows, flagging whether each comes from a metric entry or an empty array."""
    entries = ads.explode_ad_metrics(
        ads.explode_ad_groups(ads.explode_campaigns(_latest_responses(spark, data_dir)))
    )
    return entries.selectExpr(
        *REQUEST_KEY, "campaign_id", "ad.eid AS ad_id", "entry IS NOT NULL AS has_entry"
    )


def flat_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into rows with typed metrics and the requested date."""
    return ads.flatten(_latest_responses(spark, data_dir))


def reports_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened rows in raw table format, with numbers and dates as strings."""
    return ads.to_raw_rows(_latest_responses(spark, data_dir))


def date_ledger_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all missing finalized days and return the existing and new production ledger entries."""
    tables = input_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables, "date_ledger")
    jobs.load_days(
        warehouse, *build_replay_api(tables), Run(ADS_RUN_TIME), FIRST_DAY, FINAL_DAY
    )
    return date_ledger(warehouse).entries().drop("batch_id")
