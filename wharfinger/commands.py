"""CLI command handlers. Each handler's docstring is used as the command's help text.

Load commands return the number of failed files or requests left for a later run.
"""

from __future__ import annotations

import os
from argparse import Namespace
from datetime import UTC, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wharfinger import schemas
from wharfinger.feeds import ALL_FEEDS, TRANSACTION_FEED
from wharfinger.jobs import (
    ads,
    compaction,
    inspection,
    intake,
    readership,
    receivables,
    repair,
    reports,
    training,
)
from wharfinger.jobs.file_load import read_raw, delete_file_rows
from wharfinger.plans.ads import ad_metrics, latest_final_day
from wharfinger.plans.collections import invoice_items
from wharfinger.plans.pending import build_load_plan
from wharfinger.queries.catalog import all_queries
from wharfinger.run import Run
from wharfinger.sinks.ledger import file_ledger, find_obsolete_compactions
from wharfinger.sinks.warehouse import Warehouse
from wharfinger.sources.folders import LandingFolders
from wharfinger.sources.graphql import Endpoint
from wharfinger.sources.landing import LandingZone, LandingStream, LandingTable
from wharfinger.sources.report_api import (
    Fetcher,
    LiveResponseFetcher,
    SavedResponseFetcher,
)
from wharfinger.sources.tables import read_parquet_stream
from wharfinger.streaming.ads import LiveSpend
from wharfinger.streaming.commits import LogStream
from wharfinger.streaming.ingest import run_live

TOKEN_VARIABLE = "WHARFINGER_API_TOKEN"
KEY_VARIABLE = "WHARFINGER_API_KEY"

FEEDS_BY_TABLE = {feed.raw_table: feed for feed in ALL_FEEDS}


def run_readership(spark: SparkSession, options: Namespace) -> int:
    """Load the five readership feeds and rebuild their clean tables and the marts."""
    warehouse = _create_warehouse(spark, options)
    summary = readership.run_daily(
        warehouse,
        _create_landing(spark, options),
        Run(options.run_time),
        options.time_form,
    )
    readership.build_marts(warehouse)
    return summary.unreadable


def run_receivables(spark: SparkSession, options: Namespace) -> int:
    """Load the receivables extracts and update their log, current-state and history tables."""
    warehouse = _create_warehouse(spark, options)
    landing = _create_landing(spark, options)
    summaries = receivables.run_daily(
        warehouse, landing, Run(options.run_time), options.extracts, options.token
    )
    return sum(summary.unreadable for summary in summaries.values())


def backfill_receivables(spark: SparkSession, options: Namespace) -> int:
    """Backfill missed days of one extract, adding every intermediate version to its history."""
    warehouse = _create_warehouse(spark, options)
    landing = _create_landing(spark, options)
    extract = receivables.TRACKED_EXTRACTS[options.extract]
    tokens = receivables.day_tokens(options.first_day, options.last_day)
    return receivables.run_backfill(
        warehouse, landing, extract, Run(options.run_time), tokens
    ).unreadable


def correct_receivables(spark: SparkSession, options: Namespace) -> int:
    """Replace loaded extracts with corrected files of the same name and rebuild the receivables tables."""
    warehouse = _create_warehouse(spark, options)
    landing = _create_landing(spark, options)
    return receivables.run_corrections(
        warehouse, landing, Run(options.run_time)
    ).unreadable


def take_in_files(spark: SparkSession, options: Namespace) -> int:
    """Ingest pending files from all feeds into the raw tables and record the outcome of every landed file."""
    report_df = intake.take_in_everything(
        _create_warehouse(spark, options),
        _create_landing(spark, options),
        Run(options.run_time),
    )
    return report_df.filter("outcome = 'rejected'").count()


def withdraw(spark: SparkSession, options: Namespace) -> None:
    """Delete the given files' rows from a raw table. Other files from the same loads are unaffected."""
    delete_file_rows(
        _create_warehouse(spark, options),
        FEEDS_BY_TABLE[options.table],
        options.files,
        Run(options.run_time),
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact raw tables and print each table's data file count before and after."""
    feeds = [FEEDS_BY_TABLE[table] for table in options.tables]
    for table, counts in compaction.compact_raw(
        _create_warehouse(spark, options), feeds
    ).items():
        print(table, *counts)


def rebuild_history(spark: SparkSession, options: Namespace) -> None:
    """Rebuild an extract's history table from all of its stored extracts."""
    warehouse = _create_warehouse(spark, options)
    extract = receivables.TRACKED_EXTRACTS[options.extract]
    receivables.rebuild_history(warehouse, extract)
    warehouse.publish(extract.history_table)


def run_ads(spark: SparkSession, options: Namespace) -> int:
    """Load ad reports for the latest finalized day and rebuild the ad spend table."""
    return _count_failures(
        ads.run_daily(
            _create_warehouse(spark, options),
            *_get_accounts_and_fetcher(spark, options),
            Run(options.run_time),
        )
    )


def backfill_ads(spark: SparkSession, options: Namespace) -> int:
    """Backfill the raw table with ad reports for every missing day in a date range."""
    warehouse = _create_warehouse(spark, options)
    run = Run(options.run_time)
    return _count_failures(
        ads.load_days(
            warehouse,
            *_get_accounts_and_fetcher(spark, options),
            run,
            options.first_day,
            options.last_day,
        )
    )


def stream_files(spark: SparkSession, options: Namespace) -> None:
    """Load files that have landed since the last run and merge their rows into the live tables."""
    if options.landing_table:
        landing = LandingStream(
            read_parquet_stream(
                spark, options.landing_table, schemas.LANDED_FILES_SCHEMA
            ),
            LandingTable,
        )
    else:
        landing = LandingFolders(spark, dict(options.landing)).stream()
    run_live(
        _create_warehouse(spark, options),
        landing,
        ALL_FEEDS,
        partial(Run, options.run_time),
    )


def stream_ads(spark: SparkSession, options: Namespace) -> None:
    """Merge API responses saved since the last run into the live campaign spend table."""
    warehouse = _create_warehouse(spark, options)
    response_writes = warehouse.log(ads.RESPONSES_TABLE).writes()
    LiveSpend(warehouse).advance(
        LogStream(
            warehouse, ads.RESPONSES_TABLE, schemas.AD_RESPONSES_SCHEMA, response_writes
        )
    )


def check_files(spark: SparkSession, options: Namespace) -> None:
    """Dry run: write tables showing what the next run would load, reject, skip and deduplicate."""
    warehouse = _create_warehouse(spark, options)
    landing = _create_landing(spark, options)
    plan_df = build_load_plan(
        landing.listing(), ALL_FEEDS, file_ledger(warehouse).entries(), options.run_time
    )
    warehouse.table("file_load_plan").replace(plan_df)
    inspection.validate_files(warehouse, landing)
    inspection.quarantine_long_records(warehouse, landing)
    inspection.report_duplicates(warehouse, landing)
    inspection.check_keys(warehouse, landing)


def repair_table(spark: SparkSession, options: Namespace) -> None:
    """Write a copy of a raw table, excluding rows from loads that were never recorded in the ledger."""
    repair.quarantine_unlogged(
        _create_warehouse(spark, options), FEEDS_BY_TABLE[options.table]
    )


def report_collections(spark: SparkSession, options: Namespace) -> None:
    """Write the reports on balances, payments, promises to pay and collection actions."""
    reports.report_collections(
        _create_warehouse(spark, options), options.first_day, options.last_day
    )


def report_audience(spark: SparkSession, options: Namespace) -> None:
    """Write the reports on reach, sessions, readers and their firms."""
    reports.report_audience(_create_warehouse(spark, options))


def report_ads(spark: SparkSession, options: Namespace) -> None:
    """Write the reports on campaign spend, campaign settings and days not yet loaded."""
    reports.report_ads(
        _create_warehouse(spark, options), options.first_day, options.last_day
    )


def report_loads(spark: SparkSession, options: Namespace) -> None:
    """Write the reports on the completeness, timeliness and parse quality of loaded files."""
    reports.report_loads(
        _create_warehouse(spark, options), options.run_time.astimezone(UTC).date()
    )


def learn_payments(spark: SparkSession, options: Namespace) -> None:
    """Train the late-payment and buyer segmentation models on the stored invoice items."""
    warehouse = _create_warehouse(spark, options)
    items_df = invoice_items(read_raw(warehouse, TRANSACTION_FEED))
    training.train_late_payment(warehouse, items_df, options.cut_off)
    training.segment_buyers(warehouse, items_df)


def recommend_reports(spark: SparkSession, options: Namespace) -> None:
    """Recommend unread reports to each reader, based on the unified reads from the last readership run."""
    warehouse = _create_warehouse(spark, options)
    training.recommend_reports(
        warehouse, warehouse.table(readership.UNIFIED_TABLE).read(), options.cut_off
    )


def forecast_spend(spark: SparkSession, options: Namespace) -> None:
    """Forecast one week of spend per campaign from the saved API responses."""
    warehouse = _create_warehouse(spark, options)
    metrics_df = ad_metrics(
        warehouse.read_log(ads.RESPONSES_TABLE, schemas.AD_RESPONSES_SCHEMA),
        latest_final_day(options.run_time),
    )
    training.forecast_campaigns(
        warehouse, metrics_df, options.cut_off - timedelta(days=1)
    )


def list_obsolete(spark: SparkSession, options: Namespace) -> None:
    """Print the folders of superseded builds, which can be deleted."""
    warehouse = _create_warehouse(spark, options)
    compaction_folders = [
        folder
        for table in FEEDS_BY_TABLE
        for folder in find_obsolete_compactions(warehouse, table)
    ]
    for folder in warehouse.obsolete_folders() + compaction_folders:
        print(folder)


def run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of input tables and preview the result or write it to Parquet."""
    result_df = all_queries()[options.name](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(
        spark,
        options.warehouse,
        options.env,
        dict(options.inherit),
        options.view_database,
    )


def _create_landing(spark: SparkSession, options: Namespace) -> LandingZone:
    if options.landing_table:
        return LandingTable(
            spark.read.schema(schemas.LANDED_FILES_SCHEMA).parquet(
                options.landing_table
            )
        )
    return LandingFolders(spark, dict(options.landing))


def _get_accounts_and_fetcher(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, Fetcher]:
    if options.responses:
        responses_df = spark.read.schema(schemas.AD_RESPONSES_SCHEMA).parquet(
            options.responses
        )
        accounts_df = (
            spark.read.parquet(options.accounts) if options.accounts else responses_df
        )
        return accounts_df.select("account_id"), SavedResponseFetcher(responses_df)
    if not options.accounts or TOKEN_VARIABLE not in os.environ:
        raise SystemExit(
            f"--api-url needs --accounts, and the token in {TOKEN_VARIABLE}"
        )
    endpoint = Endpoint(
        options.api_url, os.environ[TOKEN_VARIABLE], os.environ.get(KEY_VARIABLE)
    )
    save_responses = partial(ads.save_responses, _create_warehouse(spark, options))
    return spark.read.parquet(options.accounts), LiveResponseFetcher(
        endpoint, account_column="api_id", keep=save_responses
    )


def _count_failures(outcome_counts: dict[str, int]) -> int:
    return sum(outcome_counts.values()) - outcome_counts.get("good", 0)
