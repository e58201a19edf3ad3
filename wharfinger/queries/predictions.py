"""Queries that train ML models on the earlier part of the stored data and score the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wharfinger.jobs import training
from wharfinger.queries.ads import final_metrics
from wharfinger.queries.common import input_tables, create_scratch_warehouse
from wharfinger.queries.readership import build_combined_reads
from wharfinger.queries.receivables import get_current_invoice_items

PAYMENTS_CUT_OFF = date(2025, 10, 21)
READS_CUT_OFF = date(2025, 10, 28)
LAST_KNOWN_AD_DAY = date(2025, 3, 3)


def late_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late payment probability for each invoice not cleared before the cutoff date."""
    tables = input_tables(spark, data_dir)
    return training.train_late_payment(
        create_scratch_warehouse(tables),
        get_current_invoice_items(tables),
        PAYMENTS_CUT_OFF,
    )


def buyer_payment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into four segments by payment delay, frequency and amount."""
    tables = input_tables(spark, data_dir)
    return training.segment_buyers(
        create_scratch_warehouse(tables), get_current_invoice_items(tables)
    )


def campaign_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-week cost forecast for each campaign alongside the actual cost."""
    tables = input_tables(spark, data_dir)
    forecasts_df = training.forecast_campaigns(
        create_scratch_warehouse(tables), final_metrics(tables), LAST_KNOWN_AD_DAY
    )
    return forecasts_df.drop("mean_cost")


def report_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unread reports for each reader, ranked best first."""
    tables = input_tables(spark, data_dir)
    return training.recommend_reports(
        create_scratch_warehouse(tables), build_combined_reads(tables), READS_CUT_OFF
    )
