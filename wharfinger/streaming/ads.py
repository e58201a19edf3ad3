"""Incrementally update daily campaign spend from a stream of API responses."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharfinger.plans import ad_reports, ads
from wharfinger.schemas import AD_RESPONSES_SCHEMA
from wharfinger.session import cached, run_concurrently
from wharfinger.sinks.warehouse import Warehouse
from wharfinger.sources.report_api import REQUEST_KEY
from wharfinger.streaming.batches import Stream, drain, parts_of, upsert, week_part

_SPEND_TABLE = "live_campaign_spend"
_QUARANTINE_TABLE = "live_bad_responses"

_SPEND_SCHEMA = """account_id long, snapshot_date date, campaign_id string, impressions long, clicks long,
    cost decimal(28,6), conversions long, is_final boolean"""


@dataclass(frozen=True)
class LiveSpend:
    """Maintains daily campaign spend from the latest valid responses. Final metrics replace provisional ones."""

    warehouse: Warehouse

    def advance(self, response_stream: Stream) -> None:
        """Process all new responses in the stream."""
        drain(self.warehouse, _SPEND_TABLE, response_stream, self.apply)

    def apply(self, responses: DataFrame, tag: str) -> None:
        """Upsert one micro-batch and quarantine its invalid responses. Idempotent for the same ``tag``."""
        is_invalid = F.col("campaigns").isNull()
        parsed = ads.parse_reports(responses, ()).withColumn(
            "body", F.when(is_invalid, F.col("body"))
        )
        with cached(parsed) as reports:
            totals = ad_reports.campaign_totals(
                ad_reports.latest_valid_reports(reports)
            )
            week = week_part(F.col("snapshot_date"))
            partitions = parts_of(reports.filter(~is_invalid), week)
            invalid_responses = (
                reports.filter(is_invalid)
                .select(AD_RESPONSES_SCHEMA.names)
                .hint("rebalance")
            )
            writes = [
                partial(
                    upsert,
                    self.warehouse.partitioned(_SPEND_TABLE),
                    totals,
                    week,
                    partitions,
                    _get_latest_response_rows,
                ),
                partial(
                    self.warehouse.log(_QUARANTINE_TABLE).append, invalid_responses, tag
                ),
            ]
            run_concurrently(self.warehouse.spark, writes)

    def spend(self) -> DataFrame:
        """Return current spend, with one row per account, day and campaign."""
        return (
            self.warehouse.partitioned(_SPEND_TABLE)
            .read(StructType.fromDDL(_SPEND_SCHEMA))
            .filter("campaign_id IS NOT NULL")
        )

    def quarantined(self) -> DataFrame:
        """Return the invalid responses, which were not applied to the spend table."""
        return self.warehouse.log(_QUARANTINE_TABLE).read(AD_RESPONSES_SCHEMA)


def _get_latest_response_rows(totals: DataFrame) -> DataFrame:
    """Return the distinct rows of the latest response per account and day, dropping campaigns it no longer lists."""
    rank = F.rank().over(Window.partitionBy(REQUEST_KEY).orderBy(*ads.newest_first()))
    return totals.withColumn("place", rank).filter("place = 1").drop("place").distinct()
