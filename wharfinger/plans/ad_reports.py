"""Reports on ad spend and load completeness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.operators.dedup import first_per_key
from wharfinger.operators.history import spells
from wharfinger.plans import ads
from wharfinger.sinks.ledger import filter_unlogged
from wharfinger.sources.report_api import REQUEST_KEY, build_report_requests

CAMPAIGN_KEY = ["account_id", "campaign_id"]

_MONEY_TYPE = "decimal(28,6)"
_RESPONSE_COLUMNS = (*REQUEST_KEY, "is_final", "fetched_at", "response_id")
_CAMPAIGN_SETTINGS = (
    "campaign_name",
    "campaign_status",
    "campaign_channel",
    "campaign_currency",
    "campaign_end_date",
)
_AD_SETTINGS = (
    "campaign_id",
    "campaign_currency",
    "ad_name",
    "ad_created_date",
    "ad_updated_date",
    "ad_status",
)


def _sum_or_zero(metric: str | Column) -> Column:
    return F.coalesce(F.sum(metric), F.lit(0))


def _metric_totals() -> list[Column]:
    return [
        _sum_or_zero(name).cast(_MONEY_TYPE if name == "cost" else "long").alias(name)
        for name in ads.METRIC_TYPES
    ]


def rollup_metrics(metrics: DataFrame) -> DataFrame:
    """Roll up totals and rates by campaign, channel and account. Currencies are never added together."""
    keys = ["account_id", "campaign_currency", "campaign_channel", "campaign_id"]
    level = (
        F.when(F.grouping("campaign_channel") == 1, "account")
        .when(F.grouping("campaign_id") == 1, "channel")
        .otherwise("campaign")
    )
    return (
        metrics.groupingSets([keys, keys[:3], keys[:2]], *keys)
        .agg(level.alias("level"), *_metric_totals())
        .select(
            "level",
            *keys,
            *ads.METRIC_TYPES,
            F.try_divide("clicks", "impressions").alias("click_rate"),
            F.try_divide(F.col("cost").cast("double"), "conversions").alias(
                "cost_per_conversion"
            ),
        )
    )


def ad_performance(responses: DataFrame, last_day: date) -> DataFrame:
    """Return the latest settings, date range and metric totals per account and ad, up to ``last_day``.

    Uses each day's latest response, if valid. Duplicate ads within a response keep their first
    occurrence. Reports list active ads only, so an ad ``is_active`` if it appears in the most recent
    response used for its account. Ad rows are combined only through aggregations.
    """
    latest = ads.latest_responses(
        responses.filter(F.col("snapshot_date") <= last_day), _AD_SETTINGS
    )
    newest_day = F.max("snapshot_date").over(Window.partitionBy("account_id"))
    listings_sql = """flatten(array_compact(transform(campaigns, campaign -> transform(
        flatten(array_compact(campaign.adgroups.ads)),
        ad -> struct(ad, campaign.eid AS campaign_id, campaign.currency AS campaign_currency)))))"""
    exploded_ads = (
        latest.filter("campaigns IS NOT NULL")
        .withColumn("newest_day", newest_day)
        .selectExpr(
            *REQUEST_KEY,
            "newest_day",
            f"posexplode({listings_sql}) AS (place, listing)",
        )
        .selectExpr(*REQUEST_KEY, "newest_day", "place", "listing.*")
        .filter("ad.eid IS NOT NULL")
    )
    settings = [
        f"ad.{ads.AD_FIELDS[name]} AS {name}" if name in ads.AD_FIELDS else name
        for name in _AD_SETTINGS
    ]
    first_occurrence = F.expr(
        f"min_by(struct(struct({', '.join(settings)}) AS settings, ad.metrics.byDate AS entries), place)"
    )
    daily_ads = exploded_ads.groupBy(
        *REQUEST_KEY, "newest_day", F.col("ad.eid").alias("ad_id")
    ).agg(first_occurrence.alias("first"))
    return (
        daily_ads.select(
            *REQUEST_KEY,
            "newest_day",
            "ad_id",
            "first.settings",
            F.inline_outer("first.entries"),
        )
        .groupBy("account_id", "ad_id", "newest_day")
        .agg(
            F.max_by("settings", "snapshot_date").alias("settings"),
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            *_metric_totals(),
        )
        .selectExpr(
            *(
                "account_id",
                "ad_id",
                "settings.*",
                "first_day",
                "last_day",
                "last_day = newest_day AS is_active",
            ),
            *ads.METRIC_TYPES,
            "try_divide(clicks, impressions) AS click_rate",
        )
    )


def daily_costs(metrics: DataFrame) -> DataFrame:
    """Return ``status``, ``cost`` and ``paused_cost`` (incurred while paused) per campaign and reported day."""
    return (
        metrics.filter("campaign_id IS NOT NULL")
        .groupBy(*CAMPAIGN_KEY, "snapshot_date")
        .agg(
            F.max("campaign_status").alias("status"),
            _sum_or_zero("cost").alias("cost"),
            _sum_or_zero(
                F.when(F.col("campaign_status") == "paused", F.col("cost"))
            ).alias("paused_cost"),
        )
    )


def running_spend(metrics: DataFrame) -> DataFrame:
    """Return each campaign's daily cost, rolling cost over seven calendar days and cumulative cost."""
    cumulative_window = Window.partitionBy(CAMPAIGN_KEY).orderBy("day_number")
    rolling_window = cumulative_window.rangeBetween(-6, 0)
    return (
        daily_costs(metrics)
        .withColumn("day_number", F.unix_date("snapshot_date"))
        .select(
            *CAMPAIGN_KEY,
            "snapshot_date",
            "cost",
            F.sum("cost").over(rolling_window).cast(_MONEY_TYPE).alias("cost_7d"),
            F.count("*").over(rolling_window).alias("days_7d"),
            F.sum("cost")
            .over(cumulative_window)
            .cast(_MONEY_TYPE)
            .alias("cost_to_date"),
            F.sum("paused_cost")
            .over(cumulative_window)
            .cast(_MONEY_TYPE)
            .alias("paused_cost_to_date"),
        )
    )


def settings_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of campaign settings. Duplicate ids in a response keep their first occurrence."""
    columns = ("campaign_id", *_CAMPAIGN_SETTINGS)
    campaigns = (
        ads.explode_campaigns(ads.latest_responses(responses, columns))
        .select(*REQUEST_KEY, "place", *ads.campaign_columns(columns))
        .filter("campaign_id IS NOT NULL")
    )
    daily_settings = first_per_key(campaigns, [*REQUEST_KEY, "campaign_id"], ["place"])
    versions = spells(
        daily_settings, CAMPAIGN_KEY, "snapshot_date", F.struct(*_CAMPAIGN_SETTINGS)
    )
    return versions.select(*CAMPAIGN_KEY, "valid_from", "valid_to", *_CAMPAIGN_SETTINGS)


def latest_valid_reports(reports: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest valid parsed response per account, day and ``extra_keys``, with ``is_final`` added."""
    reports = reports.withColumn("is_final", ads.is_final())
    valid_first = [F.col("campaigns").isNull(), *ads.newest_first()]
    return first_per_key(reports, [*REQUEST_KEY, *extra_keys], valid_first).filter(
        "campaigns IS NOT NULL"
    )


def _explode_report_metrics(reports: DataFrame) -> DataFrame:
    """Explode to one row per metrics entry with its ``campaign_id``, keeping a row for empty reports and campaigns."""
    entries = F.flatten(
        F.array_compact(ads.ads_of(F.col("campaign"))["metrics"]["byDate"])
    )
    return (
        reports.withColumn("campaign", F.explode_outer("campaigns"))
        .select(
            *_RESPONSE_COLUMNS,
            F.col("campaign.eid").alias("campaign_id"),
            entries.alias("entries"),
        )
        .select(*_RESPONSE_COLUMNS, "campaign_id", F.inline_outer("entries"))
    )


def campaign_totals(reports: DataFrame) -> DataFrame:
    """Sum the metrics per report and campaign. A report without campaigns keeps one row with a null id."""
    return (
        _explode_report_metrics(reports)
        .groupBy(*_RESPONSE_COLUMNS, "campaign_id")
        .agg(*_metric_totals())
    )


def restatements(responses: DataFrame) -> DataFrame:
    """Compare provisional and final metrics for the account-days that have valid responses of both kinds."""
    stage_conditions = {"provisional": ~F.col("is_final"), "final": F.col("is_final")}
    totals = [
        _sum_or_zero(F.when(condition, F.col(metric))).alias(f"{stage}_{metric}")
        for metric in ("clicks", "cost")
        for stage, condition in stage_conditions.items()
    ]
    return (
        _explode_report_metrics(
            latest_valid_reports(ads.parse_reports(responses, ()), "is_final")
        )
        .groupBy(REQUEST_KEY)
        .agg(*totals, (F.min("is_final") != F.max("is_final")).alias("has_both"))
        .filter("has_both")
        .withColumn(
            "cost_change", F.expr("final_cost - provisional_cost").cast(_MONEY_TYPE)
        )
        .drop("has_both")
    )


def find_missing_days(
    responses: DataFrame, ledger: DataFrame, env: str, first_day: date, last_day: date
) -> DataFrame:
    """Find each account's ranges of consecutive days not loaded in ``env``, with loadable and failed day counts."""
    accounts = responses.select("account_id").union(ledger.select("account_id"))
    loaded = ledger.filter(F.col("env") == env)
    missing = filter_unlogged(
        build_report_requests(accounts, first_day, last_day), loaded, REQUEST_KEY
    )
    unloaded = filter_unlogged(
        responses.filter(F.col("snapshot_date").between(first_day, last_day)),
        loaded,
        REQUEST_KEY,
    )
    response_validity = ads.latest_responses(unloaded, ()).select(
        *REQUEST_KEY, F.col("campaigns").isNotNull().alias("good")
    )
    row_number = F.row_number().over(
        Window.partitionBy("account_id").orderBy("snapshot_date")
    )
    return (
        missing.join(response_validity, REQUEST_KEY, "left")
        .withColumn("gap", F.unix_date("snapshot_date") - row_number)
        .groupBy("account_id", "gap")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            F.count("*").alias("day_count"),
            F.count_if("good").alias("loadable_days"),
            F.count_if(~F.col("good")).alias("failed_days"),
        )
        .drop("gap")
    )
