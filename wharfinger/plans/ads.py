"""Parse and flatten nested ad reports.

A response is *valid* if its status is 200 and its body is complete JSON with a list of campaigns. The
latest response for an account and day is used, whether valid or not. Bodies are parsed before deduplication,
and only for the fields each plan needs, so the large raw text is not shuffled. Arrays are extracted from
their parent struct before being exploded; otherwise each output row might carry a copy of the whole array.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wharfinger.operators.dedup import first_per_key
from wharfinger.schemas import LOAD_TIMESTAMP_COLUMN
from wharfinger.sources.report_api import REQUEST_KEY, Fetcher

# The vendor keeps restating a day's metrics until this many days after the day starts.
DAYS_UNTIL_FINAL = 2

# Map flattened column names to their source fields in the report.
CAMPAIGN_FIELDS = {
    "campaign_id": "eid",
    "campaign_name": "name",
    "campaign_created_date": "createdDate",
    "campaign_start_date": "startDate",
    "campaign_end_date": "endDate",
    "campaign_status": "status",
    "campaign_updated_date": "updatedDate",
    "campaign_channel": "channel",
    "campaign_currency": "currency",
}
AD_FIELDS = {
    "ad_id": "eid",
    "ad_name": "name",
    "ad_destination_url": "destinationURL",
    "ad_created_date": "createdDate",
    "ad_updated_date": "updatedDate",
    "ad_status": "status",
    "campaign_type": "campaignType",
}
METRIC_TYPES = {
    "impressions": "long",
    "clicks": "long",
    "cost": "decimal(18,6)",
    "conversions": "long",
}

FLAT_COLUMNS = (*CAMPAIGN_FIELDS, *AD_FIELDS, *METRIC_TYPES)

RAW_SCHEMA = StructType(
    [StructField("account_id", LongType())]
    + [
        StructField(name, StringType())
        for name in ("snapshot_date", *FLAT_COLUMNS, LOAD_TIMESTAMP_COLUMN, "batch_id")
    ]
)

_FACT_COLUMNS = (
    "campaign_id",
    "campaign_status",
    "campaign_channel",
    "campaign_currency",
    "ad_id",
    "campaign_type",
    *METRIC_TYPES,
)


def latest_final_day(run_time: datetime) -> date:
    """Return the latest day whose metrics are final at ``run_time``."""
    return run_time.astimezone(UTC).date() - timedelta(days=DAYS_UNTIL_FINAL)


def is_final() -> Column:
    """Return whether a response was fetched after its day's metrics became final, at midnight UTC."""
    return (
        F.unix_seconds("fetched_at")
        >= (F.unix_date("snapshot_date").cast("long") + DAYS_UNTIL_FINAL) * 86400
    )


def newest_first() -> list[Column]:
    """Return the sort order that puts the latest response for an account and day first."""
    return [F.desc("fetched_at"), F.desc("response_id")]


def parse_reports(
    responses: DataFrame, columns: Collection[str] = FLAT_COLUMNS
) -> DataFrame:
    """Parse each response body into a ``campaigns`` array, which is null for invalid responses.

    The schema is pruned to the ids, the metrics and the source fields of the flattened ``columns``.
    """

    def build_fields_ddl(fields: dict[str, str]) -> str:
        return ", ".join(
            f"{field}: string"
            for name, field in fields.items()
            if name in columns or field == "eid"
        )

    def build_campaigns_ddl(count_type: str) -> str:
        metrics_ddl = ", ".join(
            f"{name}: {count_type if dtype == 'long' else dtype}"
            for name, dtype in METRIC_TYPES.items()
        )
        ad_ddl = f"struct<{build_fields_ddl(AD_FIELDS)}, metrics: struct<byDate: array<struct<{metrics_ddl}>>>>"
        return f"array<struct<{build_fields_ddl(CAMPAIGN_FIELDS)}, adgroups: array<struct<ads: array<{ad_ddl}>>>>>"

    # A count may be written as 5.0 or 5e0, which the parser accepts only for a decimal.
    data_ddl = f"struct<advertisable: struct<byEID: struct<campaigns: {build_campaigns_ddl('decimal(19,0)')}>>>"

    # The parser ignores trailing content after a complete value. To detect it, wrap the body in an array whose
    # second element is the body's hash, which the body cannot forge. Trailing text corrupts or shifts that element.
    envelope = F.expr(
        """concat('{"pair":[', if(status_code = 200, body, NULL), ',{"seal":', xxhash64(body), '}]}')"""
    )
    parsed = F.from_json(
        envelope,
        f"pair array<struct<data: {data_ddl}, seal: long>>",
        {"allowSingleQuotes": "false"},
    )
    report_sql = (
        "if(get(parsed.pair, 1).seal = xxhash64(body), get(parsed.pair, 0), NULL)"
    )
    return (
        responses.withColumn("parsed", parsed)
        .withColumn(
            "campaigns",
            F.expr(
                f"try_cast({report_sql}.data.advertisable.byEID.campaigns AS {build_campaigns_ddl('long')})"
            ),
        )
        .drop("parsed")
    )


def latest_responses(
    responses: DataFrame, columns: Collection[str] = FLAT_COLUMNS
) -> DataFrame:
    """Return the latest parsed response per account and day, even if it failed and an earlier one is valid."""
    return first_per_key(
        parse_reports(responses, columns).drop("body"), REQUEST_KEY, newest_first()
    )


def campaign_columns(columns: Collection[str]) -> list[Column]:
    """Return the ``campaign`` struct fields requested in ``columns``, aliased to their flattened names."""
    return [
        F.expr(f"campaign.{field} AS {name}")
        for name, field in CAMPAIGN_FIELDS.items()
        if name in columns
    ]


def explode_campaigns(reports: DataFrame) -> DataFrame:
    """Explode valid reports to one row per ``campaign``, with its array index as ``place``."""
    return reports.select(
        *REQUEST_KEY, F.posexplode("campaigns").alias("place", "campaign")
    )


def explode_ad_groups(
    campaigns: DataFrame, columns: Collection[str] = FLAT_COLUMNS
) -> DataFrame:
    """Explode to one row per ad group, with its campaign columns and ``ads``. Campaigns without groups are dropped."""
    ad_arrays = campaigns.select(
        *REQUEST_KEY, *campaign_columns(columns), "campaign.adgroups.ads"
    )
    return ad_arrays.withColumn("ads", F.explode("ads"))


def explode_ad_metrics(ad_groups: DataFrame) -> DataFrame:
    """Explode to one row per ``ad`` and metrics ``entry``. An empty array yields one row with null nested values."""
    ads = ad_groups.withColumn("ad", F.explode_outer("ads")).drop("ads")
    metric_arrays = ads.withColumns(
        {"entry": F.col("ad.metrics.byDate"), "ad": F.col("ad").dropFields("metrics")}
    )
    return metric_arrays.withColumn("entry", F.explode_outer("entry"))


def flatten(reports: DataFrame, columns: Collection[str] = FLAT_COLUMNS) -> DataFrame:
    """Flatten to one row per campaign, ad group, ad and metrics entry, with parent fields and the requested day.

    Ad groups have no id, so an ad that belongs to two groups appears twice.
    """
    field_paths = {name: f"ad.{field}" for name, field in AD_FIELDS.items()}
    field_paths |= {name: f"entry.{name}" for name in METRIC_TYPES}
    entries = explode_ad_metrics(explode_ad_groups(explode_campaigns(reports), columns))
    return entries.selectExpr(
        *REQUEST_KEY, *(f"{field_paths.get(name, name)} AS {name}" for name in columns)
    )


def ads_of(campaign: Column) -> Column:
    """Return all ads in a campaign struct, including duplicates."""
    return F.flatten(
        F.array_compact(F.coalesce(campaign["adgroups"]["ads"], F.array()))
    )


def to_raw_rows(reports: DataFrame) -> DataFrame:
    """Flatten valid reports for the raw table, casting every column except ``account_id`` to string."""
    string_casts = [
        f"CAST({name} AS string)" for name in ("snapshot_date", *FLAT_COLUMNS)
    ]
    return flatten(reports).selectExpr("account_id", *string_casts)


def ad_spend(raw: DataFrame) -> DataFrame:
    """Return the published ad spend table: every raw row, without casting or deduplication."""
    return raw.select(*REQUEST_KEY, *FLAT_COLUMNS, LOAD_TIMESTAMP_COLUMN)


def ad_metrics(responses: DataFrame, last_day: date) -> DataFrame:
    """Build the typed fact table from each account-day's latest response, if valid, up to ``last_day``."""
    return flatten(
        latest_responses(
            responses.filter(F.col("snapshot_date") <= last_day), _FACT_COLUMNS
        ),
        _FACT_COLUMNS,
    )


def fetch_responses(
    requests: DataFrame, fetch: Fetcher, columns: Collection[str] = FLAT_COLUMNS
) -> DataFrame:
    """Return each request with its latest parsed response, if any, and an ``outcome``. Requests fail independently."""
    outcome = (
        F.when(F.col("response_id").isNull(), "no_response")
        .when(F.col("campaigns").isNotNull(), "good")
        .when(F.col("status_code") == 200, "bad_body")
        .otherwise("http_error")
    )
    request_params = requests.select(*REQUEST_KEY, "end_date")
    return request_params.join(
        latest_responses(fetch(requests), columns), REQUEST_KEY, "left"
    ).withColumn("outcome", outcome)


def summarize_responses(requests: DataFrame, fetch: Fetcher) -> DataFrame:
    """Return the outcome of each request, with campaign and ad counts for valid responses."""
    return fetch_responses(requests, fetch, ()).select(
        *REQUEST_KEY,
        "end_date",
        "response_id",
        "outcome",
        F.array_size("campaigns").cast("long").alias("campaigns"),
        F.array_size(F.flatten(F.transform("campaigns", ads_of)))
        .cast("long")
        .alias("ads"),
    )
