"""Readership models: one clean table per feed, plus a unified table of all five.

Read events are deduplicated on their raw string values before timestamps are parsed. Otherwise every
unparseable timestamp would become null, and distinct events would be treated as duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfinger.feeds.readership import FEED_A, FEED_B, FEED_C, FEED_D, FEED_E
from wharfinger.feeds.spec import Feed
from wharfinger.functions.text import email_address, id_token
from wharfinger.functions.times import (
    loose_time,
    month_name_time,
    parse_timestamp_with_pattern,
)
from wharfinger.operators.dedup import deduplicate_by_load_order
from wharfinger.schemas import LOAD_TIMESTAMP_COLUMN

# Deduplication keys for the feeds that deliver the same read event more than once.
READ_KEY_A = ("transaction_id", "uuid", "contributor_provided_id", "transaction_date")
READ_KEY_C = (
    "readership_event_id_vendor",
    "reader_id_vendor",
    "doc_id_contributor",
    "datetime_read",
)
READ_KEY_E = (
    "transaction_id",
    "local_analyst_id",
    "unique_id",
    "local_doc_id",
    "viewed_date",
)

# Reports exclude documents with this prefix and, for feed d, include only this account type.
EXCLUDED_DOCUMENT_PREFIX = "RT"
BUY_SIDE = "PM | Buy Side"

# Token position of the report number in IDs such as EQ_NOTE_1000123_EN (c) and EQ_RES_EN_1000123_v1 (e).
_REPORT_NUMBER_TOKEN = {"c": -2, "e": 4}

_C_RENAMES = {
    "e_mail": "email",
    "datetime_read": "date_time_read",
    "reader_id_vendor": "reader_id",
    "parent_firm_id_vendor": "parent_firm_id",
    "firm_id_vendor": "firm_id",
    "doc_id_contributor": "raw_doc_id",
    "readership_event_id_vendor": "readership_event_id",
    "datetime_published": "date_time_published",
    "datetime_received": "date_time_received",
    LOAD_TIMESTAMP_COLUMN: "last_updated",
}


@dataclass(frozen=True)
class ReadershipModel:
    """Defines how a feed's clean table is built and mapped to the unified schema.

    Attributes:
        feed: The feed whose raw table is cleaned.
        clean: Builds the clean table from the raw table and optional fallback ``time_forms``.
        time_columns: The raw timestamp columns, with the read timestamp first.
        parse_time: The parser applied to ``time_columns``.
        common: Maps each unified column to its source column in the clean table, if any.
    """

    feed: Feed
    clean: Callable[..., DataFrame]
    time_columns: tuple[str, ...]
    parse_time: Callable[[Column], Column] = loose_time
    common: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"readership_{self.feed.target}"

    def with_times(
        self, raw_df: DataFrame, time_forms: Sequence[str] = ()
    ) -> DataFrame:
        """Select the feed columns and load timestamp, and parse ``time_columns``.

        ``time_forms`` are fallback Spark datetime patterns, tried in order when none of the feed's formats match.
        """
        parsed_columns = {
            name: F.coalesce(
                self.parse_time(name),
                *(
                    parse_timestamp_with_pattern(name, pattern)
                    for pattern in time_forms
                ),
            )
            for name in self.time_columns
        }
        return raw_df.selectExpr(*self.feed.columns, LOAD_TIMESTAMP_COLUMN).withColumns(
            parsed_columns
        )


def drop_excluded_documents(raw: DataFrame, id_column: str) -> DataFrame:
    """Drop rows whose document ID is null or starts with the excluded prefix (case-sensitive)."""
    return raw.filter(~F.col(id_column).startswith(EXCLUDED_DOCUMENT_PREFIX))


def buy_side_reads(raw: DataFrame) -> DataFrame:
    """Filter feed d to buy-side accounts."""
    return raw.filter(F.col("account_type") == BUY_SIDE)


def report_number(feed: Feed, id_column: str) -> Column:
    """Extract the report number from a feed c or e document ID; empty if the ID has too few tokens."""
    return id_token(id_column, _REPORT_NUMBER_TOKEN[feed.target])


def clean_a(raw: DataFrame, time_forms: Sequence[str] = ()) -> DataFrame:
    """Deduplicate read events, keeping the most recently loaded record."""
    return MODEL_A.with_times(deduplicate_by_load_order(raw, READ_KEY_A), time_forms)


def clean_b(raw: DataFrame, time_forms: Sequence[str] = ()) -> DataFrame:
    """Drop reads of excluded documents. Duplicates are kept because the feed has no event ID."""
    return MODEL_B.with_times(drop_excluded_documents(raw, "raw_doc_id"), time_forms)


def clean_c(raw: DataFrame, time_forms: Sequence[str] = ()) -> DataFrame:
    """Keep the last loaded record per read event, rename columns and add the report number as ``doc_id``."""
    reads_df = MODEL_C.with_times(
        deduplicate_by_load_order(raw, READ_KEY_C), time_forms
    ).withColumnsRenamed(_C_RENAMES)
    other_columns = [name for name in reads_df.columns if name != "email"]
    return reads_df.withColumn(
        "doc_id", report_number(FEED_C, "raw_doc_id")
    ).selectExpr("doc_id", "email", *other_columns)


def clean_d(raw: DataFrame, time_forms: Sequence[str] = ()) -> DataFrame:
    """Return buy-side read events without deduplicating them."""
    return MODEL_D.with_times(buy_side_reads(raw), time_forms)


def clean_e(raw: DataFrame, time_forms: Sequence[str] = ()) -> DataFrame:
    """Drop excluded documents, keep the last loaded record per read event and add ``doc_id``."""
    latest_df = deduplicate_by_load_order(
        drop_excluded_documents(raw, "local_doc_id"), READ_KEY_E
    )
    reads_df = MODEL_E.with_times(latest_df, time_forms).withColumn(
        "doc_id", report_number(FEED_E, "local_doc_id")
    )
    return reads_df.selectExpr(
        *FEED_E.columns, "doc_id", LOAD_TIMESTAMP_COLUMN
    ).withColumnRenamed("local_doc_id", "raw_doc_id")


MODEL_A = ReadershipModel(
    FEED_A,
    clean_a,
    time_columns=("transaction_date", "post_date"),
    common={
        "doc_id": "contributor_provided_id",
        "reader_id": "uuid",
        "email": "business_email",
        "firm_name": "customer_name",
        "analyst": "authors",
        "read_at": "transaction_date",
    },
)
MODEL_B = ReadershipModel(
    FEED_B,
    clean_b,
    time_columns=("viewed_datetime",),
    common={
        "doc_id": "raw_doc_id",
        "reader_id": "id3",
        "email": "useremail",
        "firm_name": "divisionname",
        "read_at": "viewed_datetime",
    },
)
MODEL_C = ReadershipModel(
    FEED_C,
    clean_c,
    time_columns=("datetime_read", "datetime_published", "datetime_received"),
    parse_time=month_name_time,
    common={
        "doc_id": "doc_id",
        "reader_id": "reader_id",
        "email": "email",
        "firm_name": "firm_name",
        "analyst": "primary_analyst_name",
        "read_at": "date_time_read",
    },
)
MODEL_D = ReadershipModel(
    FEED_D,
    clean_d,
    time_columns=("event_date", "document_posted_date"),
    common={
        "doc_id": "doc_id",
        "email": "email",
        "firm_name": "account_name",
        "analyst": "analyst",
        "read_at": "event_date",
    },
)
MODEL_E = ReadershipModel(
    FEED_E,
    clean_e,
    time_columns=("viewed_date", "published_date"),
    common={
        "doc_id": "doc_id",
        "reader_id": "unique_id",
        "email": "user_email",
        "firm_name": "client_name",
        "analyst": "analyst",
        "read_at": "viewed_date",
    },
)

MODELS = (MODEL_A, MODEL_B, MODEL_C, MODEL_D, MODEL_E)


def unified_reads(clean_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the clean tables, keyed by feed name, into a common read event schema. Keeps duplicates and nulls."""

    def select_common_columns(model: ReadershipModel) -> DataFrame:
        column_names = (
            "doc_id",
            "reader_id",
            "email",
            "firm_name",
            "analyst",
            "read_at",
        )
        columns = [
            F.expr(model.common.get(name, "CAST(NULL AS string)")).alias(name)
            for name in column_names
        ]
        return clean_tables[model.feed.target].select(
            F.lit(model.feed.target).alias("feed"), *columns
        )

    normalized_columns = {
        "doc_id": F.nullif("doc_id", F.lit("")),
        "email": email_address("email"),
    }
    return reduce(DataFrame.union, map(select_common_columns, MODELS)).withColumns(
        normalized_columns
    )


def reads_per_day(
    clean_tables: Mapping[str, DataFrame], load_timestamp: str
) -> DataFrame:
    """Count clean rows per feed and read date, both in total and for the run with ``load_timestamp``."""

    def select_read_dates(model: ReadershipModel) -> DataFrame:
        clean_df = clean_tables[model.feed.target]
        return clean_df.select(
            F.lit(model.feed.target).alias("feed"),
            F.col(model.common["read_at"]).cast("date").alias("read_day"),
            (F.col(clean_df.columns[-1]) == load_timestamp).alias("is_new"),
        )

    return (
        reduce(DataFrame.union, map(select_read_dates, MODELS))
        .groupBy("feed", "read_day")
        .agg(F.count("*").alias("row_count"), F.count_if("is_new").alias("new_rows"))
    )
