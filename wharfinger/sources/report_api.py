"""Ad reporting API source: one request per account and day, fetched live or from saved responses.

Requests are DataFrame rows, and a *fetcher* maps them to responses. This distributes fetching across
the cluster and lets a job first filter out the days that it has already loaded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfinger.functions.times import explode_date_range
from wharfinger.operators.joins import lookup_join
from wharfinger.schemas import AD_RESPONSES_SCHEMA
from wharfinger.session import checkpoint
from wharfinger.sources import graphql

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(graphql)

REQUEST_KEY = ["account_id", "snapshot_date"]

# Maps each request to zero or more responses with ``AD_RESPONSES_SCHEMA``.
Fetcher = Callable[[DataFrame], DataFrame]


def build_report_requests(
    accounts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build one request per distinct account and day in an inclusive date range.

    ``accounts`` has an ``account_id`` and any other columns the fetcher needs.
    ``end_date`` is the request's exclusive end. A reversed range yields no rows.
    """
    return (
        accounts.dropDuplicates(["account_id"])
        .withColumn(
            "snapshot_date", explode_date_range(F.lit(first_day), F.lit(last_day))
        )
        # Repeating the range as a filter lets Spark push it down to the scan of saved responses.
        .filter(F.col("snapshot_date").between(first_day, last_day))
        .withColumn("end_date", F.date_add("snapshot_date", 1))
    )


@dataclass(frozen=True)
class SavedResponseFetcher:
    """A fetcher that reads from a table of saved responses, without network access or credentials."""

    responses: DataFrame

    def __call__(self, requests: DataFrame) -> DataFrame:
        return lookup_join(
            self.responses, requests, REQUEST_KEY, "left_semi", nulls_match=False
        )


@dataclass(frozen=True)
class LiveResponseFetcher:
    """A fetcher that calls the API from the executors.

    Attributes:
        send: Sends one query and returns the status and body, e.g. a ``graphql.Endpoint``.
        account_column: The request column that holds the account id used by the API.
        connections: Maximum number of concurrent requests.
        keep: Persists the responses and returns the persisted DataFrame. Responses cannot be
            recomputed, so this runs before any downstream use.
    """

    send: graphql.QuerySender
    account_column: str = "account_id"
    connections: int = 16
    keep: Callable[[DataFrame], DataFrame] = checkpoint

    def __call__(self, requests: DataFrame) -> DataFrame:
        account = F.col(self.account_column).cast("string").alias("account")
        responses = (
            requests.select(*REQUEST_KEY, "end_date", account)
            .repartition(self.connections, *REQUEST_KEY)
            .mapInArrow(
                partial(graphql.answer_batches, send=self.send), AD_RESPONSES_SCHEMA[1:]
            )
        )
        return self.keep(
            responses.select(
                F.xxhash64(*REQUEST_KEY, "fetched_at").alias("response_id"), "*"
            )
        )
