"""GraphQL client for daily per-account reports. Runs on executors, so it imports nothing from this package."""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, date, datetime
from http.client import HTTPException
from string import Template
from urllib.parse import urlencode

import pyarrow as pa

# Sends a query and returns (status code, body). Both are None if no response was received.
QuerySender = Callable[[str], tuple[int | None, str | None]]

# Report query template. Paused campaigns can still have running ads, so only ads are filtered.
_REPORT = Template("""{
  advertisable { byEID(advertisable: $account) { campaigns {
    eid name createdDate startDate endDate status updatedDate channel currency
    adgroups { ads(isActive: true) {
      eid name destinationURL createdDate updatedDate status campaignType
      metrics(start: "$start", end: "$end") { byDate { impressions clicks cost conversions } }
    } }
  } } }
}""")


def build_report_query(account: str, start: date, end: date) -> str:
    """Build the query for an account's campaigns and active ads, with metrics for ``[start, end)``."""
    return _REPORT.substitute(account=json.dumps(account), start=start, end=end)


class Endpoint:
    """Sends queries as token-authenticated POST requests. HTTP and network failures are returned, not raised.

    If the API requires an application ``key`` in addition to the token, it is sent as a URL query parameter.
    """

    def __init__(
        self, url: str, token: str, key: str | None = None, timeout_seconds: float = 60
    ) -> None:
        self._url = (
            url
            if key is None
            else f"{url}{'&' if '?' in url else '?'}{urlencode({'apikey': key})}"
        )
        self._headers = {
            "Authorization": f"Token {token}",
            "Content-Type": "application/json",
        }
        self._timeout_seconds = timeout_seconds

    def __call__(self, query: str) -> tuple[int | None, str | None]:
        request = urllib.request.Request(
            self._url, json.dumps({"query": query}).encode(), self._headers
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self._timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, str(error.reason)
        except (OSError, HTTPException):
            return None, None


def answer_batches(
    batches: Iterator[pa.RecordBatch], send: QuerySender
) -> Iterator[pa.RecordBatch]:
    """Fetch one response per request. Bodies can be large, so each is yielded immediately as a one-row batch."""
    for batch in batches:
        for index, request in enumerate(batch.to_pylist()):
            status, body = send(
                build_report_query(
                    request["account"], request["snapshot_date"], request["end_date"]
                )
            )
            yield (
                batch.slice(index, 1)
                .select(["account_id", "snapshot_date"])
                .append_column(
                    "fetched_at",
                    pa.array([datetime.now(UTC)], pa.timestamp("us", "UTC")),
                )
                .append_column("status_code", pa.array([status], pa.int32()))
                .append_column("body", pa.array([body], pa.string()))
            )
