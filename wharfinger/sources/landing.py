"""Landing zones for delivered files, and routing of those files to feeds."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfinger.feeds.spec import Feed, in_landing_areas
from wharfinger.functions import times
from wharfinger.functions.sql import literal
from wharfinger.operators.projection import select_once
from wharfinger.sources.opening import chunk_files

# Modification time parser for each landing area's server. Areas not listed here use ISO timestamps.
LISTING_TIME_PARSERS = {
    "a": times.epoch_listing_time,
    "b": times.epoch_listing_time,
    "d": times.ftp_listing_time,
}

# Broadcasting 8 MB of file ids is far cheaper than shuffling the contents of those files.
_MOST_BROADCAST_IDS = 1 << 20


class LandingZone(ABC):
    """A source of landed files, implemented by ``LandingTable`` and ``LandingFolders``."""

    @abstractmethod
    def listing(self) -> DataFrame:
        """List each file's ``file_id``, ``feed`` (its area), ``folder_name``, ``file_name``, ``modified_at`` and size."""

    @abstractmethod
    def chunks(
        self, feeds: Sequence[Feed], selected_ids: DataFrame | None = None
    ) -> DataFrame:
        """Read the files of ``feeds`` as chunks of lines, optionally restricted to ``selected_ids``."""


@dataclass(frozen=True)
class LandingStream:
    """A stream of file ``arrivals`` with their ``feed``, and a factory that wraps a micro-batch in a ``LandingZone``."""

    arrivals: DataFrame
    landing_of: Callable[[DataFrame], LandingZone]


@dataclass(frozen=True)
class LandingTable(LandingZone):
    """Files that a transfer job has copied into a table with ``schemas.LANDED_FILES_SCHEMA``."""

    entries: DataFrame

    def files(self) -> DataFrame:
        """Return the file listing, including each file's ``content``."""
        return self.entries.select(
            "file_id",
            "feed",
            "folder_name",
            "file_name",
            parse_listing_time().alias("modified_at"),
            F.length("content").cast("long").alias("size_bytes"),
            "content",
        )

    def listing(self) -> DataFrame:
        return self.files().drop("content")

    def chunks(
        self, feeds: Sequence[Feed], selected_ids: DataFrame | None = None
    ) -> DataFrame:
        # A join cannot be pushed down to the scan, so filter by name and id range to skip unneeded content.
        files = self.files().filter(
            " OR ".join(f"({_matches_feed_sql(feed)})" for feed in feeds)
        )
        if selected_ids is not None:
            min_id, max_id, count = selected_ids.agg(
                F.min("file_id"), F.max("file_id"), F.count("*")
            ).first()
            files = files.filter(F.col("file_id").between(min_id, max_id))
            # Both strategies hash the ids and stream the contents. A sort-merge join would buffer a task's files.
            selected_ids = selected_ids.hint(
                "broadcast" if count <= _MOST_BROADCAST_IDS else "shuffle_hash"
            )
        return chunk_files(
            route(filter_selected_files(files, selected_ids), feeds), feeds
        )


def filter_selected_files(
    files: DataFrame, selected_ids: DataFrame | None
) -> DataFrame:
    """Return the files whose ``file_id`` is in ``selected_ids``, or all files if it is None."""
    return (
        files
        if selected_ids is None
        else files.join(selected_ids.select("file_id"), "file_id", "left_semi")
    )


def route(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Keep the files that match one of ``feeds`` and add that feed's name as ``target``."""
    routed = select_once(
        files.filter(in_landing_areas(feeds)),
        files.columns,
        resolve_target_feed(feeds).alias("target"),
    )
    return routed.filter("target IS NOT NULL")


def resolve_target_feed(feeds: Sequence[Feed]) -> Column:
    """Return the target of the first feed that matches a file's area and name, or null if none does."""
    when_clauses = (
        f"WHEN {_matches_feed_sql(feed)} THEN {literal(feed.target)}" for feed in feeds
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def parse_listing_time() -> Column:
    """Parse ``listed_time`` as a timestamp in the format of its area's server. Invalid values become null."""
    timestamp = times.iso_listing_time("listed_time")
    for area, parser in LISTING_TIME_PARSERS.items():
        timestamp = F.when(F.col("feed") == area, parser("listed_time")).otherwise(
            timestamp
        )
    return timestamp


def _matches_feed_sql(feed: Feed) -> str:
    return f"feed = {literal(feed.area)} AND {feed.names.accepts('file_name')}"
