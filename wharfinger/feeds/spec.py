"""Declarative file feed specifications. Adding a feed only requires a new ``Feed`` instance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharfinger.functions.sql import literal, literal_list
from wharfinger.schemas import raw_schema
from wharfinger.sources.archives import Unpacker
from wharfinger.sources.delimited import Dialect


@dataclass(frozen=True)
class FileNameRule:
    """File name filter for a feed. Matching is case-sensitive, except for ``blocked_words``."""

    contains: str = ""
    without: tuple[str, ...] = ()
    blocked_names: tuple[str, ...] = ()
    blocked_suffixes: tuple[str, ...] = ()
    blocked_words: tuple[str, ...] = ()

    def accepts(self, name_expr: str) -> str:
        """Return a SQL predicate that checks whether ``name_expr`` matches this rule."""
        exclusions = [
            *(f"contains({name_expr}, {literal(word)})" for word in self.without),
            *(
                f"{name_expr} = {literal(blocked_name)}"
                for blocked_name in self.blocked_names
            ),
            *(
                f"endswith({name_expr}, {literal(suffix)})"
                for suffix in self.blocked_suffixes
            ),
            *(
                f"contains(lower({name_expr}), {literal(word.lower())})"
                for word in self.blocked_words
            ),
        ]
        return " AND NOT ".join(
            [f"contains({name_expr}, {literal(self.contains)})", *exclusions]
        )


@dataclass(frozen=True)
class Lookback:
    """How old a file may be. ``inclusive`` admits a file modified exactly at the cut-off."""

    days: int
    inclusive: bool = False

    def covers(self, modified_at: str, run_time: datetime) -> str:
        """Return a SQL predicate that checks ``modified_at`` against the run's lookback cutoff."""
        cutoff = run_time.astimezone(UTC) - timedelta(days=self.days)
        return f"{modified_at} {'>=' if self.inclusive else '>'} TIMESTAMP_LTZ '{cutoff.isoformat()}'"


@dataclass(frozen=True)
class FileLayout:
    """Parsing options for a feed's files.

    Attributes:
        dialect: Delimiter and quoting rules for splitting text into records and fields.
        unpack: Extracts text from a container file's bytes. If None, the bytes are decoded as UTF-8.
        header_markers: First-field values that identify the header row after a preamble, in priority
            order. If empty, the first line is the header.
        fixed_names: Column names for headerless files.
        names_by_position: Header name overrides by zero-based position. None drops the column.
        dots_to_underscores: Whether to replace dots in header names with underscores.
        required: Required columns. A file missing any of them is unreadable.
        sparse: Whether records are spreadsheet rows, which are exempt from field count checks.
        spare_fields: Number of extra fields a record may have beyond the header's.
        mend: Returns SQL that repairs a record's fields, applied after null tokens are converted to null.
        rejects_long_records: Whether a record with too many fields makes the file unreadable.
            Otherwise only that record is skipped.
    """

    dialect: Dialect
    unpack: Unpacker | None = None
    header_markers: tuple[str, ...] = ()
    fixed_names: tuple[str, ...] = ()
    names_by_position: Mapping[int, str | None] = field(default_factory=dict)
    dots_to_underscores: bool = False
    required: tuple[str, ...] = ()
    sparse: bool = False
    spare_fields: int = 0
    mend: Callable[[str], str] | None = None
    rejects_long_records: bool = False

    @property
    def skips_long_records(self) -> bool:
        return not (self.sparse or self.rejects_long_records)

    @property
    def splittable(self) -> bool:
        """Whether files are plain newline-delimited text with the header first, and so can be split across tasks."""
        return self.dialect.line_break == "\n" and not (
            self.unpack or self.header_markers or self.fixed_names
        )


@dataclass(frozen=True)
class Feed:
    """A type of source file and the raw table it is loaded into.

    Attributes:
        target: Feed name used in reports.
        area: Landing area where the files arrive. Several feeds may share one.
        raw_table: Table that rows are appended to.
        columns: Source columns of the raw table, in order.
        names: File name rule that selects this feed's files from the landing area.
        lookback: Lookback window for daily runs.
        layout: File parsing options.
        record_key: Optional deduplication key. Only the first record per key in each file is loaded.
        widens: Whether schema evolution adds unknown columns to the raw table. Otherwise they are
            stored in the ``other_columns`` map, which no model reads.
    """

    target: str
    area: str
    raw_table: str
    columns: tuple[str, ...]
    names: FileNameRule
    lookback: Lookback
    layout: FileLayout
    record_key: tuple[str, ...] = ()
    widens: bool = False

    @property
    def raw_schema(self) -> StructType:
        return raw_schema(self.columns)


def in_landing_areas(feeds: Sequence[Feed]) -> Column:
    """Return a predicate matching files in the landing area of any of ``feeds``."""
    return F.expr(f"feed IN {literal_list(sorted({feed.area for feed in feeds}))}")


def belongs_to_feeds(feeds: Sequence[Feed]) -> Column:
    """Return a predicate matching files routed to any of ``feeds``. The area filter lets scans prune other areas."""
    return in_landing_areas(feeds) & F.expr(
        f"target IN {literal_list(feed.target for feed in feeds)}"
    )


def case_by_feed(feeds: Sequence[Feed], build_expr: Callable[[Feed], str]) -> Column:
    """Build a CASE expression on ``target`` that evaluates the SQL from ``build_expr`` for each row's feed.

    This lets one scan serve several feeds. Feeds with the same expression share one branch.
    """
    targets_by_expr = defaultdict(list)
    for feed in feeds:
        targets_by_expr[build_expr(feed)].append(feed.target)
    when_clauses = " ".join(
        f"WHEN target IN {literal_list(targets)} THEN {expr}"
        for expr, targets in targets_by_expr.items()
    )
    return F.expr(f"CASE {when_clauses} END")


def case_by_layout(
    feeds: Sequence[Feed], build_expr: Callable[[FileLayout], str]
) -> Column:
    """Like ``case_by_feed``, for an expression that depends only on the layout."""
    return case_by_feed(feeds, lambda feed: build_expr(feed.layout))
