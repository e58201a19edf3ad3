"""Parsers for vendor timestamp and date strings.

Spark's built-in parsers trim input, accept partial values such as ``2024`` and apply the session time zone.
These parsers first validate the format with a regex and rewrite the string in ISO order;
a cast that is independent of the session time zone then rejects invalid dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wharfinger.functions.sql import if_matches, literal

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_SLASH_DATE_PATTERN = rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN})"
_MONTH_NAME_DATE_PATTERN = rf"(\d\d?)-([A-Za-z]{{3}})-({_YEAR_PATTERN})"
_OPTIONAL_TIME_PATTERN = r"( \d\d?:\d\d(?::\d\d)?)?"
_ISO_TIME_PATTERN = r"([ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)(?:Z|[+-]\d\d:\d\d)?"

# Formats accepted by lenient timestamp parsing. The patterns are mutually exclusive.
LENIENT_FORMATS = {
    "iso": rf"({_YEAR_PATTERN}-\d\d-\d\d)(?:{_ISO_TIME_PATTERN})?",
    "slash": _SLASH_DATE_PATTERN + _OPTIONAL_TIME_PATTERN,
    "month_name": _MONTH_NAME_DATE_PATTERN + _OPTIONAL_TIME_PATTERN,
    "epoch": r"\d{9,10}",
}

_EPOCH_START = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def loose_time(text: str) -> Column:
    """Parse any of ``LENIENT_FORMATS`` as TIMESTAMP_NTZ, or return null. UTC offsets are dropped."""
    epoch_expr = f"string({_EPOCH_START} + make_dt_interval(0, 0, 0, try_cast({text} AS decimal(18,6))))"
    iso_candidates = (
        _replace_if_matches(text, LENIENT_FORMATS["iso"], "'$1$2'"),
        _replace_if_matches(text, LENIENT_FORMATS["slash"], "'$3-$1-$2$4'"),
        _replace_if_matches(
            text, LENIENT_FORMATS["month_name"], _numeric_month_template(text)
        ),
        if_matches(text, LENIENT_FORMATS["epoch"], epoch_expr),
    )
    return _read(f"coalesce({', '.join(iso_candidates)})", "timestamp_ntz")


def parse_timestamp_with_pattern(text: str, pattern: str) -> Column:
    """Text in a Spark datetime pattern such as ``dd.MM.yyyy HH:mm`` as a zone-less time, else null."""
    return F.when(
        F.try_to_timestamp(text, F.lit(pattern)).isNotNull(),
        F.to_timestamp_ntz(text, F.lit(pattern)),
    )


def detect_lenient_format(text: str) -> Column:
    """Return the name of the matching lenient format, or null. The date itself is not validated."""
    name_exprs = (
        if_matches(text, pattern, literal(name))
        for name, pattern in LENIENT_FORMATS.items()
    )
    return F.expr(f"coalesce({', '.join(name_exprs)})")


def month_name_time(text: str) -> Column:
    """Parse exactly ``d-MMM-yyyy H:mm`` as TIMESTAMP_NTZ. Month names are English and case-insensitive."""
    return _read(
        _replace_if_matches(
            text,
            rf"{_MONTH_NAME_DATE_PATTERN}( \d\d?:\d\d)",
            _numeric_month_template(text),
        ),
        "timestamp_ntz",
    )


def day_first_time(text: str) -> Column:
    """Parse exactly ``d/M/yyyy H:mm:ss`` as TIMESTAMP_NTZ, or return null."""
    return _read(
        _replace_if_matches(
            text, rf"{_SLASH_DATE_PATTERN}( \d\d?:\d\d:\d\d)", "'$3-$2-$1$4'"
        ),
        "timestamp_ntz",
    )


def strict_day_first_time(text: str) -> Column:
    """Like ``day_first_time``, but fail the query on malformed input and report the value. Nulls pass through."""
    error_expr = f"""raise_error('malformed time "' || {text} || '", expected d/M/yyyy H:mm:ss')"""
    return F.coalesce(
        day_first_time(text), F.expr(f"if({text} IS NULL, NULL, {error_expr})")
    )


def day_first_date(text: str) -> Column:
    """Parse exactly ``d/M/yyyy`` as a date, or return null."""
    return _read(_replace_if_matches(text, _SLASH_DATE_PATTERN, "'$3-$2-$1'"), "date")


def parse_load_date(load_timestamp: str) -> Column:
    """Extract the UTC date from a raw row's load timestamp."""
    return _read(f"left({load_timestamp}, 10)", "date")


def epoch_listing_time(text: str) -> Column:
    """Parse a modification time in Unix epoch seconds, as listed by SFTP servers."""
    return F.expr(
        if_matches(text, r"\d{1,10}", f"timestamp_seconds(try_cast({text} AS long))")
    )


def ftp_listing_time(text: str) -> Column:
    """Parse a UTC modification time from the FTP reply ``213 yyyyMMddHHmmss``."""
    return _read(
        _replace_if_matches(
            text, rf"213 ({_YEAR_PATTERN})" + r"(\d\d)" * 5, "'$1-$2-$3T$4:$5:$6Z'"
        ),
        "timestamp_ltz",
    )


def iso_listing_time(text: str) -> Column:
    """Parse a modification time in ``yyyy-MM-ddTHH:mm:ssZ`` format, as listed by object stores."""
    return _read(
        if_matches(text, rf"{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text),
        "timestamp_ltz",
    )


def wall_clock_seconds(time: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole seconds since the epoch, ignoring daylight saving time."""
    return (time - F.expr(_EPOCH_START)).cast("long")


def week_start(time: Column) -> Column:
    """Return the Monday on or before a TIMESTAMP_NTZ."""
    return F.trunc(time.cast("date"), "week")


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date`` inclusive; no rows if the range is reversed."""
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))


def _replace_if_matches(text: str, pattern: str, template: str) -> str:
    return if_matches(
        text, pattern, f"regexp_replace({text}, {literal(pattern)}, {template})"
    )


def _numeric_month_template(text: str) -> str:
    """Build the template that rewrites ``5-Mar-2024`` as ``2024-3-5``. Unknown months map to the invalid month 0."""
    months = literal(",".join(month[:3] for month in MONTH_NAMES))
    return f"'$3-' || find_in_set(lower(right(substring_index({text}, '-', 2), 3)), {months}) || '-$1$4'"


def _read(iso_text: str, data_type: str) -> Column:
    return F.expr(f"try_cast({iso_text} AS {data_type})")
