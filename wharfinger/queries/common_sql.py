"""Shared fragments of the reference SQL, which reimplements each query in DuckDB.

The SQL reads the input tables as views of the same name. It favors readability over speed,
shares no logic with the Spark plans, and provides the expected results for the query tests.
"""

LOAD_ORDER = "last_updated_datetime DESC, source_file DESC, row_idx"
LOAD_DAY = "left(last_updated_datetime, 10)::DATE"

_TIME_PATTERN = r"( \d\d?:\d\d(:\d\d)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"

TIME_FORMATS = {
    "iso": rf"\d{{4}}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{{1,6}})?)?{_UTC_OFFSET_PATTERN}?)?",
    "slash": rf"\d\d?/\d\d?/\d{{4}}{_TIME_PATTERN}",
    "month_name": rf"\d\d?-[A-Za-z]{{3}}-\d{{4}}{_TIME_PATTERN}",
    "epoch": r"\d{9,10}",
}


def if_matches(text: str, pattern: str, value: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def loose_time(text: str) -> str:
    def parse(source: str, date_fmt: str) -> str:
        return f"try_strptime({source}, {[date_fmt + time_fmt for time_fmt in ('', ' %H:%M', ' %H:%M:%S', ' %H:%M:%S.%f')]})"

    parse_exprs = {
        "iso": parse(
            f"replace(regexp_replace({text}, '{_UTC_OFFSET_PATTERN}$', ''), 'T', ' ')",
            "%Y-%m-%d",
        ),
        "slash": parse(text, "%m/%d/%Y"),
        "month_name": parse(text, "%d-%b-%Y"),
        "epoch": f"make_timestamp({text}::BIGINT * 1000000)",
    }
    return f"coalesce({', '.join(if_matches(text, TIME_FORMATS[fmt], expr) for fmt, expr in parse_exprs.items())})"


def month_name_time(text: str) -> str:
    return if_matches(
        text,
        r"\d\d?-[A-Za-z]{3}-\d{4} \d\d?:\d\d",
        f"try_strptime({text}, '%d-%b-%Y %H:%M')",
    )


def day_first_time(text: str) -> str:
    return if_matches(
        text,
        r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d",
        f"try_strptime({text}, '%d/%m/%Y %H:%M:%S')",
    )


def day_first_date(text: str) -> str:
    return if_matches(
        text, r"\d\d?/\d\d?/\d{4}", f"try_strptime({text}, '%d/%m/%Y')::DATE"
    )


def amount(text: str) -> str:
    return if_matches(text, r"-?\d{1,15}(\.\d\d?)?", f"{text}::DECIMAL(18,2)")
