"""Edge case tests for the column expressions."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support.made_up import make_df
from wharfinger.functions import hashing, sql, text, times
from wharfinger.sources import delimited

# 02:30 on this day does not exist in the session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Return a helper asserting a string column function's results; ``rejected`` and null inputs must yield null."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_results(function, cases: dict, rejected=()):
        expected = cases | dict.fromkeys([*rejected, None])
        input_df = make_df(session, [(value,) for value in expected], "value string")
        actual = (
            input_df.select("value", function("value").alias("result"))
            .toArrow()
            .to_pydict()
        )
        assert dict(zip(actual["value"], actual["result"])) == expected

    return assert_results


def test_loose_time_parses_only_the_four_supported_formats(check):
    equivalent_inputs = [
        "2025-03-09 02:30",
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30-08:00",
        "3/9/2025 2:30",
        "09-mAr-2025 02:30:00",
    ]
    other_cases = {
        "1741487400": DST_GAP_TIME,
        "999999999": datetime(2001, 9, 9, 1, 46, 39),
        "2024-02-29": datetime(2024, 2, 29),
        "12/31/0999": datetime(999, 12, 31),
        "2025-01-01 00:00:00.12": datetime(2025, 1, 1, microsecond=120_000),
    }
    rejected = [
        "",
        "2025",
        "10:00:00",
        " 2025-03-09",
        "2025-03-09\n",
        "2025-03-09Z",
        "2025-3-9",
        "2025-02-29",
        "2025-03-09 10:00:60",
        "2025-03-09 10:00:00.1234567",
        "13/1/2025",
        "3/9/25",
        "9-March-2025",
        "9-Mrz-2025",
        "2025-03-09 24:00",
        "17414874000",
        "0000-01-01",
    ]
    check(
        times.loose_time,
        dict.fromkeys(equivalent_inputs, DST_GAP_TIME) | other_cases,
        rejected,
    )


def test_month_name_time_requires_exactly_hours_and_minutes(check):
    check(
        times.month_name_time,
        {"9-MAR-2025 2:30": DST_GAP_TIME},
        ["9-Mar-2025", "9-Mar-2025 2:30:00", "31-Apr-2025 1:00"],
    )


def test_extraction_times_and_dates_are_parsed_day_first(check):
    check(
        times.day_first_time,
        {"9/3/2025 2:30:00": DST_GAP_TIME},
        ["9/3/2025", "3/13/2025 2:30:00", "9/3/2025 2:30:00 "],
    )
    check(
        times.day_first_date,
        {"01/11/2025": date(2025, 11, 1)},
        ["31/11/2025", "1/11/2025 0:00:00", "2025-11-01"],
    )


def test_strict_time_allows_null_and_raises_on_malformed_value(check):
    check(times.strict_day_first_time, {"09/03/2025 02:30:00": DST_GAP_TIME})
    with pytest.raises(SparkRuntimeException, match="31/02/2025 00:00:00"):
        check(times.strict_day_first_time, {"31/02/2025 00:00:00": None})


def test_listing_times_are_parsed_as_utc(check):
    expected = DST_GAP_TIME.replace(tzinfo=UTC)
    check(times.epoch_listing_time, {"1741487400": expected}, ["1.5", "9" * 30])
    check(
        times.ftp_listing_time,
        {"213 20250309023000": expected},
        ["550 Not a plain file", "213 20250230023000"],
    )
    check(
        times.iso_listing_time,
        {"2025-03-09T02:30:00Z": expected},
        ["2025-03-09T02:30:00", "2025-03-09"],
    )


def test_amount_parses_only_plain_decimals(check):
    max_amount = "9" * 15 + ".99"
    check(
        text.amount,
        {"-1200.5": Decimal("-1200.5"), max_amount: Decimal(max_amount)},
        ["1,5", "1.", ".5", "1.234", "+1", " 1", "1e3", "9" * 16],
    )


def test_id_tokens_out_of_range_are_empty(check):
    check(lambda column: text.id_token(column, 4), {"a_b_c_d_e_f": "d", "a_b": ""})
    check(lambda column: text.id_token(column, -2), {"a_b_c_d_e_f": "e", "a": ""})


def test_email_addresses_are_trimmed_and_lowercased(check):
    check(
        text.email_address, {" Ann@Example.TEST ": "ann@example.test"}, ["hidden", ""]
    )


def test_headers_are_normalized_to_column_names(check):
    cases = {
        "Date/time read": "datetime_read",
        "E-mail": "e_mail",
        "Doc ID (x)": "doc_id_x",
        "# of Pages": "number_of_of_pages",
    }
    check(
        lambda column: F.expr(delimited.normalize_column_name(column)),
        cases | {"Amount. ": "amount._"},
    )
    check(
        lambda column: F.expr(
            delimited.normalize_column_name(column, dots_to_underscores=True)
        ),
        {"Amount.": "amount_"},
    )


def test_null_tokens_require_an_exact_match(check):
    unchanged = {value: value for value in ["NA ", "na", "NONE", " "]}
    check(
        lambda column: F.expr(delimited.null_if_token(column)),
        unchanged,
        delimited.NULL_TOKENS,
    )


def test_strip_matches_python_whitespace_definition(check):
    whitespace = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
    check(
        lambda column: F.expr(delimited.strip(column)),
        {f"{whitespace}a \tb{whitespace}": "a \tb", whitespace: ""},
    )


def test_row_hash_treats_null_as_empty_and_does_not_escape_delimiters(spark):
    df = make_df(
        spark,
        [("a", None, "é|"), ("a", "", "é|"), ("a|", "é", None)],
        "x string, y string, z string",
    )
    assert {
        digest for (digest,) in df.select(hashing.row_hash(df.columns)).collect()
    } == {md5("a||é|".encode()).hexdigest()}


def test_sql_literals_preserve_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "100\\%",
        "${env:HOME}",
        "line\nbreak",
        "-- /* ?",
    ]
    assert spark.range(1).selectExpr(sql.string_array(values)).first()[0] == values
