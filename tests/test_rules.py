"""Tests for business rules, using small synthetic inputs and hand-written expected results."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.made_up import (
    RUN_TIME,
    make_ad,
    make_campaign,
    make_df,
    make_landed_file,
    make_raw_df,
    make_ad_report,
)
from wharfinger import schemas
from wharfinger.feeds import (
    ACTION_FEED,
    ALL_FEEDS,
    FEED_A,
    FEED_B,
    FEED_E,
    TRANSACTION_FEED,
)
from wharfinger.feeds.receivables import (
    BALANCE_COL,
    BUYER_KEY_COL,
    EXTRACTION_DATE_COL,
    INITIAL_AMOUNT_COL,
    ITEM_KEY_COL,
    UNIT_COL,
)
from wharfinger.functions.hashing import row_hash
from wharfinger.plans import (
    ad_reports,
    ads,
    changes,
    collections,
    readership,
    receivables,
)
from wharfinger.plans.pending import pending_files
from wharfinger.plans.receivables import ACTIONS, TRANSACTIONS
from wharfinger.sources.records import parse_feed_records


def make_item(
    item_id: str | None, day: str | None, centre: str = "1-PB", **others: str | None
) -> dict:
    return {
        ITEM_KEY_COL: item_id,
        EXTRACTION_DATE_COL: day and f"{day}/2025 6:00:00",
        TRANSACTIONS.scope_column: centre,
        **others,
    }


def loaded_on(day: int) -> dict:
    return {"last_updated_datetime": f"2025-10-{day:02d} 16:00:00.000000+00:00"}


def test_pending_files_filters_by_name_and_age(spark):
    week_ago = RUN_TIME - timedelta(days=7)
    files = [
        *(
            make_landed_file("d", name, "")
            for name in (
                "stats_0301.csv",
                "stats_MARCH.csv",
                "mayor.csv",
                "x.dat",
                "..",
            )
        ),
        *(
            make_landed_file("receivables", name, "")
            for name in ("KPI_Actions.csv", "transaction.csv")
        ),
        *(make_landed_file(area, "at the cut-off", "", week_ago) for area in "bc"),
    ]
    listing = made_up.landing(spark, *files).listing()
    ledger = make_df(spark, [], schemas.FILE_LEDGER_SCHEMA)
    pending_df = pending_files(listing, ALL_FEEDS, ledger, RUN_TIME).select(
        "target", "file_name"
    )
    assert_same_rows(
        pending_df,
        [
            ("d", "stats_0301.csv"),
            ("Actions", "KPI_Actions.csv"),
            ("b", "at the cut-off"),
        ],
    )


def test_parser_pads_short_records_and_skips_long_ones_without_renumbering(spark):
    landing = made_up.landing(
        spark,
        make_landed_file("a", "readership.csv", "UUID,Title\n1,a,extra\n\n02\n3,N/A"),
    )
    parsed_df = parse_feed_records(landing.chunks([FEED_A]), FEED_A)
    assert_same_rows(
        parsed_df.select("row_idx", "uuid", "title"), [(2, "02", None), (3, "3", None)]
    )


def test_title_is_trimmed_and_rejoined_only_when_split_by_delimiter(spark):
    content = made_up.make_archive(
        {"reads": "||||||||Acme |Equity\n||||||||Acme | Q3|Equity"}
    )
    parsed_df = parse_feed_records(
        made_up.landing(spark, make_landed_file("b", "reads.zip", content)).chunks(
            [FEED_B]
        ),
        FEED_B,
    )
    assert_same_rows(
        parsed_df.select("title", "category"),
        [("Acme ", "Equity"), ("Acme: Q3", "Equity")],
    )


def test_preferred_header_marker_takes_precedence_over_earlier_fallback(spark):
    content = made_up.make_workbook(
        ["Group Doc ID"],
        ["note"],
        ["Vendor Doc ID", None, "Headline"],
        ["7", "spacer", "Q3"],
    )
    parsed_df = parse_feed_records(
        made_up.landing(spark, make_landed_file("e", "reads.xlsx", content)).chunks(
            [FEED_E]
        ),
        FEED_E,
    )
    assert_same_rows(
        parsed_df.select("row_idx", "vendor_doc_id", "headline"), [(1, "7", "Q3")]
    )


def test_flatten_keeps_rows_for_empty_arrays_except_campaigns_without_groups(spark):
    body = make_ad_report(
        make_campaign("c1", [make_ad("a1", 1, 2), make_ad("a2")], []),
        make_campaign("c2"),
        make_campaign("c3", [make_ad("a3", 3)]),
    )
    responses_df = make_df(
        spark,
        [(1, 1, date(2025, 3, 1), RUN_TIME, 200, body)],
        schemas.AD_RESPONSES_SCHEMA,
    )
    assert_same_rows(
        ads.flatten(ads.latest_responses(responses_df)).select(
            "campaign_id", "ad_id", "clicks"
        ),
        [
            ("c1", "a1", 1),
            ("c1", "a1", 2),
            ("c1", "a2", None),
            ("c1", None, None),
            ("c3", "a3", 3),
        ],
    )


def test_reads_are_deduplicated_before_timestamp_parsing(spark):
    reads = [("bad 1", "first", 1), ("bad 1", "corrected", 2), ("bad 2", "other", 1)]
    rows = [
        {"transaction_date": timestamp, "title": title, **loaded_on(day)}
        for timestamp, title, day in reads
    ]
    clean_df = readership.clean_a(make_raw_df(spark, FEED_A, *rows))
    assert_same_rows(
        clean_df.select("title", "transaction_date"),
        [("corrected", None), ("other", None)],
    )


def test_current_rows_selects_latest_by_timestamp_before_scope_filter(spark):
    rows = [
        make_item("i", "31/10"),
        make_item("i", "01/11"),
        make_item("i", None),
        make_item("left", "1/10"),
        make_item("left", "2/10", "1-XX"),
    ]
    current_df = receivables.current_rows(
        make_raw_df(spark, TRANSACTION_FEED, *rows), TRANSACTIONS
    )
    assert_same_rows(
        current_df.select(ITEM_KEY_COL, EXTRACTION_DATE_COL),
        [("i", datetime(2025, 11, 1, 6))],
    )


def test_snapshot_replay_misses_late_extracts_and_gives_superseded_versions_zero_duration(
    spark,
):
    deliveries = [
        ("1/10", "A", 1),
        ("3/10", "B", 3),
        ("2/10", "late", 4),
        ("3/10", "corrected", 5),
    ]
    rows = [
        make_item("i", day, comment=text, **loaded_on(load_day))
        for day, text, load_day in deliveries
    ]
    raw_df = make_raw_df(spark, TRANSACTION_FEED, *rows)
    replayed_df = changes.replay_snapshots(raw_df, TRANSACTIONS).selectExpr(
        "day(valid_from)", "day(valid_to)"
    )
    assert_same_rows(replayed_df, [(1, 3), (3, 3), (3, None)])
    assert_same_rows(
        changes.find_missed_versions(raw_df, TRANSACTIONS).selectExpr(
            "day(valid_from)"
        ),
        [(2,)],
    )


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ({BUYER_KEY_COL: None}, {BUYER_KEY_COL: ""}),
        (
            {"record_type": "a|b", BUYER_KEY_COL: "c"},
            {"record_type": "a", BUYER_KEY_COL: "b|c"},
        ),
    ],
)
def test_history_for_columns_ignores_changes_with_same_row_hash(spark, before, after):
    raw_df = make_raw_df(
        spark,
        TRANSACTION_FEED,
        make_item("i", "1/10", **before),
        make_item("i", "2/10", **after),
    )
    assert_same_rows(
        receivables.history_for_columns(raw_df, TRANSACTIONS, [BUYER_KEY_COL]).select(
            BUYER_KEY_COL
        ),
        [(before[BUYER_KEY_COL],)],
    )


def test_aging_bucket_upper_bounds_are_inclusive(spark):
    due_dates = [
        "30/10/2025",
        "29/10/2025",
        "30/9/2025",
        "29/9/2025",
        "1/8/2025",
        "31/7/2025",
        "31/9/2025",
    ]
    rows = [
        make_item(due_date, "1/10", due_date=due_date, **{BALANCE_COL: "-1.5"})
        for due_date in due_dates
    ]
    aging_df = collections.aging(
        collections.invoice_items(make_raw_df(spark, TRANSACTION_FEED, *rows)),
        date(2025, 10, 30),
    )
    expected = {
        "not_due": 1,
        "1_30": 2,
        "31_60": 1,
        "61_90": 1,
        "over_90": 1,
        "unknown": 1,
    }
    assert_same_rows(aging_df.select("bucket", "open_items"), expected.items())


def make_responses_df(spark, *bodies: str):
    rows = [
        (i, i, date(2025, 3, 1), RUN_TIME, 200, body) for i, body in enumerate(bodies)
    ]
    return make_df(spark, rows, schemas.AD_RESPONSES_SCHEMA)


def test_integer_counts_parse_exactly_in_any_numeric_notation(spark):
    body = make_ad_report(make_campaign("c", [make_ad("a", 8)]))
    counts = {
        "5": 5,
        "5.0": 5,
        "5e1": 50,
        "9007199254740993.0": 9007199254740993,
        "null": None,
    }
    responses_df = make_responses_df(
        spark, *(body.replace('"clicks": 8', f'"clicks": {count}') for count in counts)
    )
    assert_same_rows(
        ads.flatten(ads.latest_responses(responses_df)).select("account_id", "clicks"),
        enumerate(counts.values()),
    )


def test_parse_reports_rejects_trailing_non_whitespace(spark):
    suffixes = [
        "",
        " \n",
        "x",
        ',"x":1',
        ',"whole":true} junk',
        ",{}",
        ',{"seal":0}]}',
        "]}",
        "{}",
        ",",
        "}",
        ",1",
        ",[]",
    ]
    parsed_df = ads.parse_reports(
        make_responses_df(
            spark, *(make_ad_report(make_campaign("c")) + suffix for suffix in suffixes)
        )
    )
    assert_same_rows(
        parsed_df.filter("campaigns IS NOT NULL").select("account_id"), [(0,), (1,)]
    )


def test_payment_promise_deadline_is_inclusive(spark):
    def make_promise(
        item_id: str,
        promised_date: str | None,
        clearing_date: str | None = None,
        day: str = "1/10",
        **others,
    ) -> dict:
        return make_item(
            item_id,
            day,
            promise_of_payment_date=promised_date,
            item_clearing_date=clearing_date,
            **others,
        )

    rows = [
        make_promise("twice", "9/10/2025"),
        make_promise("twice", "10/10/2025", day="2/10"),
        make_promise("twice", "09/10/2025", day="3/10"),
        make_promise("twice", None, "10/10/2025", "11/10"),
        make_promise("open", "29/10/2025"),
        make_promise("open", "1/11/2025", "5/10/2025", "6/10", centre="1-XX"),
        make_promise("due", "30/10/2025"),
        make_promise("impossible", "31/9/2025"),
    ]
    result_df = collections.payment_promises(
        make_raw_df(spark, TRANSACTION_FEED, *rows), date(2025, 10, 30)
    )
    assert_same_rows(
        result_df.selectExpr(
            ITEM_KEY_COL, "day(promised_for)", "day(first_seen)", "outcome"
        ),
        [
            ("twice", 9, 1, "paid_late"),
            ("twice", 10, 2, "kept"),
            ("open", 29, 1, "broken"),
            ("due", 30, 1, "pending"),
        ],
    )


def test_action_follow_up_counts_clearings_one_to_seven_days_after_action(spark):
    def make_action(
        code: str, buyer: str | None = "b", state: str = "DONE", day: int = 1
    ) -> dict:
        columns = (
            "unique_action_code",
            "technical_company_code",
            "state",
            EXTRACTION_DATE_COL,
            "effective_date",
        )
        return dict(
            zip(columns, (code, buyer, state, f"{day}/10/2025 6:00:00", "10/10/2025"))
        )

    clearings = [
        ("b", 10, "9"),
        ("b", 11, "1.5"),
        ("b", 12, "1,5"),
        ("b", 17, "-0.25"),
        ("b", 18, "9"),
    ]
    clearings.append((None, 11, "1"))
    items = [
        make_item(
            f"{buyer}{day}",
            "20/10",
            item_clearing_date=f"{day}/10/2025",
            **{BUYER_KEY_COL: buyer, INITIAL_AMOUNT_COL: amount},
        )
        for buyer, day, amount in clearings
    ]
    actions = [make_action("one"), make_action("two"), make_action("nobody", None)]
    actions += [make_action("undone"), make_action("undone", state="TO DO", day=2)]
    result_df = collections.action_follow_up(
        receivables.latest_in_scope(make_raw_df(spark, ACTION_FEED, *actions), ACTIONS),
        collections.invoice_items(make_raw_df(spark, TRANSACTION_FEED, *items)),
    )
    assert_same_rows(
        result_df.select("unique_action_code", "cleared_items", "cleared_amount"),
        [("one", 3, Decimal("1.25")), ("two", 3, Decimal("1.25")), ("nobody", 0, 0)],
    )


def test_open_item_is_stale_when_its_unit_has_a_later_extract(spark):
    def make_open_item(
        item_id: str | None,
        day: str,
        balance: str = "5",
        unit: str | None = "u",
        **others,
    ) -> dict:
        return make_item(
            item_id, day, **{BALANCE_COL: balance, UNIT_COL: unit}, **others
        )

    rows = [
        make_open_item("gone", "9/10"),
        make_open_item("credit", "1/10", "-5"),
        make_open_item("current", "10/10"),
        make_open_item("paid", "1/10", "0.00"),
        make_open_item("cleared", "1/10", item_clearing_date="soon"),
        make_open_item("homeless", "1/10", unit=None),
        make_open_item(None, "9/10", unit=None),
        make_open_item("by any row", "1/10", unit="v"),
        make_open_item(None, "3/10", unit="v", centre="1-XX"),
    ]
    result_df = collections.find_stale_open_items(
        make_raw_df(spark, TRANSACTION_FEED, *rows)
    )
    assert_same_rows(
        result_df.select(ITEM_KEY_COL, "days_missing"),
        [("gone", 1), ("credit", 9), ("by any row", 2)],
    )


def test_history_version_takes_values_from_its_first_row(spark):
    rows = [
        *(
            make_item("i", day, comment=text)
            for day, text in {"1/10": None, "2/10": "", "3/10": "b", "5/10": ""}.items()
        ),
        make_item("i", "3/10", comment="a later record"),
        make_item("i", "4/10", "1-XX"),
        make_item("i", "4/10", comment="hidden by the record out of scope"),
        make_item("i", "31/2"),
        make_item("i", None),
        make_item(None, "1/10"),
        *[make_item("copied", "1/10", comment="c", row_idx=99)] * 2,
        *(make_item("tied", "1/10", comment=text, row_idx=100) for text in "xyz"),
    ]
    history_df = receivables.wide_history(
        make_raw_df(spark, TRANSACTION_FEED, *rows), TRANSACTIONS
    )
    assert_same_rows(
        history_df.filter(f"{ITEM_KEY_COL} != 'tied'").selectExpr(
            ITEM_KEY_COL, "comment", "day(valid_from)", "day(valid_to)"
        ),
        [
            ("i", None, 1, 3),
            ("i", "b", 3, 5),
            ("i", "", 5, None),
            ("copied", "c", 1, None),
        ],
    )
    tied_df = history_df.filter(f"{ITEM_KEY_COL} = 'tied'")
    assert_same_rows(
        tied_df.select(tied_df.row_hash == row_hash(TRANSACTIONS.tracked)), [(True,)]
    )


def test_daily_balance_is_overdue_after_due_date_and_excluded_from_payment_date(spark):
    balances = {"30/9": "10", "4/10": "4", "5/10": "0"}
    rows = [
        make_item("i", day, due_date="2/10/2025", **{BALANCE_COL: balance})
        for day, balance in balances.items()
    ]
    rows.append(make_item("credit", "6/10", **{BALANCE_COL: "-1"}))
    history_df = receivables.full_history(
        make_raw_df(spark, TRANSACTION_FEED, *rows), TRANSACTIONS
    )
    result_df = collections.daily_open_balances(
        history_df, date(2025, 10, 1), date(2025, 10, 7)
    )
    assert_same_rows(
        result_df.selectExpr(
            "day(balance_day)", "open_items", "open_balance", "overdue_balance"
        ),
        [
            (1, 1, 10, 0),
            (2, 1, 10, 0),
            (3, 1, 10, 10),
            (4, 1, 4, 4),
            (6, 1, -1, 0),
            (7, 1, -1, 0),
        ],
    )


def test_ad_metrics_are_final_from_midnight_two_days_after_snapshot_date(spark):
    def make_response(
        response_id: int,
        account_id: int,
        offset_seconds: int,
        clicks: int,
        status: int = 200,
    ) -> tuple:
        fetched_at = datetime(2025, 3, 3, tzinfo=UTC) + timedelta(
            seconds=offset_seconds
        )
        return (
            response_id,
            account_id,
            date(2025, 3, 1),
            fetched_at,
            status,
            make_ad_report(make_campaign("c", [make_ad("a", clicks)])),
        )

    rows = [
        make_response(9, 1, -9, 1),
        make_response(2, 1, -1, 2),
        make_response(3, 1, -1, 4),
        make_response(4, 1, 0, 6),
    ]
    rows += [
        make_response(5, 1, 5, 9, status=500),
        make_response(6, 2, 0, 1),
        make_response(7, 2, 1, 2),
    ]
    result_df = ad_reports.restatements(
        make_df(spark, rows, schemas.AD_RESPONSES_SCHEMA)
    )
    assert_same_rows(
        result_df, [(1, date(2025, 3, 1), 4, 6, 1, Decimal("1.5"), Decimal("0.5"))]
    )


def test_ad_performance_counts_first_occurrence_and_marks_listed_ads_active(spark):
    bodies = {
        (1, 1): make_ad_report(
            make_campaign("old", None, [None, make_ad("a", 1, 2), make_ad("b")]),
            make_campaign("second", [make_ad("a", 50)]),
        ),
        (1, 2): make_ad_report(None, make_campaign("new", [make_ad("a", 4)])),
        (1, 3): "cut off",
        (2, 1): make_ad_report(make_campaign("c", [make_ad("a", 1)])),
        (2, 2): make_ad_report(),
    }
    rows = [
        (day, account_id, date(2025, 3, day), RUN_TIME, 200, body)
        for (account_id, day), body in bodies.items()
    ]
    result_df = ad_reports.ad_performance(
        make_df(spark, rows, schemas.AD_RESPONSES_SCHEMA), date(2025, 3, 10)
    )
    assert_same_rows(
        result_df.select("account_id", "ad_id", "campaign_id", "clicks", "is_active"),
        [(1, "a", "new", 7, True), (1, "b", "old", 0, False), (2, "a", "c", 1, False)],
    )
