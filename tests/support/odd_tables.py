"""Generate a directory of edge-case tables. The corrupted values and the added files and responses are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.made_up import (
    RUN_TIME,
    make_ad,
    make_archive,
    make_campaign,
    make_landed_file,
    make_ad_report,
    make_workbook,
)
from wharfinger.feeds import ALL_FEEDS, Feed

TABLES = (
    "landed_files",
    "file_ledger",
    "ad_responses",
    "date_ledger",
    *(feed.raw_table for feed in ALL_FEEDS),
)

_EDGE_CASE_STRINGS = (
    " ",
    "|",
    "RT1",
    "x_y",
    "ÉCOLE",
    "\U0001f4c8",
    "\uffee",
    " Pad@Example.test ",
    "1-PB ",
    "0",
    "-0.00",
    "31/2/2025",
    "1/10/2025",
    "2025-03-09 02:30",
    "2025-11-02T01:30:00.5-08:00",
    "2025-10-05 24:00",
    "10/5/2025 7:05",
    "5-oct-2025 7:05",
    "5-Okt-2025 7:05",
    "12,50",
    "5\n",
    "1760000000",
    "2025",
    "٢٠٢٥-١٠-٠١",
)

_ACTIONS_HEADER = "Extraction Date;Unique Action Code;State;Details\n"
_ITEMS_HEADER = (
    "Item Technical Number;Extraction Date;Technical Payment Center Code;Comment\n"
)
_KPI_HEADER = "Extraction Date;Technical Company Number"


def write_empty_tables(model: Path, folder: Path) -> None:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(model / f"{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )


def write_odd_tables(model: Path, folder: Path) -> None:
    """Copy the tables in ``model`` to ``folder``, injecting nulls, edge-case strings and duplicate keys.

    Each table's rows are shuffled and split across three Parquet files.
    """
    rng = random.Random(7)
    tables = {name: pq.read_table(model / f"{name}.parquet") for name in TABLES}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    for feed in ALL_FEEDS:
        _corrupt_rows(rows[feed.raw_table], feed, rng)
    rows["landed_files"] += [
        {"file_id": -i, **file} for i, file in enumerate(_make_edge_case_files(), 1)
    ]
    rows["ad_responses"] += _make_edge_case_responses(rng)
    rows["date_ledger"].append(rows["date_ledger"][0] | {"account_id": -9, "env": None})
    for name, table in tables.items():
        rng.shuffle(rows[name])
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[name][part::3], table.schema),
                folder / f"{name}.parquet/{part}.parquet",
            )


def _corrupt_rows(rows: list[dict], feed: Feed, rng: random.Random) -> None:
    for row in rows:
        for column in feed.columns if rng.random() < 0.3 else ():
            choices = [None, rng.choice(rows)[column], rows[0][column]]
            if column != "extraction_date":
                choices.append(rng.choice([*_EDGE_CASE_STRINGS, *[""] * 8]))
            if rng.random() < 0.4:
                row[column] = rng.choice(choices)


def _make_edge_case_files() -> list[dict]:
    week_ago = RUN_TIME - timedelta(days=7)
    return [
        make_landed_file(
            "a",
            "readership_quotes.csv",
            '\ufeff"Title",UUID\r\n"a,""b""\r\nc",1\r\n\r\n5" disk,NA\r\n""\r\n,\r\n"x"y,"2"',
        ),
        make_landed_file(
            "a",
            "readership_long_first.csv",
            'UUID,Title,Extra\n1,2,3,"4,5"\n007, padded \n1,a\rb,c\n1,2,3,\n',
        ),
        make_landed_file(
            "a", "readership_unclosed.csv", 'UUID,Title\n1,"never ""closed\n2,b\n'
        ),
        make_landed_file("a", "readership_twice.csv", "User Name,user-name\n1,2\n"),
        make_landed_file("a", "readership_latin.csv", b"UUID\ncaf\xe9\n"),
        make_landed_file("a", "readership_blank.csv", "\ufeff\n\r\n"),
        make_landed_file("a", "readership_header_only.csv", "UUID", week_ago),
        make_landed_file("a", "readership_no_time.csv", "UUID\n1\n")
        | {"listed_time": "yesterday"},
        make_landed_file("a", "Readership_other_case.csv", "UUID\n1\n"),
        make_landed_file(
            "b",
            "titles.zip",
            make_archive(
                {
                    "z": rb"1|||||||| caf\xe9\t| Q3|Eq\n2||||||||NA|b|c\n3||||||||a |b|null",
                    "a": "x",
                }
            ),
        ),
        make_landed_file(
            "b",
            "widths.zip",
            make_archive(
                {"z": b'1|"a|b"|\xa0\\u0142\\U0001f4c8\\\\\n' + b"|" * 11 + b"\n\n2"}
            ),
        ),
        make_landed_file("b", "escape.zip", make_archive({"z": rb"1|\x"})),
        make_landed_file("b", "no_lines.zip", make_archive({"z": b""})),
        make_landed_file("b", "no_members.zip", make_archive({})),
        make_landed_file("b", "folder", None),
        make_landed_file(
            "c",
            "late_header.xlsx",
            make_workbook(
                ["Banner", 45962.25],
                [],
                ["Date/time read", None, "E-mail"],
                ["NA", 5, " <a> ", "x"],
            ),
        ),
        make_landed_file(
            "c", "at_cut_off.xlsx", make_workbook(["Date/time read"], ["1"]), week_ago
        ),
        make_landed_file(
            "c",
            "no_header.xlsx",
            make_workbook(["date/time read"], [None, "Date/time read"]),
        ),
        make_landed_file(
            "c", "cut_short.xlsx", make_workbook(["Date/time read"])[:200]
        ),
        make_landed_file("d", "mayor.csv", "ID\n1\n"),
        make_landed_file(
            "d", "stats.DAT", "ID,Account Type,Event Date\n1,PM | Buy Side,2025-11-09\n"
        ),
        make_landed_file(
            "e",
            "both_markers.xlsx",
            make_workbook(
                ["Group Doc ID"],
                ["Vendor Doc ID", "x", "Viewed Date"],
                [1, 2, 45962.999995],
                [""],
            ),
        ),
        make_landed_file(
            "e",
            "second_marker.xlsx",
            make_workbook(
                ["Group Doc ID", None, "Local Doc ID"],
                ["Group Doc ID", None, "a_b_c_d"],
            ),
        ),
        make_landed_file(
            "receivables",
            "KPI_Actions_20251101.csv",
            _ACTIONS_HEADER
            + '1/11/2025 6:00:00;k;A;"x;\ny"\n1/11/2025 6:00:00;k;B\n;NA\nnull;;;',
        ),
        make_landed_file(
            "receivables",
            "Actions_20251102.csv",
            _ACTIONS_HEADER
            + "2/11/2025 6:00:00;k;B\n02/11/2025 06:00:00;k;C\n3/11/2025 6:00:00;k;A",
        ),
        make_landed_file(
            "receivables",
            "Actions_same_name.csv",
            _ACTIONS_HEADER + "4/11/2025 6:00:00;twin;A",
        ),
        make_landed_file(
            "receivables",
            "Actions_same_name.csv",
            _ACTIONS_HEADER + "4/11/2025 6:00:00;twin;A",
        ),
        make_landed_file(
            "receivables",
            "Actions_long.csv",
            _ACTIONS_HEADER + "1/11/2025 6:00:00;k;A;x;y\n",
        ),
        make_landed_file(
            "receivables", "Actions_keyless.csv", "Extraction Date;State\n"
        ),
        make_landed_file(
            "receivables",
            "Actions_stale.csv",
            _ACTIONS_HEADER + "31/2/2025 6:00:00;\n",
            RUN_TIME - timedelta(days=20),
        ),
        make_landed_file(
            "receivables",
            "Transaction_20251031.csv",
            "\ufeff"
            + _ITEMS_HEADER
            + 'i;31/10/2025 6:00:00;1-PB;"open\nj;31/10/2025 6:00:00;1-XX',
        ),
        make_landed_file(
            "receivables",
            "Transaction_quoted.csv",
            _ITEMS_HEADER + 'i;31/10/2025 6:00:00;1-PB;"a;b"\n',
        ),
        make_landed_file("receivables", "Transaction_20251030.csv", _ITEMS_HEADER),
        make_landed_file(
            "receivables",
            "KPI_wider.csv",
            _KPI_HEADER
            + ";# Open (days);It's `new`, 5%;${env:HOME}\n1/11/2025 6:00:00;c;3;yes;x\n",
        ),
        make_landed_file("other", "readership_KPI.csv", "UUID\n1\n"),
    ]


def _make_edge_case_responses(rng: random.Random) -> list[dict]:
    valid_body = make_ad_report(
        make_campaign("c1", [make_ad("a1", 1, 2), make_ad("a2")], [], status="paused"),
        make_campaign("c2"),
        make_campaign("c1", [make_ad("a1", 4)]),
    )
    bodies = [
        valid_body,
        valid_body[:-1],
        valid_body + " trailing",
        f"[{valid_body}]",
        make_ad_report(),
        make_ad_report(
            None,
            make_campaign(None, [make_ad("a3", 8)]),
            make_campaign("c2", None, [None, {"metrics": {"byDate": [None, {}]}}]),
        ),
        make_ad_report(
            {"eid": "c1", "adgroups": [None]},
            {"eid": "c3", "adgroups": None, "name": ""},
        ),
        make_ad_report().replace("[]", "null"),
        make_ad_report().replace("[]", "{}"),
        "",
        None,
    ]
    return [
        {
            "response_id": -i,
            "account_id": rng.choice([-1, -2, -3]),
            "snapshot_date": date(2025, 3, day),
            "fetched_at": datetime(2025, 3, day + 2, tzinfo=UTC)
            + timedelta(microseconds=rng.randint(-1, 1)),
            "status_code": rng.choice([200] * 8 + [500, None]),
            "body": rng.choice([valid_body, rng.choice(bodies), rng.choice(bodies)]),
        }
        for i, day in enumerate(rng.choices(range(1, 13), k=150), 1)
    ]
