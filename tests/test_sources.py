"""Tests for the file, folder and reporting API sources. All data, URLs and tokens are synthetic."""

from __future__ import annotations

import io
import json
import os
import random
import urllib.error
from datetime import date

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.made_up import make_df, make_landed_file
from tests.support.plain_files import parse_delimited_text
from wharfinger.feeds import FEED_A, FEED_B, FEED_E, KPI_FEED
from wharfinger.plans import ads
from wharfinger.plans.file_audits import sheet_cells
from wharfinger.session import checkpoint
from wharfinger.sources import archives, graphql, opening, records
from wharfinger.sources.delimited import Dialect
from wharfinger.sources.landing import route
from wharfinger.sources.report_api import LiveResponseFetcher, build_report_requests


def read_sheet_rows(content: bytes) -> list[list[str]]:
    text = "".join(archives.first_sheet_text(io.BytesIO(content), 1))
    return [line.split(archives.CELL_BREAK) for line in text.split(archives.ROW_BREAK)]


def read_member_text(member: bytes, size: int = 1) -> str:
    return "".join(
        archives.first_member_text(
            io.BytesIO(made_up.make_archive({"m": member})), size
        )
    )


@pytest.mark.parametrize(
    "dialect", [Dialect(","), Dialect("|"), Dialect(";", quoted=False)]
)
def test_dialect_matches_reference_parser_on_random_text(spark, dialect):
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        '""',
        dialect.separator,
        dialect.separator,
        "\n",
        "\r\n",
        "\rx",
        "é",
        " ",
        "\\",
        "\u2028",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(3000)]

    def parse_or_none(text: str):
        try:
            return parse_delimited_text(text, dialect.separator, dialect.quoted)
        except ValueError:
            return None

    lines_df = make_df(spark, [(text,) for text in texts], "text string").selectExpr(
        "text", f"{dialect.lines('text')} AS lines"
    )
    has_unclosed_quote = dialect.ends_inside_quotes("try_element_at(lines, -1)")
    parsed_df = lines_df.selectExpr(
        "text",
        f"if({has_unclosed_quote}, NULL, transform(lines, line -> {dialect.fields('line')}))",
    )
    assert_same_rows(parsed_df, [(text, parse_or_none(text)) for text in texts])


def test_chunking_large_file_preserves_row_indexes_and_long_fields(spark):
    long_title = 'a "quoted",\n' * 50_000
    text = "UUID,Title\n" + "".join(f"{i},t\n" for i in range(1, 9001))
    text += '9001,"' + long_title.replace('"', '""') + '"'
    chunks = made_up.landing(
        spark, make_landed_file("a", "readership.csv", text)
    ).chunks([FEED_A])
    parsed_df = records.parse_feed_records(chunks, FEED_A).select(
        "row_idx", "uuid", "title"
    )
    assert chunks.count() == 5
    assert_same_rows(
        parsed_df,
        [*((i, str(i), "t") for i in range(1, 9001)), (9001, "9001", long_title)],
    )


def test_new_columns_do_not_overwrite_load_metadata_columns(spark):
    text = "Extraction Date;Technical Company Number;Source File;\n;c;theirs;unnamed"
    chunks = made_up.landing(
        spark, make_landed_file("receivables", "KPI.csv", text)
    ).chunks([KPI_FEED])
    row = records.parse_feed_records(
        chunks, KPI_FEED, extra_names=records.find_new_columns(chunks, KPI_FEED)
    ).first()
    assert (row.source_file, row.delivered_source_file, row.delivered_) == (
        "KPI.csv",
        "theirs",
        "unnamed",
    )


def test_workbook_reader_parses_all_cell_types():
    shared_strings_xml = "<si><t> a &amp; b</t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>1</v></c><c t="s"><v>0</v></c>'
        '<c r="AA2" t="str" s="1"><f>X()</f><v>7</v></c></row>'
        '<row><c s="1"><v>45962.20833333</v></c><c s="2"><v>45962</v></c><c s="3"><v>1.50</v></c>'
        '<c s="1"><v>1E+99</v></c><c s="1"/></row><row r="9"><c r="C9" s="1"/></row>'
    )
    assert read_sheet_rows(
        made_up.make_workbook_from_xml(rows_xml, shared_strings_xml)
    ) == [
        [""],
        ["", "rich", " a & b", *[""] * 23, "7"],
        ["2025-11-01 05:00:00", "2025-11-01 00:00:00", "1.50", "1E+99"],
    ]


def test_workbook_reader_supports_1904_date_system():
    content = made_up.make_workbook_from_xml(
        '<row><c s="1"><v>1.5</v></c></row>', settings='<workbookPr date1904="1"/>'
    )
    assert read_sheet_rows(content) == [["1904-01-02 12:00:00"]]


def test_archive_reader_decodes_surrogate_pairs_and_rejects_lone_surrogates():
    assert read_member_text(rb"\ud83d\udcc8") == "\U0001f4c8"
    with pytest.raises(UnicodeError):
        read_member_text(rb"\ud83d")


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8])
def test_escape_sequences_are_decoded_across_block_boundaries(size):
    member = (
        rb"caf\xe9|\351\7|\u0142\U0001f4c8\ud83d\udcc8|\\n\\\n\N{EN DASH}|"
        + b"\xe9\\\njoined"
    )
    assert read_member_text(member, size) == "café|é\a|ł📈📈|\\n\\\n–|éjoined"


def test_archive_parsing_is_independent_of_block_size(spark, monkeypatch):
    lines = b"".join(
        b'%d|"caf\\xe9 ""x""\r\n\\n|y"|5" disk\\x21\n' % i for i in range(30)
    )
    data_rows = [[str(i), None, "title"] if i % 4 else [] for i in range(40)]
    members = {
        "sound": lines,
        "never closed": lines + b'"a\n' + b"b\n" * 40,
        "broken escape": lines + b"\\xZ",
        "blank": b"\n" * 99,
    }
    sheets = {
        "preferred marker late": [
            ["Group Doc ID"],
            *data_rows,
            ["Vendor Doc ID", None, "Headline"],
            *data_rows,
        ],
        "second marker": [*data_rows, ["Group Doc ID", None, "Headline"], *data_rows],
        "header last": [*data_rows, ["Vendor Doc ID"]],
        "no header": data_rows,
    }
    files = [
        make_landed_file("b", name, made_up.make_archive({"m": member}))
        for name, member in members.items()
    ]
    files += [
        make_landed_file("e", name, made_up.make_workbook(*rows))
        for name, rows in sheets.items()
    ]
    landing = made_up.landing(spark, *files)

    def parse_files() -> list:
        chunks = checkpoint(landing.chunks([FEED_B, FEED_E]))
        outcomes = records.get_file_outcomes(chunks).selectExpr(
            "file_name", "left(reason, 30)", "names", "records"
        )
        cells = sheet_cells(
            opening.read_text_blocks(route(landing.files(), [FEED_E]), [FEED_E])
        )
        return [
            chunks,
            outcomes,
            records.explode_lines(chunks).select("file_name", "row_idx", "line"),
            cells,
        ]

    baseline_dfs = parse_files()
    monkeypatch.setattr(opening, "RUN_CHARS", 17)
    small_block_dfs = parse_files()
    assert (
        small_block_dfs[0].count() > 3 * baseline_dfs[0].count()
        and small_block_dfs[2].count() == 90
    )
    for result_df, expected_df in zip(small_block_dfs[1:], baseline_dfs[1:]):
        assert_same_rows(result_df, expected_df)


def test_arrow_batch_size_is_bounded_regardless_of_file_size(spark, monkeypatch):
    original_unpack = archives.unpack_batches

    def check_batch_size(batch):
        if batch.nbytes > 5000:
            raise ValueError("the batch holds whole files")
        return batch

    monkeypatch.setattr(
        archives,
        "unpack_batches",
        lambda batches, **kwargs: original_unpack(
            map(check_batch_size, batches), **kwargs
        ),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    texts = [
        None,
        "",
        *(
            "".join(map(str, range(size)))[:size]
            for size in (1, 1023, 1024, 1025, 2048, 20_000)
        ),
    ]
    files = {f"readership {i}.csv": text for i, text in enumerate(texts)}
    landing = made_up.landing(
        session, *(make_landed_file("a", *file) for file in files.items())
    )
    blocks_df = opening.read_text_blocks(route(landing.files(), [FEED_A]), [FEED_A])
    assert_same_rows(
        blocks_df.select("file_name", "text"),
        [(name, text or None) for name, text in files.items()],
    )


def test_live_fetcher_sends_each_request_once_and_isolates_failures(spark, tmp_path):
    body = made_up.make_ad_report(made_up.make_campaign("c", [made_up.make_ad("a", 1)]))

    def fake_send(query: str):
        with open(tmp_path / "requests", "a") as log:
            log.write(json.dumps(query) + "\n")
        should_fail = (
            '"second"' in query and 'start: "2025-03-01", end: "2025-03-02"' in query
        )
        return (503, "busy") if should_fail else (200, body)

    accounts_df = make_df(
        spark,
        [(1, "first"), (2, "second"), (2, "second")],
        "account_id long, api_id string",
    )
    requests_df = build_report_requests(
        accounts_df, date(2025, 2, 28), date(2025, 3, 1)
    )
    summary_df = ads.summarize_responses(
        requests_df, LiveResponseFetcher(fake_send, "api_id", connections=2)
    )

    assert summary_df.filter("outcome = 'good' AND ads = 1").count() == 3
    assert_same_rows(
        summary_df.filter("outcome = 'http_error'").select(
            "account_id", "snapshot_date"
        ),
        [(2, date(2025, 3, 1))],
    )
    sent_queries = (tmp_path / "requests").read_text().splitlines()
    assert len(sent_queries) == len(set(sent_queries)) == 4 and all(
        "ads(isActive: true)" in query for query in sent_queries
    )


def test_reversed_date_range_produces_no_requests(spark):
    assert build_report_requests(
        make_df(spark, [(1,)], "account_id long"), date(2025, 3, 2), date(2025, 3, 1)
    ).isEmpty()


def test_endpoint_posts_with_auth_token_and_returns_errors_as_responses(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(request, timeout):
        query = json.loads(request.data)["query"]
        if query == "refused":
            raise urllib.error.HTTPError(
                request.full_url, 429, "Too Many Requests", {}, None
            )
        if query == "slow":
            raise TimeoutError
        return FakeResponse(
            f"{request.get_method()} {request.selector} {request.get_header('Authorization')}".encode()
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    send = graphql.Endpoint("https://api.example.test/query", "made-up", key="a&b")
    assert [send("fine"), send("refused"), send("slow")] == [
        (200, "POST /query?apikey=a%26b Token made-up"),
        (429, "Too Many Requests"),
        (None, None),
    ]
