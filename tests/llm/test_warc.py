"""Tests for WARC archives: lossless round trips and record boundary detection."""

from __future__ import annotations

import gzip
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import random_prose, table
from tests.support.compare import assert_same_rows
from wharfinger.llm import warc
from wharfinger.llm.warc_format import serialize_record

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("compression", [None, 1])
def test_round_trip_with_revisits_and_edge_case_pages(spark, tmp_path, compression):
    rng = Random(1)
    # Synthetic inputs: a page that embeds valid WARC records and a URL that attempts header injection.
    embedded_records = (
        serialize_record(
            {"WARC-Type": "response", "Page-ID": 666}, b"inner", None
        ).decode()
        * 40
    )
    frequent_html = random_prose(rng, 80)
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    htmls = [
        random_prose(rng, 50_000),
        embedded_records,
        None,
        "",
        "\r\n\r\n",
        below_threshold,
        below_threshold,
        at_threshold,
        frequent_html,
    ]
    responses = [
        (n, f"http://example.com/{n}\r\nWARC-Type: x", html)
        for n, html in enumerate(htmls)
    ]
    responses.append((None, None, random_prose(rng, 40)))
    revisits = [
        (20, None, at_threshold),
        responses[8],
        (None, "u", frequent_html),
        *((30 + n, "u", frequent_html) for n in range(40)),
    ]

    pages_df = table(spark, revisits + responses, PAGES_SCHEMA)
    files = warc.write_archives(
        pages_df, str(tmp_path / "new 100%"), compression=compression, file_bytes=5000
    )
    resolved_df = warc.resolve_revisits(warc.read_archives(files, split_bytes=700))

    def summarize_page(page_id, html):
        return (
            page_id,
            len((html or "").encode()),
            sha256((html or "").encode()).hexdigest(),
        )

    assert_same_rows(
        resolved_df.drop("url"),
        [
            (*summarize_page(page_id, html), "response", None)
            for page_id, _, html in responses
        ]
        + [
            (*summarize_page(page_id, html), "revisit", htmls.index(html))
            for page_id, _, html in revisits
        ],
    )
    contents = [path.read_bytes() for path in (tmp_path / "new 100%").iterdir()]
    assert (
        b"".join(map(gzip.decompress, contents) if compression else contents).count(
            frequent_html.encode()
        )
        == 1
    )


@pytest.mark.parametrize("split_bytes", [61, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    expected = []
    # Compression level 0 stores the bytes of nested gzip members verbatim.
    for name, level in (("plain.warc", None), ("packed.warc.gz", 0)):
        embedded = b"".join(
            serialize_record({"WARC-Type": "resource"}, b"decoy %d" % n, level)
            for n in range(9)
        )
        blocks = [
            b"first",
            embedded,
            b"",
            embedded[:-4],
            b"WARC/1.1\r\nContent-Length: 999999999\r\n\r\n",
            bytes(range(256)),
        ]
        records = [
            serialize_record({"Long-Field": "n" * 5000 * (not block)}, block, level)
            for block in blocks
        ]
        (tmp_path / name).write_bytes(b"".join(records))
        expected += [
            (name, len(b"".join(records[:n])), block) for n, block in enumerate(blocks)
        ]

    records_df = warc.read_archives(
        warc.list_archives(spark, str(tmp_path)), split_bytes
    )
    assert_same_rows(
        records_df.selectExpr("substring_index(path, '/', -1)", "offset", "payload"),
        expected,
    )


def test_reports_corruption_at_first_invalid_record_offset(spark, tmp_path):
    # Deliberately malformed files: truncated, not WARC, and gzipped as a whole instead of per record.
    plain, compressed = (
        serialize_record({"WARC-Type": "response"}, b"payload", level)
        for level in (None, 6)
    )
    files = {
        "a": (plain * 2)[:-1],
        "b": (compressed * 2)[:-1],
        "c": b"text",
        "d": gzip.compress(plain * 2),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = warc.read_archives(warc.list_archives(spark, str(tmp_path)), 40)
    offsets_df = records_df.selectExpr("right(path, 1)", "offset")
    assert_same_rows(offsets_df.filter("damage IS NULL"), [("a", 0), ("b", 0)])
    assert_same_rows(
        offsets_df.filter("damage IS NOT NULL"),
        [("a", len(plain)), ("b", len(compressed)), ("c", 0), ("d", 0)],
    )
    with pytest.raises(Exception, match="no complete record"):
        warc.resolve_revisits(records_df)


def test_accepts_empty_table_and_rejects_non_empty_output_directory(spark, tmp_path):
    files = warc.write_archives(
        table(spark, [], PAGES_SCHEMA), str(tmp_path / "archives")
    )
    assert warc.resolve_revisits(warc.read_archives(files)).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
