"""Tests for secret detection and redaction. All credentials here are fake."""

from __future__ import annotations

import bz2
import gzip
import lzma
import re
import zlib
from base64 import b64encode, encodebytes, urlsafe_b64encode
from urllib.parse import quote, quote_plus

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import table
from tests.support.compare import assert_same_rows
from wharfinger.llm import secret_scan
from wharfinger.llm.decoding import Layer
from wharfinger.llm.secret_scan import find_secrets, redact_secrets, secret_spans

SECRET = b"password=made-up-value"


def compress_and_encode(codec, content: bytes) -> str:
    """Compress and base64-encode the content. Padding prevents short input from being stored uncompressed."""
    return b64encode(codec.compress(content + b" " * 99)).decode()


ENCODINGS = {
    "url": (quote(SECRET), 1),
    "web form": (quote_plus("password = made-up-value"), 1),
    "url twice": (quote(quote(SECRET)), 2),
    "unicode escapes": ("".join(f"\\u{byte:04x}" for byte in SECRET), 1),
    "html": ("".join(f"&#{byte};" for byte in SECRET), 1),
    "json in json": ('{\\"password\\": \\"made-up-value\\"}', 1),
    "full width": ("".join(chr(byte + 0xFEE0) for byte in SECRET), 1),
    "zero width": ("\N{ZERO WIDTH SPACE}".join(SECRET.decode()), 1),
    "base64": (b64encode(SECRET).decode(), 1),
    "base64 glued on": (
        "key" + urlsafe_b64encode(b"\xfb\xff " + SECRET).decode().rstrip("="),
        1,
    ),
    "base64 in lines": (encodebytes(b"." * 50 + SECRET).decode().strip(), 1),
    "utf-16": (b64encode(SECRET.decode().encode("utf-16-le")).decode(), 2),
    **{
        codec.__name__: (compress_and_encode(codec, SECRET), 2)
        for codec in (gzip, zlib, bz2, lzma)
    },
    "all nested": (
        b64encode(
            quote(compress_and_encode(zlib, b64encode(SECRET))).encode()
        ).decode(),
        5,
    ),
}


def find_plaintext_spans(text, group=2):
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span(group))
        for match in re.finditer(pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "Token|API_KEY|ſecret|=|: |'|AKIA|0123456789ab|ABCDEFGH|abc|é😀|%41|\n| ".split(
                "|"
            )
        )
    )
)
def test_plaintext_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in secret_spans(text) if span[3] == 0
    ] == find_plaintext_spans(text)


def test_detects_and_redacts_encoded_secrets(spark):
    rows = [
        (name, f"Grüße 😀\nsee {encoded} now")
        for name, (encoded, _) in ENCODINGS.items()
    ]
    documents_df = table(spark, rows, "name string, text string")
    for name, text, secrets in (
        find_secrets(documents_df).select("name", "text", "secrets").collect()
    ):
        (span,) = [span for span in secrets if span.kind == "assign"]
        assert (
            12 <= span.start < span.end <= len(text) - 4
            and 1 <= span.depth <= ENCODINGS[name][1]
        ), name
    for (text,) in redact_secrets(documents_df).select("text").collect():
        assert (
            re.fullmatch(r"Grüße 😀\nsee .*\[REDACTED].* now", text, re.DOTALL)
            and secret_spans(text) == []
        )


def test_decoded_spans_map_to_original_character_offsets():
    assert secret_spans("é token%3D%61bcde%66&next") == [("assign", 10, 20, 1)]
    assert secret_spans("é " + b64encode(b"token=abcdef and so on").decode()) == [
        ("assign", 10, 18, 1)
    ]


def test_whole_matches_include_assignment_key(spark):
    rows = [(1, f'é Token = "{"ab12" * 6}" secret=short'), (2, "token%3Dabcdef")]
    secrets_df = find_secrets(table(spark, rows), whole_matches=True).selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert_same_rows(
        secrets_df,
        [(1, "assign", 2, 35, 0), (1, "hex", 11, 35, 0), (2, "assign", 0, 14, 1)],
    )


def test_reports_decompression_bomb_as_opaque():
    bomb = (
        b64encode(gzip.compress(gzip.compress(b" " * (100 << 20), 1)))
        .decode()
        .rstrip("=")
    )
    expected = [
        ("opaque", 0, len(bomb), 1),
        ("assign", len(bomb) + 7, len(bomb) + 13, 0),
    ]
    assert secret_spans(f"{bomb} token=abcdef") == expected


def test_decodes_deep_nesting_and_reports_excessive_nesting_as_opaque():
    assert secret_spans("token%" + "25" * 200 + "3Dabcdef")[-1] == (
        "assign",
        408,
        414,
        201,
    )
    assert secret_spans("token%" + "25" * 2000 + "3Dabcdef")[0] == (
        "opaque",
        0,
        4014,
        1,
    )


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "inner_layers",
        lambda data, _: [Layer(data[::-1], lambda *_: (0, len(data)))],
    )
    assert secret_spans("fedcba=nekot") == [("assign", 0, 12, 1)]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 500_000 + 'token = "' + "ab12" * 8 + '"'
    rows = [
        (1, None),
        (2, ""),
        (None, "token: abcdef"),
        (3, long_text),
        (4, "token=short"),
        (4, "token=short"),
    ]
    secrets_df = find_secrets(table(spark, rows)).select(
        "doc_id", "secrets.kind", "secrets.start"
    )
    spans = [(None, ["assign"], [7]), (3, ["assign", "hex"], [2_500_009] * 2)]
    assert_same_rows(secrets_df, spans + [(doc_id, [], []) for doc_id in (1, 2, 4, 4)])
    redacted = [(None, "token: [REDACTED]"), (3, long_text[:-33] + '[REDACTED]"')]
    assert_same_rows(
        redact_secrets(table(spark, rows)).select("doc_id", "text"),
        rows[:2] + redacted + rows[4:],
    )
    assert find_secrets(table(spark, [])).collect() == []
