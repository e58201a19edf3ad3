"""Decode one layer of encoding at a time, mapping decoded bytes back to their source offsets."""

from __future__ import annotations

import bz2
import html
import lzma
import re
import unicodedata
import zlib
from base64 import b64decode
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

# Each pattern is also valid RE2, so Arrow can use it to prefilter candidate texts.
ESCAPE_PATTERN = "|".join(
    [
        r"%[0-9A-Fa-f]{2}",  # URL
        r"\\x[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\[\"'/\\]",  # string literals
        r"&#[0-9]{1,7};|&#[Xx][0-9A-Fa-f]{1,6};|&(?:amp|apos|colon|equals|lowbar|plus|quot|sol);",  # HTML
        r"\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]",  # full-width forms of ASCII
        r"\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf",  # invisible characters
        r"\x00+",  # null bytes in UTF-16-encoded ASCII
    ]
)
# Unlike long words, encoded text almost always has an uppercase letter or digit after its first character.
BASE64_HINT_PATTERN = (
    r"[A-Za-z0-9+/_-][A-Z0-9+/][A-Za-z0-9+/_-]{5}|[A-Za-z0-9+/_-]{6}[A-Z0-9+/]"
)

_ESCAPE_RE = re.compile(ESCAPE_PATTERN.encode())
# URL-encoded forms represent a space as a plus sign.
_FORM_SPACE_RE = re.compile(rb"\+%[0-9A-Fa-f]{2}|%[0-9A-Fa-f]{2}\+")
_BASE64_RE = re.compile(
    rb"(?:[\w+/-]{60,}+\r?\n(?=[\w+/-]))++[\w+/-]++={0,2}|[\w+/-]{12,}+={0,2}"
)
_COMPRESSION_MAGIC_RE = re.compile(
    rb"\x1f\x8b\x08|\A\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00"
)
_DECOMPRESSOR_MEMORY_LIMIT = 128 << 20


class Layer(NamedTuple):
    """Decoded ``data`` and a ``locate`` function that maps a decoded byte range to its source range."""

    data: bytes
    locate: Callable[[int, int], tuple[int, int]]


def inner_layers(data: bytes, max_bytes: int) -> Iterator[Layer]:
    """Yield every layer produced by one decoding step. Each decompressed stream is capped at ``max_bytes + 1``."""
    yield from _decode_escaped_lines(data)
    yield from _decode_base64_runs(data)
    yield from _decompress_streams(data, max_bytes)


def _decode_escaped_lines(data: bytes) -> Iterator[Layer]:
    end = 0
    while match := _ESCAPE_RE.search(data, end):
        start = data.rfind(b"\n", 0, match.start()) + 1
        end = data.find(b"\n", match.end()) + 1 or len(data)
        line = data[start:end]
        yield _unescape(line, start)
        if _FORM_SPACE_RE.search(line):
            yield _unescape(line.replace(b"+", b" "), start)


def _unescape(line: bytes, line_start: int) -> Layer:
    """Unescape a line, tracking the decoded and source offsets of its alternating literal and escape parts."""
    parts, decoded_offsets, source_offsets = [], [0], [0]
    for escape in _ESCAPE_RE.finditer(line):
        parts += line[source_offsets[-1] : escape.start()], _decode_escape(
            escape[0].decode()
        )
        decoded_offsets += decoded_offsets[-1] + len(parts[-2]), decoded_offsets[
            -1
        ] + len(parts[-2]) + len(parts[-1])
        source_offsets += escape.span()

    def to_source_span(offset: int) -> tuple[int, int]:
        part_index = bisect_right(decoded_offsets, offset) - 1
        literal_offset = (
            line_start
            + source_offsets[part_index]
            + offset
            - decoded_offsets[part_index]
        )
        return (
            (
                line_start + source_offsets[part_index],
                line_start + source_offsets[part_index + 1],
            )
            if part_index % 2
            else (literal_offset, literal_offset + 1)
        )

    return Layer(
        b"".join(parts) + line[source_offsets[-1] :],
        lambda start, end: (to_source_span(start)[0], to_source_span(end - 1)[1]),
    )


def _decode_escape(escape: str) -> bytes:
    if len(escape) == 1 or escape[0] == "\0":
        return (
            unicodedata.normalize("NFKC", escape).encode("ascii", "ignore").strip(b"\0")
        )
    if len(escape) == 2:
        return escape[1].encode()
    if escape[0] == "&":
        return html.unescape(escape).encode()
    if escape[1] in "uU":
        return chr(int(escape[2:], 16)).encode(errors="replace")
    return bytes.fromhex(escape[-2:])


def _decode_base64_runs(data: bytes) -> Iterator[Layer]:
    """Decode standard or URL-safe Base64, optionally padded or wrapped. Try all four alignments in case of a prefix."""
    for run in _BASE64_RE.finditer(data):
        if not run[0][1:].islower() or not run[0].isalpha():
            line_spans = [
                line.span()
                for line in re.compile(rb"[^\r\n=]+").finditer(data, *run.span())
            ]
            yield from (
                _decode_base64_layer(data, line_spans, skip_chars)
                for skip_chars in range(4)
            )


def _decode_base64_layer(
    data: bytes, line_spans: list[tuple[int, int]], skip_chars: int
) -> Layer:
    encoded = b"".join(data[start:end] for start, end in line_spans)[skip_chars:]
    line_offsets = list(
        accumulate((end - start for start, end in line_spans[:-1]), initial=0)
    )

    def to_source_offset(char_index: int) -> int:
        line_index = bisect_right(line_offsets, char_index + skip_chars) - 1
        return (
            line_spans[line_index][0]
            + char_index
            + skip_chars
            - line_offsets[line_index]
        )

    decoded = b64decode(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + b"==", b"-_"
    )
    return Layer(
        decoded,
        lambda start, end: (
            to_source_offset(start * 4 // 3),
            to_source_offset((end * 4 - 1) // 3) + 1,
        ),
    )


def _decompress_streams(data: bytes, max_bytes: int) -> Iterator[Layer]:
    """Decompress gzip, zlib, bzip2 and xz streams. Any decoded range maps back to the whole compressed stream."""
    stream_end = 0
    while magic := _COMPRESSION_MAGIC_RE.search(data, stream_end):
        if magic[0].startswith(b"BZ"):
            decompressor = bz2.BZ2Decompressor()
        elif magic[0].startswith(b"\xfd"):
            decompressor = lzma.LZMADecompressor(memlimit=_DECOMPRESSOR_MEMORY_LIMIT)
        else:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            content = decompressor.decompress(
                memoryview(data)[magic.start() :], max_bytes + 1
            )
        except (OSError, lzma.LZMAError, zlib.error):
            stream_end = magic.end()
            continue
        stream_end = len(data) - len(decompressor.unused_data)
        yield Layer(
            content,
            lambda start, end, stream_span=(magic.start(), stream_end): stream_span,
        )
