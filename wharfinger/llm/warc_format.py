"""Serialize and parse single WARC 1.1 records (ISO 28500), uncompressed or as individual gzip members."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Mapping
from typing import NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

# A positional read: takes (size, offset) and returns that many bytes, or fewer at the end of the file.
ReadAt = Callable[[int, int], bytes]

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_INITIAL_READ_BYTES = 4096
_HEADER_LINES = re.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+)"
)
_FIELD = re.compile(r"([^:]+):[ \t]*(.*)\r\n")


class Record(NamedTuple):
    """A parsed record: header ``fields`` keyed by lowercase name, the content ``block`` and the ``end`` offset."""

    fields: dict[str, str]
    block: bytes | None
    end: int

    def payload(self) -> bytes:
        """Return the HTTP message body, or the whole block if it is not an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def serialize_record(
    fields: Mapping[str, object], block: bytes, compression: int | None
) -> bytes:
    """Serialize a record, omitting ``None`` fields, and gzip it if a ``compression`` level is given.

    Control characters in values are percent-encoded so that a value cannot terminate its line or the header.
    """
    lines = (
        name
        + ": "
        + re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", str(value))
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    )
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return (
        record
        if compression is None
        else zlib.compress(record, compression, _GZIP_WBITS)
    )


def plain_record(read: ReadAt, offset: int, with_block: bool = True) -> Record | None:
    """Parse the uncompressed record at ``offset``, or return ``None`` if no complete record starts there."""
    read_size = _INITIAL_READ_BYTES
    while True:
        buffer = read(read_size, offset)
        if not (header_match := _HEADER_LINES.match(buffer)):
            return None
        if buffer.startswith(b"\r\n", header_match.end()):
            break
        if len(buffer) < read_size or b"\n" in buffer[header_match.end() :]:
            return None
        read_size *= 4
    unfolded_header = re.sub(
        r"\r\n[ \t]+", " ", header_match[1].decode(errors="replace")
    )
    fields = {name.lower(): value for name, value in _FIELD.findall(unfolded_header)}
    if not re.fullmatch(r"[0-9]{1,18}[ \t]*", fields.get("content-length", "")):
        return None
    block_start = offset + header_match.end() + 2
    length = int(fields["content-length"])
    if read(len(_BLANK_LINE), block_start + length) != _BLANK_LINE:
        return None
    return Record(
        fields,
        read(length, block_start) if with_block else None,
        block_start + length + len(_BLANK_LINE),
    )


def gzip_record(read: ReadAt, offset: int, with_block: bool = True) -> Record | None:
    """Parse the gzip member at ``offset``, returning ``None`` unless it is intact and holds exactly one record."""
    decompressor, buffer, end, read_size = (
        zlib.decompressobj(_GZIP_WBITS),
        bytearray(),
        offset,
        _INITIAL_READ_BYTES,
    )
    record = None
    while not decompressor.eof:
        if not (chunk := read(read_size, end)):
            return None
        try:
            buffer += decompressor.decompress(chunk)
        except zlib.error:
            return None
        end = end + len(chunk)
        read_size = min(4 * read_size, 1 << 16)
        record = record or plain_record(
            lambda size, pos: bytes(buffer[pos : pos + size]), 0, with_block
        )
        if (
            not PLAIN_MAGIC.startswith(buffer[: len(PLAIN_MAGIC)])
            or record
            and record.end < len(buffer)
        ):
            return None
    return record and record._replace(end=end - len(decompressor.unused_data))
