"""Convert zip archives and xlsx workbooks to delimited text.

This is the only Python code that runs per file. It opens the container, which Spark cannot do, and leaves
header, record and field parsing to the same expressions that read CSV. Text is streamed in bounded blocks
as it is unpacked, so memory use does not grow with file size. The module is shipped to executors with the task.
"""

from __future__ import annotations

import io
import posixpath
import re
import warnings
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timedelta
from functools import cache
from string import ascii_letters, digits
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

import pyarrow as pa

from wharfinger.sources.task_files import locate

# Yields an open file's text in fragments of up to roughly the given number of characters.
Unpacker = Callable[[BinaryIO, int], Iterator[str]]

# These control characters are illegal in XML, so cell content cannot be mistaken for a delimiter.
CELL_BREAK = "\x1f"
ROW_BREAK = "\x1e"

NO_BYTES = "the file has no bytes"
NOT_UTF8 = "the text is not valid UTF-8"

# The built-in ECMA-376 number formats that display a date or a time.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)

_MAX_SHEET_ROWS = 1 << 20
_MAX_SHEET_COLUMNS = 1 << 14

# Spark limits a single value to 2 GiB, and a character takes up to four bytes.
_LONGEST_LINE = 1 << 28

# An escape sequence such as \xe9, \351 or \N{EN DASH} may continue after any of these bytes.
_INSIDE_ESCAPE = (ascii_letters + digits + "\\{ -").encode()

_RUN_SCHEMA = pa.schema(
    {
        "place": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "damage": pa.string(),
    }
)


def unpack_batches(
    batches: Iterator[pa.RecordBatch],
    source: str,
    readers: Mapping[str, tuple[Unpacker, str]],
    size: int,
) -> Iterator[pa.RecordBatch]:
    """Expand each file's bytes or path, in the ``source`` column, into ``text`` blocks of complete lines.

    ``readers`` maps each target to its unpacker and line break. A block has about ``size`` characters;
    ``place`` is the number of line breaks before it, and ``is_whole`` marks a file's only block. If a
    file cannot be read to the end, its last block has the error in ``damage`` instead of text.

    A file's bytes arrive as segments in consecutive rows, with ``goes_on`` set when more follow.
    """
    segments = []
    for batch in batches:
        metadata = batch.drop_columns([source, "goes_on"])
        file_indexes = []
        blocks = []
        buffered_chars = 0
        for index, (segment, has_more) in enumerate(
            zip(batch[source], batch["goes_on"].to_pylist())
        ):
            segments.append(segment.as_py())
            if has_more:
                continue
            content = b"".join(segments) if len(segments) > 1 else segments[0]
            segments = []
            for block in _iter_text_blocks(
                content, *readers[metadata["target"][index].as_py()], size
            ):
                if buffered_chars >= size:
                    yield _build_block_batch(metadata.take(file_indexes), blocks)
                    file_indexes, blocks, buffered_chars = [], [], 0
                file_indexes.append(index)
                blocks.append(block)
                buffered_chars += len(block[2] or "")
        if blocks:
            yield _build_block_batch(metadata.take(file_indexes), blocks)


def utf8_text(file: BinaryIO, size: int) -> Iterator[str]:
    """Stream a plain UTF-8 file's text, dropping any byte order mark."""
    reader = io.TextIOWrapper(file, "utf-8-sig", newline="")
    while fragment := reader.read(size):
        yield fragment


def first_member_text(file: BinaryIO, size: int) -> Iterator[str]:
    """Stream an archive's first member as Latin-1 text, decoding backslash escapes."""
    with ZipFile(file) as archive, archive.open(archive.infolist()[0]) as member:
        buffer = b""
        while data := member.read(size):
            if safe_prefix := data.rstrip(_INSIDE_ESCAPE):
                yield _unescape_text(buffer + safe_prefix)
                buffer = b""
            buffer = _check_line_length(buffer + data[len(safe_prefix) :])
        yield _unescape_text(buffer)


def first_sheet_text(file: BinaryIO, _size: int) -> Iterator[str]:
    """Stream the first worksheet's rows, delimited by ``CELL_BREAK`` and ``ROW_BREAK`` and with gaps preserved."""
    with ZipFile(file) as archive:
        workbook = fromstring(archive.read("xl/workbook.xml"))
        parts = _find_first_part_paths(archive, workbook)
        read_cell = _make_cell_reader(archive, workbook, parts)
        parse_column = cache(_parse_column_number)
        row_number, last_nonempty_row = 0, 0
        for row in _iter_child_elements(archive, parts["worksheet"], "*/{*}sheetData"):
            cells, column = {}, 0
            for cell in row:
                column = (
                    parse_column(cell.get("r", "").rstrip("0123456789")) or column + 1
                )
                cells[column] = read_cell(cell)
            row_number = int(row.get("r", row_number + 1))
            if not last_nonempty_row < row_number <= _MAX_SHEET_ROWS:
                raise ValueError(
                    "a row is out of order or lies outside the largest possible worksheet"
                )
            if line := _join_cells(cells):
                yield ROW_BREAK * (row_number - max(last_nonempty_row, 1)) + line
                last_nonempty_row = row_number


def _iter_text_blocks(
    content: bytes | str | None, unpack: Unpacker, line_break: str, size: int
) -> Iterator[tuple]:
    if not content:
        yield 0, True, None, NO_BYTES
        return
    line_offset, fragments, buffered_chars = 0, [], 0
    try:
        with (
            io.BytesIO(content) if isinstance(content, bytes) else _open_file(content)
        ) as file:
            for fragment in unpack(file, size):
                fragments.append(fragment)
                buffered_chars += len(fragment)
                if buffered_chars > size:
                    lines, terminator, remainder = "".join(fragments).rpartition(
                        line_break
                    )
                    fragments, buffered_chars = [_check_line_length(remainder)], len(
                        remainder
                    )
                    if terminator:
                        yield line_offset, False, lines + terminator, None
                        line_offset += lines.count(line_break) + 1
        yield line_offset, not line_offset, "".join(fragments), None
    except MemoryError:
        raise
    except Exception as error:
        # Catch broadly: corrupt input can raise zip, zlib, XML, codec or lookup errors.
        is_utf8_error = (
            isinstance(error, UnicodeDecodeError) and error.encoding == "utf-8"
        )
        yield line_offset, not line_offset, None, (
            NOT_UTF8
            if is_utf8_error
            else f"cannot be read: {type(error).__name__}: {error}"
        )


def _open_file(path: str) -> BinaryIO:
    filesystem, fs_path = locate(path)
    return filesystem.open_input_file(fs_path)


def _build_block_batch(files: pa.RecordBatch, blocks: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [*files.columns, *zip(*blocks)], pa.schema([*files.schema, *_RUN_SCHEMA])
    )


def _check_line_length[Text: (str, bytes)](line: Text) -> Text:
    if len(line) > _LONGEST_LINE:
        raise ValueError("a single line is longer than any value that Spark can hold")
    return line


def _unescape_text(data: bytes) -> str:
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", DeprecationWarning)
        text = data.decode("unicode_escape")
    # The UTF-16 round trip combines escaped surrogate pairs and raises on a lone surrogate.
    return text.encode("utf-16", "surrogatepass").decode("utf-16")


def _find_first_part_paths(archive: ZipFile, workbook: Element) -> dict[str, str]:
    """Return the path of the first workbook part of each type, taking sheets in tab order."""
    rels = {
        rel.get("Id"): rel
        for rel in fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    }
    sheet_rel_ids = [
        value
        for sheet in workbook.iterfind("{*}sheets/*")
        for key, value in sheet.items()
        if key.endswith("}id")
    ]
    parts = {}
    for rel in [*(rels[rel_id] for rel_id in sheet_rel_ids), *rels.values()]:
        path = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
        parts.setdefault(rel.get("Type").rpartition("/")[2], path)
    return parts


def _make_cell_reader(
    archive: ZipFile, workbook: Element, parts: Mapping[str, str]
) -> Callable[[Element], str]:
    """Return a function that reads a cell as text, using the workbook's shared strings and styles."""
    value_tag, inline_tag, text_tag, run_tag = (
        workbook.tag.removesuffix("workbook") + n for n in ("v", "is", "t", "r")
    )

    def read_string(item: Element) -> str:
        return item.findtext(text_tag) or "".join(
            run.findtext(text_tag, "") for run in item.findall(run_tag)
        )

    shared_strings = (
        [*map(read_string, _iter_child_elements(archive, parts["sharedStrings"], "*"))]
        if "sharedStrings" in parts
        else ()
    )
    date_styles = (
        _find_date_style_ids(fromstring(archive.read(parts["styles"])))
        if "styles" in parts
        else ()
    )
    uses_1904_epoch = any(
        setting.get("date1904") in ("1", "true")
        for setting in workbook.iterfind("{*}workbookPr")
    )

    def read_cell(cell: Element) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(read_string, cell.findall(inline_tag)))
        value = cell.findtext(value_tag, "")
        if value and cell_type == "s":
            return shared_strings[int(value)]
        return (
            _format_serial_date(value, uses_1904_epoch)
            if cell_type == "n" and cell.get("s", "0") in date_styles
            else value
        )

    return read_cell


def _iter_child_elements(
    archive: ZipFile, path: str, parent_xpath: str
) -> Iterator[Element]:
    """Stream an element's children from an XML part, freeing processed ones to limit memory use."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(path) as part:
        while data := part.read(1 << 16):
            parser.feed(data)
            for parent in document.findall(parent_xpath):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{parent_xpath}/*")


def _find_date_style_ids(styles: Element) -> set[str]:
    """Return the ids of the cell styles that format a number as a date."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/*"):
        format_code = re.sub(
            r'"[^"]*"|\[[^]]*]|[\\_*].', "", custom_format.get("formatCode")
        )
        is_date_format[int(custom_format.get("numFmtId"))] = bool(
            re.search("[ymdhs]", format_code, re.IGNORECASE)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/*")
    )
    return {
        str(style_id)
        for style_id, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _format_serial_date(serial: str, uses_1904_epoch: bool) -> str:
    """Format an Excel serial date as ``yyyy-MM-dd HH:mm:ss``, returning invalid values unchanged."""
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    try:
        return str(epoch + timedelta(seconds=(float(serial) * 86400 + 0.5) // 1))
    except (OverflowError, ValueError):
        return serial


def _parse_column_number(letters: str) -> int:
    """Convert column letters to a number: 1 for ``A``, 27 for ``AA``, and 0 for a cell without a reference."""
    return sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )


def _join_cells(cells: dict[int, str]) -> str:
    """Join cells keyed by 1-based column, filling gaps with empty strings and dropping trailing empty cells."""
    last_column = max(cells, default=0)
    if last_column > _MAX_SHEET_COLUMNS:
        raise ValueError("a cell lies outside the largest possible worksheet")
    return CELL_BREAK.join(
        [cells.get(column, "") for column in range(1, last_column + 1)]
    ).rstrip(CELL_BREAK)
