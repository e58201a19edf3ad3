"""Character-by-character reference parser for landed files, independent of Spark and the library's logic."""

from __future__ import annotations

import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from xml.etree import ElementTree

from tests.support.delivered import COLUMNS, NULL_TOKENS

ENTITY_KEYS = {
    "Transaction": "item_technical_number",
    "Actions": "unique_action_code",
    "KPI": "technical_company_number",
}

_HEADER_MARKERS = {"c": ["Date/time read"], "e": ["Vendor Doc ID", "Group Doc ID"]}
_POSITIONAL_NAMES = {
    "c": dict(
        enumerate(["firm_address", "firm_city", "firm_state", "firm_country"], 10)
    ),
    "e": {0: "vendor_doc_id"} | dict.fromkeys([1, 4, 5, 7, 11]),
}


@dataclass
class ParsedFile:
    """Parse result for a landed file routed to a target. ``listed`` holds its row in the file listing."""

    listed: dict
    target: str
    name: str
    readable: bool = False
    cells: dict[tuple[int, int], str] = field(default_factory=dict)
    headings: list[str] = field(default_factory=list)
    names: list[str | None] = field(default_factory=list)
    records: list[list[str]] = field(default_factory=list)

    def is_short(self, fields: list[str]) -> bool:
        return self.target not in _HEADER_MARKERS and len(fields) < len(self.names)

    def is_long(self, fields: list[str]) -> bool:
        return self.target not in _HEADER_MARKERS and len(fields) > (
            11 if self.target == "b" else len(self.names)
        )

    def rows(self) -> list[dict]:
        """Return records as dicts with ``source_file``, ``row_idx`` and ``key``, skipping any with too many fields."""
        rows = []
        for row_idx, fields in enumerate(self.records, 1):
            values = [None if text in NULL_TOKENS else text for text in fields] + [
                None
            ] * len(self.names)
            if self.target == "b" and values[10] is not None:
                values[8:10] = (
                    f"{(values[8] or '').strip()}:{values[9] or ''}",
                    values[10],
                )
            row = dict.fromkeys(COLUMNS[self.target]) | dict(zip(self.names, values))
            key = row.get("extraction_date"), row.get(ENTITY_KEYS.get(self.target))
            if not self.is_long(fields):
                rows.append(
                    row | {"source_file": self.name, "row_idx": row_idx, "key": key}
                )
        return rows

    def groups(self) -> list[list[dict]]:
        """Group an extract's rows by extraction date and entity key."""
        rows_by_key = {}
        for row in self.rows():
            rows_by_key.setdefault(row["key"], []).append(row)
        return list(rows_by_key.values())

    def loaded_rows(self) -> list[dict]:
        return (
            [group[0] for group in self.groups()]
            if self.target in ENTITY_KEYS
            else self.rows()
        )


def read_file(listing_row: dict, content: bytes | None) -> ParsedFile:
    file = ParsedFile(listing_row, listing_row["target"], listing_row["file_name"])
    try:
        _read(file, content or b"")
    except (ValueError, LookupError, zipfile.BadZipFile, ElementTree.ParseError):
        return ParsedFile(listing_row, file.target, file.name, cells=file.cells)
    file.readable = True
    return file


def parse_delimited_text(
    text: str, delimiter: str, allow_quoting: bool = True
) -> list[list[str]]:
    """The fields of each non-empty record; an unclosed quote raises ValueError."""
    records, fields, state = [], [""], "new record"
    for token in re.findall(r"\r\n|.", text, re.DOTALL) + ["\n"]:
        if state == "in quotes":
            state = "after quotes" if token == '"' else state
            fields[-1] += token.strip('"')
        elif token in ("\n", "\r\n"):
            records += [] if state == "new record" else [fields]
            fields, state = [""], "new record"
        elif token == delimiter:
            fields.append("")
            state = "new field"
        elif token == '"' and allow_quoting and state != "plain":
            fields[-1] += '"' if state == "after quotes" else ""
            state = "in quotes"
        else:
            fields[-1] += token
            state = "plain"
    if state == "in quotes":
        raise ValueError("unclosed quote")
    return records


def _read(file: ParsedFile, content: bytes) -> None:
    is_extract = file.target in ENTITY_KEYS
    if file.target == "b":
        archive = zipfile.ZipFile(io.BytesIO(content))
        file.names = list(COLUMNS["b"])
        file.records = parse_delimited_text(
            archive.read(archive.namelist()[0]).decode("unicode_escape"), "|"
        )
        return
    if file.target in _HEADER_MARKERS:
        file.cells = _read_cells(zipfile.ZipFile(io.BytesIO(content)))
        widths = {row: column + 1 for row, column in sorted(file.cells)}
        lines = [
            [file.cells.get((row, column), "") for column in range(width)]
            for row, width in widths.items()
        ]
        header_indices = [
            i
            for marker in _HEADER_MARKERS[file.target]
            for i, line in enumerate(lines)
            if line[0] == marker
        ]
        lines = lines[header_indices[0] :]
    else:
        lines = parse_delimited_text(
            content.decode("utf-8-sig"),
            ";" if is_extract else ",",
            file.target != "Transaction",
        )

    file.headings, *file.records = lines
    positional_names = _POSITIONAL_NAMES.get(file.target, {})
    for col_idx, header in enumerate(file.headings):
        name = re.sub(
            "[()/]", "", header.lower().replace(" ", "_").replace("#_", "number_of_")
        )
        name = re.sub("[-.]" if is_extract else "-", "_", name)
        file.names.append(
            positional_names.get(
                col_idx, None if positional_names and not header else name
            )
        )

    column_names = [name for name in file.names if name is not None]
    if len(set(column_names)) < len(column_names):
        raise ValueError("repeated column")
    if is_extract and {"extraction_date", ENTITY_KEYS[file.target]} - set(column_names):
        raise ValueError("no key")
    if is_extract and any(map(file.is_long, file.records)):
        raise ValueError("over-long record")


def _read_cells(workbook: zipfile.ZipFile) -> dict[tuple[int, int], str]:
    def read_part(path: str) -> ElementTree.Element:
        return ElementTree.fromstring(workbook.read(f"xl/{path}"))

    relationships = list(read_part("_rels/workbook.xml.rels"))
    first_sheet_attrs = read_part("workbook.xml").find(".//{*}sheet").attrib.values()
    sheet = read_part(
        next(
            rel.get("Target")
            for rel in relationships
            if rel.get("Id") in first_sheet_attrs
        )
    )
    shared_strings = [
        item
        for rel in relationships
        if rel.get("Type").endswith("Strings")
        for item in read_part(rel.get("Target"))
    ]

    cells = {}
    for cell in sheet.iterfind(".//{*}c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.get("r")).groups()
        column = (
            sum(
                (int(letter, 36) - 9) * 26**power
                for power, letter in enumerate(reversed(letters))
            )
            - 1
        )
        text = "".join(cell.itertext())
        if cell.get("t") == "s":
            text = "".join(shared_strings[int(text)].itertext())
        elif cell.get("s") in ("1", "2"):
            text = f"{datetime(1899, 12, 30) + timedelta(days=float(text), seconds=0.5):%Y-%m-%d %H:%M:%S}"
        if text:
            cells[int(row), column] = text
    return cells
