"""Builders for small test inputs. All data here, including the malformed data, is synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wharfinger import LandingTable, schemas
from wharfinger.feeds import Feed

RUN_TIME = datetime(2025, 11, 10, 16, tzinfo=UTC)
YESTERDAY = datetime(2025, 11, 9, 16, tzinfo=UTC)

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_archive(members: Mapping[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook_from_xml(
    rows_xml: str, shared_strings_xml: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX workbook with the given rows in its first sheet, which is stored as ``sheet2.xml``.

    Styles 1 and 2 are date formats; style 3 is a number format that only resembles one.
    """
    parts = [
        ("worksheet", "sheet1"),
        ("worksheet", "sheet2"),
        ("styles", "styles"),
        ("sharedStrings", "texts"),
    ]
    relationships = "".join(
        f'<Relationship Id="{name}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{name}.xml"/>'
        for kind, name in parts
    )
    sheets = '<sheets><sheet r:id="sheet2"/><sheet r:id="sheet1"/></sheets>'
    formats = '<numFmt numFmtId="164" formatCode="dd/mm/yy"/><numFmt numFmtId="165" formatCode="0 &quot;days&quot;"/>'
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 22, 164, 165))
    style_sheet = f"<styleSheet {_SPREADSHEET_XMLNS}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>"
    return make_archive(
        {
            "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{settings}{sheets}</workbook>',
            "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
            "xl/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData><row><c><v>9</v></c></row></sheetData></worksheet>",
            "xl/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            "xl/styles.xml": style_sheet,
            "xl/texts.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
        }
    )


def make_workbook(*rows: Sequence[str | float | None]) -> bytes:
    """Build an XLSX workbook of up to 26 columns. None omits the cell; floats are written as Excel serial dates."""

    def render_cell(address: str, value: str | float | None) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return (
            ""
            if value is None
            else f'<c r="{address}" s="{int(isinstance(value, float))}"><v>{value}</v></c>'
        )

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(65 + col_idx)}{row_number}", value)
            for col_idx, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return make_workbook_from_xml(
        "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
    )


def make_landed_file(
    feed: str, name: str, content: bytes | str | None, modified_at: datetime = YESTERDAY
) -> dict:
    """Build a landed file record without ``file_id``, using the timestamp format of its landing area's server."""
    epoch = str(int(modified_at.timestamp()))
    listed_times = {"a": epoch, "b": epoch, "d": f"213 {modified_at:%Y%m%d%H%M%S}"}
    return {
        "feed": feed,
        "folder_name": f"/in/{feed}",
        "file_name": name,
        "listed_time": listed_times.get(feed, f"{modified_at:%Y-%m-%dT%H:%M:%SZ}"),
        "content": content.encode() if isinstance(content, str) else content,
    }


def landing(spark: SparkSession, *files: dict) -> LandingTable:
    entries = [{"file_id": file_id, **file} for file_id, file in enumerate(files)]
    return LandingTable(make_df(spark, entries, schemas.LANDED_FILES_SCHEMA))


def make_raw_df(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    """Build a raw DataFrame from partial rows. By default, they are consecutive records of one source file."""
    load_metadata = {
        "last_updated_datetime": "2025-10-31 16:00:00.000000+00:00",
        "source_file": "stored.csv",
        "batch_id": "stored",
    }
    return make_df(
        spark,
        [
            {**load_metadata, "row_idx": row_idx, **row}
            for row_idx, row in enumerate(rows, 1)
        ],
        feed.raw_schema,
    )


def make_ad_report(*campaigns: dict | None) -> str:
    """Build the JSON response body of an ad report."""
    return json.dumps({"data": {"advertisable": {"byEID": {"campaigns": campaigns}}}})


def make_campaign(
    eid: str | None, *ad_groups: Sequence[dict | None] | None, **fields: str
) -> dict:
    return {"eid": eid, "adgroups": [{"ads": ads} for ads in ad_groups], **fields}


def make_ad(eid: str, *clicks: int) -> dict:
    """Build an ad with one metrics entry per click count, at a cost of 0.25 per click."""
    return {
        "eid": eid,
        "metrics": {
            "byDate": [{"clicks": count, "cost": count / 4} for count in clicks]
        },
    }


def make_df(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow so that the data stays in the JVM and actions need no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
