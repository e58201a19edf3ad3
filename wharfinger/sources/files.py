"""Decode delivered files, validate them and split them into chunks of lines.

File-level work, such as finding the header or rejecting a file for one bad record, runs where the
file's bytes already are. This avoids a join and keeps a corrupt file from affecting any other. The
much heavier per-record work is done by ``records``, one chunk at a time.

A *chunk* is a row with its file's ``FILE_METADATA_COLUMNS`` and these columns:

* ``reason``: why the file is unreadable, or null.
* ``headings``: the original header fields.
* ``names``: the column name at each position, null where a column is dropped.
* ``records``: the number of records in the whole file.
* ``first_row``: the row number of the chunk's first record. Exactly one chunk per file starts at 1.
* ``lines``: the chunk's records, not yet split into fields; null if the file is unreadable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfinger.feeds.spec import Feed, FileLayout, case_by_layout
from wharfinger.functions.sql import literal, string_array
from wharfinger.operators.projection import select_once
from wharfinger.sources.archives import NO_BYTES, NOT_UTF8
from wharfinger.sources.delimited import Dialect, normalize_column_name

FILE_METADATA_COLUMNS = (
    "file_id",
    "feed",
    "folder_name",
    "file_name",
    "modified_at",
    "target",
)
CHUNK_COLUMNS = (
    *FILE_METADATA_COLUMNS,
    "reason",
    "headings",
    "names",
    "records",
    "first_row",
    "lines",
)

# Spark limits a single value to 2 GiB, so this many chunks caps each at a few tens of megabytes.
_MAX_CHUNKS = 64
_MIN_CHUNK_LINES = 2000


def decode_files(files_df: DataFrame) -> DataFrame:
    """Decode routed plain files into ``FILE_METADATA_COLUMNS`` plus either ``text`` or an error in ``damage``."""
    error_sql = f"""CASE
        WHEN coalesce(length(content), 0) = 0 THEN '{NO_BYTES}'
        WHEN NOT is_valid_utf8(string(content)) THEN '{NOT_UTF8}'
    END"""
    strip_bom_sql = "if(startswith(content, X'EFBBBF'), substring(content, 4), content)"
    text_sql = f"if(damage IS NULL, string({strip_bom_sql}), NULL) AS text"
    return files_df.withColumn("damage", F.expr(error_sql)).selectExpr(
        *FILE_METADATA_COLUMNS, text_sql, "damage"
    )


def chunk_whole_files(decoded_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Validate and chunk routed files, each of which has its full ``text`` or an error in ``damage``."""
    parsed_columns = {
        "unclosed": case_by_layout(
            feeds, lambda layout: has_unclosed_quote_sql(layout.dialect, "lines")
        ),
        "headings": case_by_layout(
            feeds, lambda layout: layout.dialect.fields("get(lines, header - 1)")
        ),
        "lines": F.expr("slice(lines, header + 1, array_size(lines))"),
    }
    parsed_df = (
        decoded_df.withColumn(
            "lines", case_by_layout(feeds, lambda layout: layout.dialect.lines("text"))
        )
        .withColumn("header", case_by_layout(feeds, _header_position_sql))
        .withColumns(parsed_columns)
        .withColumn("widest", case_by_layout(feeds, widest_line))
    )
    readable_lines = F.expr("if(reason IS NULL, lines, NULL)").alias("lines")
    return _split_into_chunks(
        select_once(
            add_validation_result(parsed_df, feeds),
            FILE_METADATA_COLUMNS,
            "reason",
            "headings",
            "names",
            readable_lines,
        )
    )


def add_validation_result(parsed_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add ``names`` and ``reason``, given ``damage``, ``unclosed``, ``header``, ``headings`` and ``widest``."""
    return parsed_df.withColumn(
        "names", case_by_layout(feeds, _column_names_sql)
    ).withColumn("reason", case_by_layout(feeds, _rejection_reason_sql))


def has_unclosed_quote_sql(dialect: Dialect, lines: str) -> str:
    """Return SQL that checks whether the last of ``lines`` ends inside a quoted field."""
    return dialect.ends_inside_quotes(f"coalesce(try_element_at({lines}, -1), '')")


def field_counts_sql(layout: FileLayout) -> str:
    """Return SQL for the field count of each record in ``lines``."""
    return f"transform(lines, line -> {layout.dialect.width('line')})"


def widest_line(layout: FileLayout) -> str:
    """Return SQL for the maximum field count in ``lines``, or null if validation does not need it."""
    return (
        f"array_max({field_counts_sql(layout)})"
        if layout.rejects_long_records
        else "int(NULL)"
    )


def most_fields(layout: FileLayout) -> str:
    """Return SQL for the maximum number of fields allowed in a chunk's records."""
    return f"array_size(names) + {layout.spare_fields}"


def header_marker_positions_sql(layout: FileLayout) -> list[str]:
    """Return SQL for the 1-based position of the first line starting with each header marker, or null if absent."""
    first_fields_sql = f"transform(lines, line -> substring_index(line, {literal(layout.dialect.separator)}, 1))"
    return [
        f"nullifzero(array_position({first_fields_sql}, {literal(marker)}))"
        for marker in layout.header_markers
    ]


def _header_position_sql(layout: FileLayout) -> str:
    """Return SQL for the header's 1-based line position: 0 if none is expected, null if it is missing."""
    if layout.fixed_names:
        return "0"
    if not layout.header_markers:
        return "if(array_size(lines) > 0, 1, NULL)"
    return f"int(coalesce({', '.join(header_marker_positions_sql(layout))}))"


def _column_names_sql(layout: FileLayout) -> str:
    if layout.fixed_names:
        return string_array(layout.fixed_names)
    name_sql = normalize_column_name(
        "nullif(heading, '')" if layout.sparse else "heading",
        layout.dots_to_underscores,
    )
    for position, override in layout.names_by_position.items():
        name_sql = f"if(place = {position}, {literal(override)}, {name_sql})"
    return f"transform(headings, (heading, place) -> {name_sql})"


def _rejection_reason_sql(layout: FileLayout) -> str:
    rejection_rules = {
        "a quoted field is never closed": "unclosed",
        "there is no header row": "header IS NULL",
        "a column name comes twice": "array_distinct(array_compact(names)) != array_compact(names)",
        **{
            f"the header lacks {name}": f"array_position(names, {literal(name)}) = 0"
            for name in layout.required
        },
    }
    if layout.rejects_long_records:
        rejection_rules["a record has too many fields"] = (
            f"widest > {most_fields(layout)}"
        )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(reason)}"
        for reason, condition in rejection_rules.items()
    )
    return f"coalesce(damage, CASE {when_clauses} END)"


def _split_into_chunks(files_df: DataFrame) -> DataFrame:
    chunk_size_sql = (
        f"greatest({_MIN_CHUNK_LINES}, int(ceil(array_size(lines) / {_MAX_CHUNKS})))"
    )
    chunks_sql = f"""transform(
        sequence(1, greatest(array_size(lines), 1), {chunk_size_sql}),
        start -> named_struct('first_row', bigint(start), 'lines', slice(lines, start, {chunk_size_sql})))"""
    with_counts_df = files_df.withColumn("records", F.array_size("lines").cast("long"))
    return with_counts_df.selectExpr(
        *FILE_METADATA_COLUMNS,
        "reason",
        "headings",
        "names",
        "records",
        f"inline_outer({chunks_sql})",
    )
