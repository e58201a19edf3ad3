"""Parse chunks of lines into numbered records and project them onto a feed's columns.

Each file is parsed using its own header. Column positions are resolved once per chunk, so a single
pass handles any mix of files with reordered, extra or missing columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfinger.feeds.spec import Feed, belongs_to_feeds, case_by_feed, case_by_layout
from wharfinger.functions.sql import string_array
from wharfinger.operators.dedup import drop_duplicate_rows, find_duplicate_keys
from wharfinger.operators.joins import lookup_join
from wharfinger.operators.projection import select_once
from wharfinger.schemas import LOAD_COLUMNS
from wharfinger.sources.delimited import null_if_token
from wharfinger.sources.files import most_fields

# Deduplication key: only the first record per key in an extract is loaded.
RECORD_KEY = ("file_id", "extraction_date", "entity_key")


def repartition_chunks(chunks: DataFrame) -> DataFrame:
    """Rebalance chunks across partitions so that a large file is processed in parallel."""
    return chunks.drop("headings").hint("rebalance", "file_id", "first_row")


def get_file_outcomes(chunks: DataFrame) -> DataFrame:
    """Return one row per file with the file-level columns of its first chunk."""
    return chunks.filter("first_row = 1").drop("first_row", "lines")


def reject_files(chunks: DataFrame, file_errors: DataFrame) -> DataFrame:
    """Mark the chunks of each file in ``file_errors`` (file_id, fault) as unreadable, keeping any existing reason."""
    updates = {
        "reason": F.coalesce("reason", "fault"),
        "lines": F.when(F.isnull("fault"), F.col("lines")),
    }
    return (
        lookup_join(chunks, file_errors, ["file_id"]).withColumns(updates).drop("fault")
    )


def find_new_columns(files: DataFrame, feed: Feed) -> list[str]:
    """Return the sorted column names that appear in a feed's readable files but not in its schema."""
    valid_files = files.filter(belongs_to_feeds([feed])).filter("reason IS NULL")
    return sorted(
        name
        for (name,) in valid_files.selectExpr(
            f"explode({_extra_column_names_sql(feed.columns)})"
        )
        .distinct()
        .collect()
    )


def explode_lines(chunks: DataFrame) -> DataFrame:
    """Return one row per record with its chunk's columns, its ``line`` and its number in the file, ``row_idx``."""
    chunk_columns = [
        name for name in chunks.columns if name not in ("first_row", "lines")
    ]
    exploded = chunks.selectExpr(
        *chunk_columns, "first_row", "posexplode(lines) AS (place, line)"
    )
    return exploded.selectExpr(*chunk_columns, "line", "first_row + place AS row_idx")


def split_fields(feeds: Sequence[Feed]) -> Column:
    """Split ``line`` into its raw fields using its feed's dialect."""
    return case_by_layout(feeds, lambda layout: layout.dialect.fields("line"))


def extract_record_keys(chunks: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the numbered lines of feeds that define a record key, with their ``RECORD_KEY`` columns.

    Lines are split only as far as the last key field.
    """
    feed_chunks = chunks.filter(belongs_to_feeds(feeds)).withColumn(
        "header_width", F.array_size("names")
    )
    return _explode_lines_with_keys(
        feed_chunks, feeds, ["file_id", "file_name", "target", "header_width"]
    )


def repeated_keys(chunks: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per duplicated ``RECORD_KEY``, with its file name, ``copies`` and ``first_row_idx``."""
    return find_duplicate_keys(
        extract_record_keys(chunks, feeds),
        ["file_name", "target", *RECORD_KEY],
        "row_idx",
    )


def parse_feed_records(
    chunks: DataFrame,
    feed: Feed,
    *,
    repeats: DataFrame | None = None,
    extra_names: Sequence[str] = (),
    keep_others: bool = False,
) -> DataFrame:
    """Parse a feed's records into its columns, followed by any extra columns, ``source_file`` and ``row_idx``.

    Null tokens, absent columns and the missing fields of short records become null. Records with too
    many fields are dropped.

    Args:
        repeats: Duplicate keys from ``repeated_keys``. If given, only the first record per key is kept.
        extra_names: Additional columns to read. A name that is empty or collides with a load column
            gets the prefix ``delivered_``.
        keep_others: Whether to append a file's remaining columns as the map ``other_columns``.
    """
    column_names = [*feed.columns, *extra_names]
    field_exprs = {
        name: f"get(picked, {index})" for index, name in enumerate(column_names)
    }
    records = _project_records(chunks, feed, column_names, repeats)

    columns = {
        f"delivered_{name}" if name in ("", *LOAD_COLUMNS) else name: expr
        for name, expr in field_exprs.items()
    }
    columns |= {"source_file": "file_name", "row_idx": "row_idx"}
    if keep_others:
        columns["other_columns"] = (
            f"map_from_arrays(others, slice(picked, {len(column_names) + 1}, array_size(others)))"
        )
    return records.selectExpr(*columns.values()).toDF(*columns)


def _explode_lines_with_keys(
    chunks: DataFrame, feeds: Sequence[Feed], chunk_columns: Sequence[str]
) -> DataFrame:
    """Explode chunks into numbered lines, keeping ``chunk_columns`` and adding the two key fields."""
    positions = case_by_feed(
        feeds, lambda feed: _column_positions_sql(string_array(feed.record_key))
    )
    lines = explode_lines(chunks.withColumn("key_positions", positions))
    split_limit = "array_max(key_positions) + 2"
    key = case_by_layout(
        feeds,
        lambda layout: _select_fields_sql(
            layout.dialect.fields("line", split_limit), "key_positions"
        ),
    )
    passthrough_columns = (*chunk_columns, "row_idx", "line")
    keyed_lines = select_once(lines, passthrough_columns, key.alias("key"))
    return keyed_lines.selectExpr(
        *passthrough_columns, "key[0] AS extraction_date", "key[1] AS entity_key"
    )


def _project_records(
    chunks: DataFrame,
    feed: Feed,
    column_names: Sequence[str],
    repeats: DataFrame | None,
) -> DataFrame:
    """Extract each well-formed record's values into ``picked``: ``column_names`` first, then its file's ``others``."""
    layout = feed.layout
    chunk_exprs = {
        "others": F.expr(_extra_column_names_sql(column_names)),
        "positions": F.expr(
            _column_positions_sql(
                f"concat({string_array(column_names)}, {_extra_column_names_sql(column_names)})"
            )
        ),
        "most_fields": F.expr(most_fields(layout)),
    }
    feed_chunks = chunks.filter(belongs_to_feeds([feed])).withColumns(chunk_exprs)
    fields = layout.dialect.fields("line")
    if feed.record_key and repeats is not None:
        # Deduplicate first so that each line is fully split only once.
        keyed_lines = _explode_lines_with_keys(
            feed_chunks, [feed], ["file_id", "file_name", *chunk_exprs]
        )
        lines = drop_duplicate_rows(keyed_lines, repeats, RECORD_KEY, "row_idx")
    else:
        lines = explode_lines(feed_chunks)
    if layout.skips_long_records:
        lines = lines.filter(f"{layout.dialect.width('line')} <= most_fields")
    if layout.mend:
        lines = lines.withColumn(
            "fields", F.expr(f"transform({fields}, field -> {null_if_token('field')})")
        )
        fields = layout.mend("fields")
    return select_once(
        lines,
        ["file_id", "file_name", "row_idx", "others"],
        F.expr(_select_fields_sql(fields)).alias("picked"),
    )


def _extra_column_names_sql(known_columns: Sequence[str]) -> str:
    return f"array_except(array_compact(names), {string_array(known_columns)})"


def _column_positions_sql(columns_sql: str) -> str:
    """Build SQL for the zero-based index in a file's ``names`` of each name in ``columns_sql``, or -1 if absent."""
    return f"transform({columns_sql}, name -> int(array_position(names, name)) - 1)"


def _select_fields_sql(fields: str, positions: str = "positions") -> str:
    """Build SQL that selects the fields at ``positions``. Out-of-range positions and null tokens yield null."""
    # Passing the fields through an outer lambda splits the line once instead of once per position.
    return f"transform(array({fields}), parts -> transform({positions}, i -> {null_if_token('get(parts, i)')}))[0]"
