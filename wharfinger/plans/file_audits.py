"""Data quality reports on delivered files, for review before loading or as feedback to the sender."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfinger.feeds.spec import Feed, FileLayout, case_by_feed, case_by_layout
from wharfinger.functions.sql import string_array
from wharfinger.functions.times import day_first_time
from wharfinger.operators.dedup import find_duplicate_rows
from wharfinger.session import checkpoint
from wharfinger.sources.archives import CELL_BREAK, ROW_BREAK
from wharfinger.sources.delimited import null_if_token
from wharfinger.sources.files import field_counts_sql, most_fields
from wharfinger.sources.records import RECORD_KEY, explode_lines, split_fields


def validate_files(chunks_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Report each file's total and malformed record counts, or the reason it is unreadable."""

    def build_widths_sql(layout: FileLayout) -> str:
        return (
            "if(reason IS NULL, array(), NULL)"
            if layout.sparse
            else field_counts_sql(layout)
        )

    return (
        chunks_df.withColumns(
            {
                "widths": case_by_layout(feeds, build_widths_sql),
                "most": case_by_layout(feeds, most_fields),
            }
        )
        .groupBy(
            "file_id",
            "file_name",
            "target",
            F.isnull("reason").alias("readable"),
            "reason",
            "records",
        )
        .agg(
            F.expr(
                "sum(array_size(filter(widths, width -> width < array_size(names)))) AS short_records"
            ),
            F.expr(
                "sum(array_size(filter(widths, width -> width > most))) AS long_records"
            ),
        )
    )


def find_records_with_extra_fields(
    chunks_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return the records that loads skip for having too many fields, with all raw field values."""
    has_extra_fields = case_by_layout(
        feeds, lambda layout: f"{layout.dialect.width('line')} > {most_fields(layout)}"
    )
    return (
        explode_lines(chunks_df)
        .filter(has_extra_fields)
        .withColumn("fields", split_fields(feeds))
        .selectExpr(
            "feed",
            "file_name",
            "row_idx",
            "array_size(fields) AS field_count",
            "fields",
        )
    )


def sheet_cells(sheet_chunks_df: DataFrame) -> DataFrame:
    """Explode unpacked workbook chunks into one row per non-empty cell. Rows are 1-based and columns 0-based."""
    return (
        sheet_chunks_df.join(
            sheet_chunks_df.filter("damage IS NOT NULL"), "file_id", "left_anti"
        )
        .hint("rebalance", "file_id", "place")
        .select(
            "file_id",
            "place",
            F.posexplode(F.split("text", ROW_BREAK)).alias("above", "line"),
        )
        .select(
            "file_id",
            (F.col("place") + F.col("above") + 1).cast("int").alias("sheet_row"),
            F.posexplode(F.split("line", CELL_BREAK)).alias("sheet_column", "value"),
        )
        .filter("value != ''")
    )


def header_counts(files_df: DataFrame) -> DataFrame:
    """Count occurrences of each ``heading`` in readable files, with its ``column_name`` (null if dropped)."""
    header_pairs_sql = "inline(arrays_zip(headings, names)) AS (heading, column_name)"
    headers_df = files_df.filter("reason IS NULL").selectExpr(
        "target", header_pairs_sql
    )
    return headers_df.groupBy(headers_df.columns).agg(F.count("*").alias("occurrences"))


def null_token_counts(chunks_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Count occurrences of each null ``token`` in each feed's raw fields."""
    tokens_sql = (
        f"explode(filter(fields, field -> {null_if_token('field')} IS NULL)) AS token"
    )
    tokens_df = (
        explode_lines(chunks_df)
        .withColumn("fields", split_fields(feeds))
        .selectExpr("target", tokens_sql)
    )
    return tokens_df.groupBy(tokens_df.columns).agg(F.count("*").alias("field_count"))


def header_drift(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Detect schema drift between readable files and their raw table: missing, extra or moved columns.

    A column counts as moved only if its position among the shared columns differs, so adding or
    dropping a column does not flag the others.
    """
    column_name = F.col("column_name")
    file_position = F.array_position("names", column_name)
    table_position = F.array_position("known", column_name)
    drift = (
        F.when(file_position == 0, "missing")
        .when(table_position == 0, "extra")
        .when(
            F.array_position("file_order", column_name)
            != F.array_position("table_order", column_name),
            "moved",
        )
    )
    return (
        files_df.withColumn(
            "known", case_by_feed(feeds, lambda feed: string_array(feed.columns))
        )
        .filter("reason IS NULL AND array_compact(names) != known")
        .withColumns(
            {
                "file_order": F.array_intersect("names", "known"),
                "table_order": F.array_intersect("known", "names"),
            }
        )
        .withColumn(
            "column_name", F.explode(F.array_union(F.array_compact("names"), "known"))
        )
        .select(
            "file_id",
            "target",
            column_name,
            drift.alias("drift"),
            F.get("headings", (file_position - 1).cast("int")).alias("heading"),
        )
        .filter("drift IS NOT NULL")
    )


def dedup_counts(files_df: DataFrame, duplicate_keys_df: DataFrame) -> DataFrame:
    """Count initial, duplicate, removed and final rows per readable file, given the ``repeated_keys`` output."""
    duplicate_counts_df = duplicate_keys_df.groupBy("file_id").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("keys")
    )
    return files_df.join(duplicate_counts_df, "file_id", "left").selectExpr(
        "file_name",
        "target",
        "records AS initial_rows",
        "zeroifnull(copies) AS duplicate_rows",
        "zeroifnull(copies - keys) AS removed_rows",
        "records - zeroifnull(copies - keys) AS final_rows",
    )


def duplicate_records(keyed_lines_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return every record whose key is duplicated within its file, flagging conflicting duplicates."""
    padded_fields_sql = f"zip_with(fields, sequence(1, header_width), (field, place) -> {null_if_token('field')})"
    row_hash_sql = f"md5(to_json({padded_fields_sql})) AS digest"
    fields_df = keyed_lines_df.withColumn("fields", split_fields(feeds))
    records_df = checkpoint(
        fields_df.selectExpr(
            *RECORD_KEY, "file_name", "target", "row_idx", row_hash_sql
        )
    )
    return find_duplicate_rows(records_df, RECORD_KEY, "row_idx", "digest").select(
        "file_name",
        "row_idx",
        "target",
        "extraction_date",
        "entity_key",
        "copies",
        "kept",
        "conflicting",
    )


def find_key_violations(keyed_lines_df: DataFrame) -> DataFrame:
    """Return one row per record and violation that would fail the strict models or exclude it from the history."""
    extraction_date = F.col("extraction_date")
    violations = F.array(
        F.when(F.col("entity_key").isNull(), "null_key"),
        F.when(extraction_date.isNull(), "null_date").when(
            day_first_time("extraction_date").isNull(), "bad_date"
        ),
    )
    return keyed_lines_df.select(
        "file_name",
        "row_idx",
        F.explode(F.array_compact(violations)).alias("problem"),
        "target",
        extraction_date,
        "entity_key",
    )
