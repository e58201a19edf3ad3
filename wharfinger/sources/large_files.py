"""Read text files of any size in parallel, with each task handling part of a file.

Spark's text source, or the task that unpacks an archive, splits a file at line breaks, and the blocks of
lines become chunks. File-level properties, such as the header or which line breaks fall inside a quoted
field, are derived from one summary row per chunk.
The output matches that of ``chunk_whole_files`` except for the chunk boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.feeds.spec import Feed, FileLayout
from wharfinger.operators.projection import select_once
from wharfinger.session import checkpoint
from wharfinger.sources.archives import NOT_UTF8
from wharfinger.sources.delimited import Dialect
from wharfinger.sources.files import (
    CHUNK_COLUMNS,
    FILE_METADATA_COLUMNS,
    has_unclosed_quote_sql,
    header_marker_positions_sql,
    widest_line,
    add_validation_result,
)

_CHUNK_LINES = 10_000

_CHUNK_KEY = ["file_id", "place"]
_CONCAT_TEXT_EXPR = (
    "array_join(sort_array(collect_list(struct(position, text))).text, '') AS text"
)

# Prepend a quote to parse a block as if it started inside a quoted field.
_QUOTE_PREFIXED_TEXT_EXPR = """'"' || text"""


def chunk_split_files(files: DataFrame, lines: DataFrame, feed: Feed) -> DataFrame:
    """Build chunks for a feed's routed ``files`` from a text scan of their ``lines``.

    ``lines`` has a ``file_id``, the LF-delimited ``value``, and the byte offset of its ``split``. It
    must not have been shuffled, because row order within a split is the only record of line order.
    """
    return chunk_text_blocks(files, _group_lines_into_blocks(lines), feed)


def chunk_text_blocks(files: DataFrame, blocks: DataFrame, feed: Feed) -> DataFrame:
    """Build chunks for a feed's routed ``files`` from ``blocks`` of whole lines (file_id, place, text, damage)."""
    dialect = feed.layout.dialect
    blocks = checkpoint(
        blocks.selectExpr(*_CHUNK_KEY, "coalesce(text, '') AS text", "damage")
    )
    if dialect.quoted:
        blocks = checkpoint(_align_record_boundaries(blocks, dialect))
    chunks = select_once(
        blocks, [*_CHUNK_KEY, "damage"], F.expr(dialect.lines("text")).alias("lines")
    )
    # Join only the summaries on file_id, to avoid shuffling all of a file's text to one task.
    summaries = _compute_chunk_stats(chunks, feed.layout).join(
        files.select(*FILE_METADATA_COLUMNS), "file_id"
    )
    return (
        chunks.select(*_CHUNK_KEY, "lines")
        .join(add_validation_result(summaries, [feed]), _CHUNK_KEY)
        .withColumn("first_row", F.expr("greatest(lines_before - header, 0) + 1"))
        .withColumn(
            "lines",
            F.expr(
                "slice(lines, int(greatest(header - lines_before, 0)) + 1, array_size(lines))"
            ),
        )
        .filter("if(reason IS NULL AND records > 0, array_size(lines) > 0, is_first)")
        .withColumns(
            {
                name: F.expr(f"if(reason IS NULL, {name}, NULL)")
                for name in ("records", "lines")
            }
        )
        .select(*CHUNK_COLUMNS)
    )


def _group_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Concatenate consecutive lines into ``text`` blocks, with each block's position in the file as ``place``."""
    return (
        lines.withColumns(
            {
                "position": F.monotonically_increasing_id(),
                "text": F.concat("value", F.lit("\n")),
            }
        )
        .groupBy(
            "file_id",
            F.expr(f"struct(split, position div {_CHUNK_LINES})").alias("place"),
        )
        .agg(
            F.expr(_CONCAT_TEXT_EXPR),
            F.when(~F.bool_and(F.is_valid_utf8("value")), NOT_UTF8).alias("damage"),
        )
    )


def _align_record_boundaries(blocks: DataFrame, dialect: Dialect) -> DataFrame:
    """For each block that starts inside a quoted field, move the rest of that record to its ``owner`` block.

    An unclosed field can span the whole file, which is unreadable anyway, so its remainder is dropped.
    """
    rest_length = F.expr(
        f"if(is_inside, length({dialect.lines(_QUOTE_PREFIXED_TEXT_EXPR)}[0]) - 1, 0)"
    )
    fragments_sql = """inline(array(
        named_struct('place', coalesce(owner, place), 'text', if(never_closed, '', left(text, rest_length))),
        named_struct('place', place, 'text', substring(text, rest_length + 1))))"""
    return (
        blocks.join(_resolve_quote_states(blocks, dialect), _CHUNK_KEY)
        .withColumn("rest_length", rest_length)
        .selectExpr("file_id", "damage", "place AS position", fragments_sql)
        .groupBy(_CHUNK_KEY)
        .agg(F.expr(_CONCAT_TEXT_EXPR), F.max("damage").alias("damage"))
    )


def _resolve_quote_states(blocks: DataFrame, dialect: Dialect) -> DataFrame:
    """Determine whether each block starts inside a quoted field, and the last earlier block where a record starts.

    A task cannot tell this locally, so it speculatively parses its block from both start states (Ge et al., 2019).
    A block then either ends in the same state both ways, which resolves it, or preserves or inverts the start state.
    """
    parse_exprs = [
        F.expr(dialect.lines("text")).alias("outside"),
        F.expr(dialect.lines(_QUOTE_PREFIXED_TEXT_EXPR)).alias("inside"),
    ]
    transitions = select_once(blocks, _CHUNK_KEY, *parse_exprs).selectExpr(
        *_CHUNK_KEY,
        f"{has_unclosed_quote_sql(dialect, 'outside')} AS opens",
        f"{has_unclosed_quote_sql(dialect, 'inside')} AS stays_open",
        "array_size(inside) > 1 AS goes_on",
    )
    file_window = Window.partitionBy("file_id").orderBy("place")
    resolved = F.last(
        F.expr("if(opens = stays_open, opens != flipped, NULL)"), ignorenulls=True
    ).over(file_window)
    owner = F.last(
        F.expr("if(goes_on OR NOT is_inside, place, NULL)"), ignorenulls=True
    )
    return (
        transitions.withColumn(
            "flipped",
            F.expr("count_if(opens AND NOT stays_open)").over(file_window) % 2 == 1,
        )
        .withColumn(
            "ends_inside", F.coalesce(resolved, F.lit(False)) != F.col("flipped")
        )
        .withColumn("is_inside", F.lag("ends_inside", default=False).over(file_window))
        .select(
            *_CHUNK_KEY,
            "is_inside",
            owner.over(file_window.rowsBetween(Window.unboundedPreceding, -1)).alias(
                "owner"
            ),
            F.max_by("ends_inside", "place")
            .over(Window.partitionBy("file_id"))
            .alias("never_closed"),
        )
    )


def _compute_chunk_stats(chunks: DataFrame, layout: FileLayout) -> DataFrame:
    """Return one row per chunk with its line offset and file-level statistics."""
    file_window = Window.partitionBy("file_id")
    size = F.col("size")
    chunk_stats = chunks.select(
        *_CHUNK_KEY,
        "damage",
        F.array_size("lines").alias("size"),
        F.expr(_header_candidate_sql(layout)).alias("candidate"),
        F.expr(widest_line(layout)).alias("widest"),
        F.expr(has_unclosed_quote_sql(layout.dialect, "lines")).alias("unclosed"),
    ).withColumn("lines_before", F.sum(size).over(file_window.orderBy("place")) - size)
    header = F.min(
        F.col("candidate").withField(
            "number", F.expr("lines_before + candidate.number")
        )
    ).over(file_window)
    file_stats = {
        "is_first": F.col("place") == F.min("place").over(file_window),
        "header": header["number"],
        "header_line": header["line"],
        "records": F.sum(size).over(file_window) - header["number"],
        **{
            name: F.max(name).over(file_window)
            for name in ("widest", "damage", "unclosed")
        },
    }
    return chunk_stats.withColumns(file_stats).withColumn(
        "headings", F.expr(layout.dialect.fields("header_line"))
    )


def _header_candidate_sql(layout: FileLayout) -> str:
    """Build SQL for the best header candidate among a chunk's ``lines``, or null if there is none."""
    if layout.fixed_names:
        return "struct(0 AS rank, 0 AS number, string(NULL) AS line)"
    positions = header_marker_positions_sql(layout) or [
        "if(array_size(lines) > 0, 1, NULL)"
    ]
    candidate = "(number, rank) -> struct(rank AS rank, number AS number, get(lines, int(number) - 1) AS line)"
    return f"get(filter(transform(array({', '.join(positions)}), {candidate}), found -> found.number > 0), 0)"
