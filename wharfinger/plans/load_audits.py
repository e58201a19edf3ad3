"""Audit reports on loaded data: completeness, latency and profiles of the raw string values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.feeds.spec import Feed
from wharfinger.functions.sql import column_array, literal, string_array
from wharfinger.functions.text import amount
from wharfinger.functions.times import (
    day_first_date,
    parse_load_date,
    detect_lenient_format,
    loose_time,
)
from wharfinger.operators.dedup import find_duplicate_keys
from wharfinger.operators.joins import lookup_join, bloom_filter_rows
from wharfinger.operators.projection import select_once
from wharfinger.plans.readership import ReadershipModel
from wharfinger.schemas import LOAD_TIMESTAMP_COLUMN

# A callable that returns a feed's raw table.
RawTables = Callable[[Feed], DataFrame]


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def reconcile_loads(
    read_raw_table: RawTables, feeds: Sequence[Feed], ledger_df: DataFrame
) -> DataFrame:
    """Reconcile the raw tables with one environment's ledger, returning a status per file and batch."""
    raw_dfs = [
        read_raw_table(feed).select(
            F.lit(feed.area), "source_file", "batch_id", F.lit(False)
        )
        for feed in feeds
    ]
    entries_df = ledger_df.select(
        "feed", "file_name", "batch_id", F.lit(True).alias("is_entry")
    )
    status = (
        F.when(F.col("ledger_entries") == 0, "unlogged")
        .when(F.col("raw_rows") == 0, "no_rows")
        .when(F.col("ledger_entries") > 1, "logged_twice")
        .otherwise("ok")
    )
    return (
        _union_all([entries_df, *raw_dfs])
        .groupBy("feed", "file_name", "batch_id")
        .agg(
            F.count_if(~F.col("is_entry")).alias("raw_rows"),
            F.count_if("is_entry").alias("ledger_entries"),
        )
        .withColumn("status", status)
    )


def with_row_counts(
    files_df: DataFrame, read_raw_table: RawTables, feeds: Sequence[Feed]
) -> DataFrame:
    """Add each file's ``row_count`` from the raw tables, joining on ``feed`` and ``file_name``."""
    raw_df = _union_all(
        read_raw_table(feed).select(F.lit(feed.area), "source_file") for feed in feeds
    ).toDF("feed", "file_name")
    counts_df = raw_df.groupBy(raw_df.columns).agg(F.count("*").alias("row_count"))
    return files_df.join(counts_df, raw_df.columns, "left").fillna({"row_count": 0})


def find_unlogged_loads(
    raw_df: DataFrame, feed: Feed, ledger_df: DataFrame
) -> DataFrame:
    """Return the ``source_file`` and ``batch_id`` of loads that an interrupted run appended but never logged."""
    logged_df = ledger_df.filter(F.col("feed") == feed.area).select(
        F.col("file_name").alias("source_file"), "batch_id"
    )
    return (
        raw_df.select(logged_df.columns)
        .distinct()
        .join(logged_df, logged_df.columns, "left_anti")
    )


def split_by_loads(
    raw_df: DataFrame, loads_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows by whether they belong to the given loads, returning ``(unmatched, matched)``."""
    return lookup_join(raw_df, loads_df, loads_df.columns, "left_anti"), lookup_join(
        raw_df, loads_df, loads_df.columns, "left_semi"
    )


def find_delivery_gaps(
    df: DataFrame, sender: str, time: str, end_date: date
) -> DataFrame:
    """Find ranges of consecutive days with no rows for each sender, from its first day through ``end_date``."""
    next_day = F.lead("day").over(Window.partitionBy(sender).orderBy("day"))
    gap_end = F.coalesce(F.date_sub(next_day, 1), F.lit(end_date))
    return (
        df.select(sender, F.col(time).cast("date").alias("day"))
        .filter(F.isnotnull(sender) & (F.col("day") <= end_date))
        .distinct()
        .select(
            sender, F.date_add("day", 1).alias("first_day"), gap_end.alias("last_day")
        )
        .withColumn("day_count", F.datediff("last_day", "first_day") + 1)
        .filter("day_count > 0")
    )


def delivery_volumes(
    df: DataFrame, sender: str, time: str, key: str, window_days: int = 7
) -> DataFrame:
    """Compare each sender's daily distinct key count to its mean over deliveries in the prior ``window_days`` days.

    A truncated file still loads without error, so a low ``share_of_usual`` is the only sign of it.
    """
    trailing_window = (
        Window.partitionBy(sender)
        .orderBy(F.unix_date("extracted_on"))
        .rangeBetween(-window_days, -1)
    )
    return (
        df.dropna(subset=[sender, key])
        .groupBy(sender, F.col(time).cast("date").alias("extracted_on"))
        .agg(F.count_distinct(key).alias("entities"))
        .withColumn("usual_entities", F.avg("entities").over(trailing_window))
        .withColumn("share_of_usual", F.col("entities") / F.col("usual_entities"))
    )


def unloaded_corrections(
    files_df: DataFrame, landed_df: DataFrame, raw_df: DataFrame, feed: Feed
) -> DataFrame:
    """Count distinct unchanged, withdrawn and new records for files in ``files_df`` that changed since loading.

    ``landed_df`` holds the rows that reloading those files would produce. Stored rows are shuffled only as hashes.
    """
    row_hash_sql = f"md5(to_json({column_array(feed.columns)})) AS digest"
    file_names_df = files_df.selectExpr("file_name AS source_file").distinct()
    stored_df = bloom_filter_rows(
        raw_df, file_names_df, file_names_df.columns
    ).selectExpr("source_file", row_hash_sql, "true AS is_stored")
    return (
        lookup_join(stored_df, file_names_df, file_names_df.columns, "inner")
        .union(landed_df.selectExpr("source_file", row_hash_sql, "false"))
        .groupBy("source_file", "digest")
        .agg(
            F.expr("any(is_stored) AS is_stored"),
            F.expr("any(NOT is_stored) AS is_landed"),
        )
        .groupBy("source_file")
        .agg(
            F.expr("count_if(is_stored AND is_landed) AS unchanged_records"),
            F.expr("count_if(NOT is_landed) AS withdrawn_records"),
            F.expr("count_if(NOT is_stored) AS new_records"),
        )
        .filter("withdrawn_records + new_records > 0")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact statistics for string columns, showing which are empty and which could be cast.

    A single scan counts each distinct value; all remaining work runs per distinct value rather than per row.
    """
    value, count = F.col("value"), F.col("count")

    def count_rows_where(condition):
        return F.sum(F.when(condition, count).otherwise(0))

    value_counts_df = (
        df.selectExpr(f"{column_array(columns)} AS cells")
        .selectExpr("posexplode_outer(cells) AS (place, value)")
        .groupBy("place", "value")
        .count()
    )
    placeholders_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    return (
        value_counts_df.union(placeholders_df)
        .groupBy("place")
        .agg(
            count_rows_where(value.isNull()).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            count_rows_where(amount("value").isNotNull()).alias("amount_rows"),
            count_rows_where(day_first_date("value").isNotNull()).alias("date_rows"),
            F.min(
                F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
            ).alias("top"),
        )
        .select(
            F.expr(f"{string_array(columns)}[place]").alias("column_name"),
            "null_rows",
            "distinct_values",
            "max_length",
            "amount_rows",
            "date_rows",
            F.col("top.value").alias("top_value"),
            F.coalesce(-F.col("top.rarity"), F.lit(0)).alias("top_rows"),
        )
    )


def find_redeliveries(raw_df: DataFrame, feed: Feed, keys: Sequence[str]) -> DataFrame:
    """Find keys delivered more than once, and the columns that differ between their duplicates.

    Most keys are unique, so filtering to duplicate keys first avoids comparing every column for the rest.
    """
    changed_column_exprs = (
        f"if(min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)), {literal(name)}, NULL)"
        for name in sorted(set(feed.columns) - set(keys))
    )
    return (
        lookup_join(
            raw_df, find_duplicate_keys(raw_df, keys, "row_idx"), keys, "left_semi"
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min(LOAD_TIMESTAMP_COLUMN).alias("first_loaded"),
            F.max(LOAD_TIMESTAMP_COLUMN).alias("last_loaded"),
            F.expr(f"array_compact(array({', '.join(changed_column_exprs)}))").alias(
                "changed_columns"
            ),
        )
    )


def load_lags(
    read_raw_table: RawTables, models: Sequence[ReadershipModel]
) -> DataFrame:
    """Count each feed's rows by days between the read event and its load, with the cumulative share loaded."""
    reads_df = _union_all(
        read_raw_table(model.feed).select(
            F.lit(model.feed.target), model.time_columns[0], LOAD_TIMESTAMP_COLUMN
        )
        for model in models
    ).toDF("feed", "text", LOAD_TIMESTAMP_COLUMN)
    lag_days = F.datediff(
        parse_load_date(LOAD_TIMESTAMP_COLUMN), loose_time("text").cast("date")
    )
    feed_window = Window.partitionBy("feed")
    row_count_sum = F.sum("row_count")
    return (
        select_once(reads_df, ["feed"], lag_days.alias("lag_days"))
        .filter("lag_days IS NOT NULL")
        .groupBy("feed", "lag_days")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "share_loaded",
            row_count_sum.over(feed_window.orderBy("lag_days"))
            / row_count_sum.over(feed_window),
        )
    )


def profile_time_formats(
    read_raw_table: RawTables, models: Sequence[ReadershipModel]
) -> DataFrame:
    """Count values by format for each feed and timestamp column, including missing and unparseable values."""
    raw_text = F.col("text")
    parsed_time = F.col("time")
    values_df = _union_all(
        read_raw_table(model.feed)
        .unpivot([], list(model.time_columns), "column_name", "text")
        .select(
            F.lit(model.feed.target).alias("feed"),
            "column_name",
            raw_text,
            model.parse_time("text").alias("time"),
        )
        for model in models
    )
    time_format = (
        F.when(raw_text.isNull(), "missing")
        .when(parsed_time.isNull(), "unreadable")
        .otherwise(detect_lenient_format("text"))
    )
    return values_df.groupBy("feed", "column_name", time_format.alias("form")).agg(
        F.count("*").alias("value_count"),
        F.min(parsed_time).alias("earliest"),
        F.max(parsed_time).alias("latest"),
    )
