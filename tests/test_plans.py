"""Check physical plans for scalability: scan pruning, row reduction before shuffles and skew handling."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.made_up import make_landed_file, landing, make_raw_df
from wharfinger.feeds import KPI_FEED, RECEIVABLES_FEEDS, TRANSACTION_FEED
from wharfinger.jobs.compaction import compact_raw
from wharfinger.jobs.receivables import rebuild_all, take_snapshot
from wharfinger.learning.recommendations import MOST_READ_GROUP, recommend_most_read
from wharfinger.operators import graph
from wharfinger.operators.history import apply_changes, detect_changed_entities
from wharfinger.operators.joins import as_of_join, lookup_join
from wharfinger.plans import ads
from wharfinger.plans.load_audits import unloaded_corrections
from wharfinger.plans.receivables import (
    TRANSACTIONS,
    current_rows,
    full_history,
    to_snapshot,
    wide_history,
)
from wharfinger.queries import readership, receivables
from wharfinger.queries.ads import build_replay_api
from wharfinger.session import checkpoint, apply_tuning_defaults
from wharfinger.sinks.tables import PartitionedTable, OverwriteTable
from wharfinger.sources.records import (
    parse_feed_records,
    repeated_keys,
    repartition_chunks,
)
from wharfinger.sources.report_api import build_report_requests
from wharfinger.sources.tables import TableFolder


@pytest.fixture
def tables(spark, table_root) -> TableFolder:
    return TableFolder(spark, str(table_root / "sf0.001"))


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.mark.parametrize(
    "model", [current_rows, partial(full_history, busy=["a hot key"])]
)
def test_partial_deduplication_runs_before_first_shuffle(tables, model):
    stages = explain_plan(model(tables.raw(TRANSACTION_FEED), TRANSACTIONS)).split(
        "Exchange"
    )
    scan_stage = [stage for stage in stages if "FileScan" in stage][-1]
    assert re.search("WindowGroupLimit .* Partial", scan_stage)


def test_full_history_shuffles_once(tables):
    assert (
        explain_plan(full_history(tables.raw(TRANSACTION_FEED), TRANSACTIONS)).count(
            "Exchange"
        )
        == 1
    )


def test_snapshot_merge_shuffles_only_keys_hashes_and_timestamps(tables, warehouse):
    history_df = warehouse.table("history").replace(
        full_history(tables.raw(TRANSACTION_FEED), TRANSACTIONS)
    )
    current_df = warehouse.table("current").replace(
        current_rows(tables.raw(TRANSACTION_FEED), TRANSACTIONS)
    )
    snapshot_df = to_snapshot(current_df, TRANSACTIONS)
    changed_df = detect_changed_entities(
        history_df, snapshot_df, TRANSACTIONS.key, "extraction_date"
    )
    exchange_widths = re.findall(
        r"Exchange\nInput \[(\d+)]", explain_plan(changed_df, "formatted")
    )
    assert exchange_widths and all(int(width) <= 3 for width in exchange_widths)
    merged_df = apply_changes(
        history_df,
        snapshot_df,
        warehouse.table("changed").replace(changed_df),
        TRANSACTIONS.key,
    )
    assert not re.search("Sort|Exchange hash", explain_plan(merged_df))


def test_file_name_and_id_filters_are_pushed_down(tables):
    chunks_df = tables.landing().chunks(
        [KPI_FEED], tables.spark.range(5, 9).toDF("file_id")
    )
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", explain_plan(chunks_df, "formatted"))
    )
    assert (
        "StringContains(file_name,KPI)" in pushed_filters
        and "LessThanOrEqual(file_id,8)" in pushed_filters
    )


@pytest.mark.parametrize(
    "report",
    [
        receivables.receivables_aging,
        receivables.open_balance_daily,
        readership.feed_overlap,
    ],
)
def test_reports_prune_unused_columns(spark, tables, report):
    read_schemas = re.findall(
        "ReadSchema: struct<(.*)>",
        explain_plan(report(spark, tables.folder), "formatted"),
    )
    assert read_schemas and all(len(schema.split(",")) <= 10 for schema in read_schemas)


def test_extracts_are_parsed_in_the_jvm_with_one_shuffle(tables):
    plan = explain_plan(
        parse_feed_records(
            repartition_chunks(tables.landing().chunks(RECEIVABLES_FEEDS)),
            TRANSACTION_FEED,
        )
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count("Exchange") == 1


def test_filtering_chunks_does_not_recompute_line_split(tables):
    chunks_df = (
        tables.landing()
        .chunks([TRANSACTION_FEED])
        .where("reason IS NULL AND array_size(lines) > 0")
    )
    assert explain_plan(chunks_df, "formatted").count("array_remove(split(") == 1


def test_saved_response_date_filter_is_pushed_down(tables):
    accounts, fetch = build_replay_api(tables)
    responses_df = ads.fetch_responses(
        build_report_requests(accounts, date(2025, 3, 6), date(2025, 3, 8)), fetch
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(snapshot_date,2025-03-08\)",
        explain_plan(responses_df, "formatted"),
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows share one key, with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return (
        apply_tuning_defaults(session)
        .range(30_000, numPartitions=8)
        .selectExpr("id", "if(id % 3 = 0, 0, id % 500) AS key")
    )


def test_lookup_join_on_aggregates_uses_skew_join(skewed):
    df = skewed.selectExpr("md5(string(id))", "nullifzero(key) AS key")
    joined_df = lookup_join(df, df.groupBy("key").agg(F.count("*")), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in explain_plan(joined_df)


def test_as_of_join_sorts_hot_keys_in_daily_buckets(skewed):
    left_df = skewed.selectExpr("key", "timestamp_seconds(id * 100) AS time")
    right_df = left_df.where("minute(time) = 0").toDF("key", "since")
    sorts = re.findall(
        r"Sort \[(.*)]",
        explain_plan(as_of_join(left_df, right_df, "key", "time", "since")),
    )
    time_sorts = [
        columns for columns in sorts if "time" in columns and "xxhash64" not in columns
    ]
    assert time_sorts and all(
        re.match(r"key.*_period.*time", columns) for columns in time_sorts
    )


def test_most_read_recommendations_use_skew_join(skewed):
    range_exprs = "key AS first", "key AS last", "0 AS taken"
    interests_df = skewed.selectExpr(
        "md5(string(id)) AS email",
        f"'{MOST_READ_GROUP}' AS shelf",
        "1 AS weight",
        *range_exprs,
    )
    ranked_docs_df = skewed.where("id < 500").selectExpr(
        "id AS position", "string(id) AS doc_id", "1 AS appeal"
    )
    recommendations_df = recommend_most_read(
        ranked_docs_df.selectExpr("'nobody' AS email", "doc_id"),
        ranked_docs_df,
        interests_df,
    )
    assert len(recommendations_df.collect()) == 30_000
    assert "skew=true" in explain_plan(recommendations_df)


@pytest.mark.parametrize("follow", [graph.connected_components, graph.tree_roots])
def test_graph_operators_use_skew_join_for_high_degree_nodes(
    skewed, monkeypatch, follow
):
    checkpoint_inputs = []
    monkeypatch.setattr(
        graph, "checkpoint", lambda df: checkpoint_inputs.append(df) or checkpoint(df)
    )
    follow(skewed.selectExpr("md5(string(id))", "md5(string(if(id % 2 = 0, 0, key)))"))
    assert any("skew=true" in explain_plan(df) for df in checkpoint_inputs)


@pytest.fixture
def stocked(tables, warehouse):
    """Return a warehouse seeded with the raw transactions table."""
    return replace(
        warehouse,
        inherited={TRANSACTION_FEED.raw_table: tables.path(TRANSACTION_FEED.raw_table)},
    )


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame written to each OverwriteTable or PartitionedTable, keyed by table name."""
    dfs_by_table = {}
    original_write = OverwriteTable._write

    def capture_write(table, df, *args):
        dfs_by_table[table.path.rpartition("/")[2]] = df
        return original_write(table, df, *args)

    for table_class in (OverwriteTable, PartitionedTable):
        monkeypatch.setattr(table_class, "_write", capture_write)
    return dfs_by_table


def test_compaction_does_not_shuffle(stocked, written):
    assert (
        compact_raw(stocked, [TRANSACTION_FEED])[TRANSACTION_FEED.raw_table].after == 1
    )
    assert "Exchange" not in explain_plan(written[TRANSACTION_FEED.raw_table])


def find_full_row_shuffles_and_sorts(df: DataFrame) -> list[str]:
    """Return the Exchange and Sort operators that process full-width transaction rows, in bottom-up plan order."""
    operators = re.findall(
        r"\) (Exchange|Sort)\b.*\nInput \[(\d+)]", explain_plan(df, "formatted")
    )
    return [
        operator
        for operator, width in operators
        if int(width) >= len(TRANSACTION_FEED.columns)
    ]


def test_unique_records_are_not_shuffled_when_duplicate_keys_exceed_broadcast_threshold(
    skewed,
):
    session = skewed.sparkSession
    key = TRANSACTIONS.key
    # Synthetic extract with three duplicated keys.
    item_ids = [*map(str, range(1000)), "", "7", "7", "", "999"]
    csv_text = "\n".join(
        [
            f"extraction_date;{key}",
            *(f"1/10/2025 6:00:00;{item_id}" for item_id in item_ids),
        ]
    )
    chunks_df = checkpoint(
        landing(
            session, make_landed_file("receivables", "Transaction.csv", csv_text)
        ).chunks([TRANSACTION_FEED])
    )
    records_df = parse_feed_records(
        chunks_df,
        TRANSACTION_FEED,
        repeats=checkpoint(repeated_keys(chunks_df, [TRANSACTION_FEED])),
    )
    deduplicated_df = records_df.select("row_idx", key)
    assert sorted(deduplicated_df.collect()) == [
        (row_idx, item_id or None) for row_idx, item_id in enumerate(item_ids[:1001], 1)
    ]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^,)]+)",
        explain_plan(deduplicated_df, "formatted"),
    )
    assert shuffle_row_counts and sum(map(float, shuffle_row_counts)) < 50


@pytest.mark.parametrize("most_ids", [1, 2])
def test_file_selection_avoids_sort_with_or_without_broadcast(
    skewed, monkeypatch, most_ids
):
    monkeypatch.setattr(
        "wharfinger.sources.landing._MOST_BROADCAST_IDS", most_ids, raising=False
    )
    session = skewed.sparkSession
    landing_zone = landing(
        session,
        *(make_landed_file("receivables", f"KPI {i}.csv", "a\n1") for i in range(4)),
    )
    chunks_df = landing_zone.chunks([KPI_FEED], session.range(0, 4, 2).toDF("file_id"))
    plan = explain_plan(chunks_df)
    assert "Sort" not in plan and ("BroadcastExchange" in plan) == (most_ids == 2)
    assert sorted(chunk.file_id for chunk in chunks_df.collect()) == [0, 2]


def test_corrected_files_are_compared_by_hash_when_file_names_exceed_broadcast_threshold(
    skewed, tables
):
    raw_df = replace(tables, spark=skewed.sparkSession).raw(TRANSACTION_FEED)
    file_name, row_count = (
        raw_df.groupBy("source_file").count().orderBy("source_file").first()
    )
    files_df = raw_df.selectExpr("source_file AS file_name").where(
        F.md5("file_name") == F.md5(F.lit(file_name))
    )
    report_df = unloaded_corrections(
        checkpoint(files_df), raw_df.limit(0), raw_df, TRANSACTION_FEED
    )
    assert find_full_row_shuffles_and_sorts(report_df) == []
    assert report_df.collect() == [(file_name, 0, row_count, 0)]


@pytest.mark.parametrize(
    "job", [partial(take_snapshot, extract=TRANSACTIONS), rebuild_all]
)
def test_current_table_sorts_full_rows_only_after_single_shuffle(stocked, written, job):
    job(stocked)
    assert find_full_row_shuffles_and_sorts(written[TRANSACTIONS.current_table]) == [
        "Exchange",
        "Sort",
    ]


def test_history_rebuild_shuffles_and_sorts_full_rows_once_after_semi_join(
    stocked, written
):
    rebuild_all(stocked)
    history_df = written[TRANSACTIONS.history_table]
    assert find_full_row_shuffles_and_sorts(history_df) == ["Exchange", "Sort"]
    assert re.search(
        "BroadcastHashJoin .* LeftSemi",
        explain_plan(history_df).partition("Exchange hash")[2],
    )


def test_wide_history_scales_partition_count_beyond_session_default(spark, monkeypatch):
    monkeypatch.setattr("wharfinger.plans.receivables._RAW_ROWS_PER_TASK", 2)
    common_fields = {
        "extraction_date": "1/10/2025 6:00:00",
        TRANSACTIONS.scope_column: "1-PB",
    }
    raw_df = make_raw_df(
        spark,
        TRANSACTION_FEED,
        *({TRANSACTIONS.key: str(i), **common_fields} for i in range(22)),
    )
    history_df = wide_history(raw_df, TRANSACTIONS)
    assert history_df.rdd.getNumPartitions() == 11 and history_df.count() == 22
