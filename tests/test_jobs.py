"""Tests for batch job idempotency, crash recovery and invalid input. All files and responses are synthetic."""

from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.made_up import (
    RUN_TIME,
    YESTERDAY,
    make_ad,
    make_campaign,
    make_df,
    make_landed_file,
    make_ad_report,
)
from tests.support.stops import stopped_before_writing
from wharfinger import Run, schemas
from wharfinger.feeds import ACTION_FEED, FEED_A, TRANSACTION_FEED
from wharfinger.jobs import ads, file_load, receivables
from wharfinger.jobs.compaction import compact_raw
from wharfinger.jobs.file_load import LoadSummary, load_files, read_raw
from wharfinger.jobs.repair import quarantine_unlogged
from wharfinger.plans.receivables import ACTIONS, TRANSACTIONS, current_rows
from wharfinger.sinks.ledger import date_ledger, file_ledger
from wharfinger.sources.report_api import SavedResponseFetcher

ADS_RUN_TIME = datetime(2025, 3, 12, 10, tzinfo=UTC)


def make_actions_file(day: int, *states: str) -> dict:
    """Build an extract for the given day in November, with one row per state for action ``k``."""
    lines = [
        "Extraction Date;Unique Action Code;State",
        *(f"{day}/11/2025 6:00:00;k;{state}" for state in states),
    ]
    return make_landed_file(
        "receivables", f"Actions_202511{day:02d}.csv", "\n".join(lines)
    )


def get_action_versions(warehouse) -> list[tuple]:
    history_df = warehouse.spark.table(warehouse.view_name("actions_history")).orderBy(
        "valid_from"
    )
    return history_df.select("state", F.day("valid_from"), F.day("valid_to")).collect()


def test_load_logs_rejects_and_duplicates_and_retries_unreadable_files(
    spark, warehouse
):
    run = Run(RUN_TIME)
    malformed_file = make_actions_file(3, "A;one field too many")
    summary = load_files(
        warehouse,
        made_up.landing(
            spark, make_actions_file(1, "A", "B"), make_actions_file(2), malformed_file
        ),
        [ACTION_FEED],
        run,
    )

    assert summary == LoadSummary(loaded={"Actions": 2}, rejected={"Actions": 1})
    assert_same_rows(
        file_ledger(warehouse).entries(),
        [
            (
                f"Actions_2025110{day}.csv",
                "receivables",
                "/in/receivables",
                "prod",
                run.batch_id,
                YESTERDAY,
                RUN_TIME,
            )
            for day in (1, 2)
        ],
    )
    assert_same_rows(
        warehouse.log(file_load.REJECTED_FILES_TABLE).read().select("reason"),
        [("a record has too many fields",)],
    )
    assert_same_rows(
        warehouse.log(file_load.DUPLICATE_KEYS_TABLE)
        .read()
        .select("entity_key", "copies"),
        [("k", 2)],
    )
    assert_same_rows(
        warehouse.log(file_load.DEDUP_COUNTS_TABLE)
        .read()
        .select("initial_rows", "final_rows"),
        [(2, 1), (0, 0)],
    )

    corrected_df = made_up.landing(
        spark,
        make_actions_file(1, "sent again under a logged name"),
        make_actions_file(3, "C"),
    )
    retry_run = Run(RUN_TIME)
    assert load_files(warehouse, corrected_df, [ACTION_FEED], retry_run) == LoadSummary(
        loaded={"Actions": 1}
    )
    assert (
        load_files(warehouse, corrected_df, [ACTION_FEED], Run(RUN_TIME))
        == LoadSummary()
    )
    assert_same_rows(
        read_raw(warehouse, ACTION_FEED).select("state", "batch_id"),
        [("A", run.batch_id), ("C", retry_run.batch_id)],
    )


def test_uncommitted_rows_stay_hidden_when_batch_id_is_reused(spark, warehouse):
    run = Run(RUN_TIME)
    landing_df = made_up.landing(
        spark, make_landed_file("a", "readership.csv", "UUID\n1\n2")
    )
    with stopped_before_writing("file_ledger"):
        load_files(warehouse, landing_df, [FEED_A], run)
    assert warehouse.log(FEED_A.raw_table).read().count() == 2
    assert read_raw(warehouse, FEED_A).isEmpty()

    load_files(warehouse, landing_df, [FEED_A], run)
    assert read_raw(warehouse, FEED_A).count() == 2


def test_deleting_ledger_folder_rolls_back_load(spark, warehouse):
    load_files(
        warehouse,
        made_up.landing(spark, make_landed_file("a", "readership.csv", "UUID\nwrong")),
        [FEED_A],
        Run(RUN_TIME),
    )
    shutil.rmtree(warehouse.log("file_ledger").writes()[-1].path.removeprefix("file:"))
    load_files(
        warehouse,
        made_up.landing(spark, make_landed_file("a", "readership.csv", "UUID\nright")),
        [FEED_A],
        Run(RUN_TIME),
    )
    assert_same_rows(read_raw(warehouse, FEED_A).select("uuid"), [("right",)])


def test_extract_is_idempotent_after_interruption_at_each_step(spark, warehouse):
    receivables.run_extract(
        warehouse,
        made_up.landing(spark, make_actions_file(1, "A")),
        ACTIONS,
        Run(YESTERDAY),
    )
    landing_df = made_up.landing(
        spark,
        make_actions_file(1, "A"),
        make_actions_file(2, "passed over"),
        make_actions_file(3, "B"),
    )
    for table in (
        "raw_actions",
        "file_ledger",
        "actions_current",
        "actions_history",
        "actions",
    ):
        with stopped_before_writing(table):
            receivables.run_extract(warehouse, landing_df, ACTIONS, Run(RUN_TIME))
    for _ in range(2):
        receivables.run_extract(warehouse, landing_df, ACTIONS, Run(RUN_TIME))
        assert get_action_versions(warehouse) == [("A", 1, 3), ("B", 3, None)]
        assert spark.table(warehouse.view_name("actions")).count() == 3
        assert spark.table(warehouse.view_name("actions_current")).first().state == "B"


def test_closed_version_files_are_never_rewritten_or_marked_obsolete(spark, warehouse):
    closed_files = []
    for day, state in enumerate("ABBC", 1):
        receivables.run_extract(
            warehouse,
            made_up.landing(spark, make_actions_file(day, state)),
            ACTIONS,
            Run(RUN_TIME),
        )
        closed_df = (
            warehouse.table("actions_history").read().filter("valid_to IS NOT NULL")
        )
        closed_files.append(
            {path for (path,) in closed_df.select(F.input_file_name()).collect()}
        )
    assert closed_files[0] < closed_files[1] == closed_files[2] < closed_files[3]

    for folder in warehouse.obsolete_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert get_action_versions(warehouse) == [("A", 1, 2), ("B", 2, 4), ("C", 4, None)]
    assert (
        spark.table(warehouse.view_name("actions_history")).columns
        == ACTIONS.history_schema.names
    )


def test_correction_atomically_replaces_only_the_corrected_file(spark, warehouse):
    original_files = [
        make_actions_file(1, "A"),
        make_actions_file(2, "wrong"),
        make_actions_file(3, "C"),
    ]
    receivables.run_extract(
        warehouse, made_up.landing(spark, *original_files), ACTIONS, Run(YESTERDAY)
    )
    newer_listing = {"listed_time": "2025-11-10T08:00:00Z"}
    landing_df = made_up.landing(
        spark,
        original_files[0],
        make_actions_file(2, "A") | newer_listing,
        make_actions_file(3, "too;many") | newer_listing,
    )

    def read_states() -> list[str]:
        return sorted(row.state for row in read_raw(warehouse, ACTION_FEED).collect())

    with stopped_before_writing("file_ledger"):
        receivables.run_corrections(warehouse, landing_df, Run(RUN_TIME))
    assert read_states() == ["A", "C", "wrong"]
    with stopped_before_writing("actions_history"):
        receivables.run_corrections(warehouse, landing_df, Run(RUN_TIME))
    assert receivables.run_corrections(
        warehouse, landing_df, Run(RUN_TIME)
    ) == LoadSummary(rejected={"Actions": 1})
    assert read_states() == ["A", "A", "C"]
    assert get_action_versions(warehouse) == [("A", 1, 3), ("C", 3, None)]

    file_load.delete_file_rows(
        warehouse, ACTION_FEED, [original_files[2]["file_name"]], Run(RUN_TIME)
    )
    assert receivables.advance_current(warehouse, ACTIONS).first().state == "A"


def test_compaction_never_drops_or_duplicates_rows(spark, warehouse):
    def load_file(file_number: int) -> None:
        file = make_landed_file(
            "a", f"readership {file_number}.csv", f"UUID,Device\n{file_number},phone"
        )
        load_files(warehouse, made_up.landing(spark, file), [FEED_A], Run(RUN_TIME))

    def read_uuids() -> str:
        return "".join(
            sorted(row.uuid for row in read_raw(warehouse, FEED_A).collect())
        )

    load_file(1)
    load_file(2)
    stale_table = file_ledger(warehouse).raw(FEED_A.raw_table)
    with pytest.raises(RuntimeError, match="differs"):
        stale_table.compact(lambda old, new: False)
    load_file(3)
    assert (
        compact_raw(warehouse, [FEED_A]) == {FEED_A.raw_table: (3, 1)}
        and read_uuids() == "123"
    )
    stale_table.compact(lambda old, new: True)
    load_file(4)
    assert read_uuids() == "1234"
    assert (
        compact_raw(warehouse, [FEED_A])[FEED_A.raw_table].after == 1
        and read_uuids() == "1234"
    )
    assert file_ledger(warehouse).raw(FEED_A.raw_table).read(
        None
    ).first().other_columns == {"device": "phone"}


def test_wide_and_narrow_kpi_files_load_in_one_batch(spark, warehouse):
    header = "Extraction Date;Technical Company Number"
    extra_columns = ";".join(f"x{i}" for i in range(2001))
    files = {
        "KPI_plain.csv": f"{header}\n;plain",
        "KPI_wide.csv": f"{header};{extra_columns}\n;wide;{extra_columns}",
    }
    landing_df = made_up.landing(
        spark, *(make_landed_file("receivables", *file) for file in files.items())
    )
    assert receivables.run_kpi(warehouse, landing_df, Run(RUN_TIME)).loaded == {
        "KPI": 2
    }
    kpi_df = warehouse.table("kpi").read().select("technical_company_number", "x2000")
    assert_same_rows(kpi_df, [("plain", None), ("wide", "x2000")])


def test_current_state_updates_incrementally_without_reading_earlier_loads(
    spark, warehouse
):
    def load_items(name: str, *records: str) -> None:
        lines = [
            "Extraction Date;Item Technical Number;Technical Payment Center Code",
            *records,
        ]
        file = make_landed_file(
            "receivables", f"Transaction_{name}.csv", "\n".join(lines)
        )
        load_files(
            warehouse, made_up.landing(spark, file), [TRANSACTION_FEED], Run(RUN_TIME)
        )

    load_items(
        "first",
        "2/11/2025 6:00:00;stays;1-PB",
        "2/11/2025 6:00:00;left;1-XX",
        "2/11/2025 6:00:00;moves;1-PB",
    )
    receivables.advance_current(warehouse, TRANSACTIONS)
    load_items(
        "second",
        "1/11/2025 6:00:00;left;1-PB",
        "3/11/2025 6:00:00;moves;2-PB",
        ";stays;3-PB",
        ";;4-PB",
    )
    rebuilt_df = receivables.build_current(warehouse, TRANSACTIONS)
    # Corrupt the first load's files so that any attempt to reread them fails.
    for file in Path(
        warehouse.log("raw_transactions").writes()[0].path.removeprefix("file:")
    ).glob("*.parquet"):
        file.write_bytes(b"damaged")

    assert rebuilt_df.count() == 3
    assert_same_rows(receivables.advance_current(warehouse, TRANSACTIONS), rebuilt_df)


def test_current_state_excludes_rolled_back_load(spark, warehouse):
    for day, state in [(1, "A"), (3, "wrong"), (2, "B")]:
        load_files(
            warehouse,
            made_up.landing(spark, make_actions_file(day, state)),
            [ACTION_FEED],
            Run(RUN_TIME),
        )
        assert receivables.advance_current(warehouse, ACTIONS).first().state == state
        if state == "wrong":
            shutil.rmtree(
                warehouse.log("file_ledger").writes()[-1].path.removeprefix("file:")
            )


def test_backfill_interrupted_after_load_recovers_intermediate_versions(
    spark, warehouse
):
    receivables.run_extract(
        warehouse,
        made_up.landing(spark, make_actions_file(2, "A")),
        ACTIONS,
        Run(YESTERDAY),
    )
    state_by_day = {1: "too old", 3: "B", 4: "B", 5: "A", 6: "not asked for"}
    landing_df = made_up.landing(
        spark, *(make_actions_file(day, state) for day, state in state_by_day.items())
    )
    date_tokens = [f"2025110{day}" for day in range(1, 6)]
    with stopped_before_writing("actions_history"):
        receivables.run_backfill(
            warehouse, landing_df, ACTIONS, Run(RUN_TIME), date_tokens
        )
    for _ in range(2):
        receivables.run_backfill(
            warehouse, landing_df, ACTIONS, Run(RUN_TIME), date_tokens
        )
        assert get_action_versions(warehouse) == [
            ("A", 2, 3),
            ("B", 3, 5),
            ("A", 5, None),
        ]


def test_malformed_timestamp_fails_only_its_extract_and_preserves_published_tables(
    spark, warehouse
):
    receivables.run_extract(
        warehouse,
        made_up.landing(spark, make_actions_file(1, "A")),
        ACTIONS,
        Run(YESTERDAY),
    )
    items_csv = "Extraction Date;Item Technical Number;Technical Payment Center Code\n2/11/2025 6:00:00;i;1-PB"
    landing_df = made_up.landing(
        spark,
        make_actions_file(31, "B"),
        make_landed_file("receivables", "Transaction.csv", items_csv),
    )
    with pytest.raises(
        ValueError, match="record 1 of Actions_20251131.csv .*31/11/2025"
    ):
        receivables.run_daily(warehouse, landing_df, Run(RUN_TIME))

    views = {
        view.name: spark.table(warehouse.view_name(view.name))
        for view in spark.catalog.listTables(warehouse.view_database)
    }
    assert set(views) == {
        extract + suffix
        for extract in ("actions", "transactions")
        for suffix in ("", "_current", "_history")
    }
    assert all(view.count() == 1 for view in views.values())
    assert views["actions_current"].first().state == "A"
    assert set(TRANSACTION_FEED.columns) < set(views["transactions_history"].columns)
    assert warehouse.table("kpi").exists()

    corrected_file = make_actions_file(3, "B") | {"file_name": "Actions_20251131.csv"}
    receivables.run_extract(
        warehouse, made_up.landing(spark, corrected_file), ACTIONS, Run(RUN_TIME)
    )
    assert get_action_versions(warehouse) == [("A", 1, 3), ("B", 3, None)]


@pytest.mark.parametrize("build", [receivables.build_log, receivables.build_current])
def test_malformed_stored_timestamp_fails_build_even_in_superseded_row(
    spark, warehouse, tmp_path, build
):
    rows = [
        {"unique_action_code": "k", "extraction_date": timestamp}
        for timestamp in ("1/11/2025 6:00:00", "2025-10-01")
    ]
    made_up.make_raw_df(spark, ACTION_FEED, *rows).write.parquet(f"{tmp_path}/raw")
    with pytest.raises(SparkRuntimeException, match="2025-10-01"):
        build(replace(warehouse, inherited={"raw_actions": f"{tmp_path}/raw"}), ACTIONS)


def test_kpi_table_merges_schemas_across_loads(spark, warehouse):
    for name in ("Score", "Region"):
        file = make_landed_file(
            "receivables",
            f"KPI_{name}.csv",
            f"Extraction Date;{name};Technical Company Number\n;x;{name}",
        )
        receivables.run_kpi(warehouse, made_up.landing(spark, file), Run(RUN_TIME))
    kpi_df = (
        warehouse.table("kpi")
        .read()
        .select("technical_company_number", "score", "region")
    )
    assert_same_rows(kpi_df, [("Score", "x", None), ("Region", None, "x")])


def test_fixed_schema_feed_stores_but_does_not_expose_unknown_columns(spark, warehouse):
    landing_df = made_up.landing(
        spark,
        make_landed_file("a", "readership.csv", "Device,UUID,Desk No\nphone,1,NA"),
    )
    load_files(warehouse, landing_df, [FEED_A], Run(RUN_TIME))
    assert warehouse.log(FEED_A.raw_table).read().first().other_columns == {
        "device": "phone",
        "desk_no": None,
    }
    assert read_raw(warehouse, FEED_A).schema == FEED_A.raw_schema


def test_backfill_extends_inherited_history(spark, warehouse, tmp_path):
    legacy_warehouse = replace(warehouse, root=f"{tmp_path}/earlier")
    raw_row = {
        "unique_action_code": "k",
        "extraction_date": "1/11/2025 6:00:00",
        "state": "A",
    }
    receivables.take_snapshot(
        legacy_warehouse,
        ACTIONS,
        current_rows(made_up.make_raw_df(spark, ACTION_FEED, raw_row), ACTIONS),
    )

    warehouse = replace(
        warehouse,
        inherited={
            "actions_history": legacy_warehouse.table("actions_history").latest().path
        },
    )
    receivables.run_backfill(
        warehouse,
        made_up.landing(spark, make_actions_file(2, "B")),
        ACTIONS,
        Run(RUN_TIME),
        ["1102"],
    )
    assert get_action_versions(warehouse) == [("A", 1, 2), ("B", 2, None)]


def test_file_loaded_in_dev_is_still_pending_in_production(spark, warehouse):
    landing_df = made_up.landing(
        spark, make_landed_file("a", "readership.csv", "UUID\n1")
    )
    load_files(replace(warehouse, env="dev"), landing_df, [FEED_A], Run(RUN_TIME))
    assert read_raw(warehouse, FEED_A).isEmpty()
    assert load_files(warehouse, landing_df, [FEED_A], Run(RUN_TIME)).loaded == {"a": 1}


def test_daily_ad_reports_load_once_and_failed_requests_are_retried(spark, warehouse):
    def run_with_responses(*responses: tuple) -> dict[str, int]:
        rows = [
            (i, account_id, date(2025, 3, 10), ADS_RUN_TIME, *response)
            for i, (account_id, *response) in enumerate(responses)
        ]
        accounts_df = make_df(spark, [(1,), (2,), (3,), (4,)], "account_id long")
        return ads.run_daily(
            warehouse,
            accounts_df,
            SavedResponseFetcher(make_df(spark, rows, schemas.AD_RESPONSES_SCHEMA)),
            Run(ADS_RUN_TIME),
        )

    body = make_ad_report(make_campaign("c", [make_ad("a", 3)]))
    responses = [
        (1, 200, body),
        (2, 200, make_ad_report()),
        (3, 200, body),
        (3, 500, body),
    ]
    with stopped_before_writing("date_ledger"):
        run_with_responses(*responses)
    assert run_with_responses(*responses) == {
        "good": 2,
        "http_error": 1,
        "no_response": 1,
    }
    assert {
        row.account_id
        for row in warehouse.log(ads.FAILED_REQUESTS_TABLE).read().collect()
    } == {3, 4}
    assert run_with_responses(*responses, (3, 200, body)) == {
        "good": 1,
        "no_response": 1,
    }

    assert_same_rows(
        date_ledger(warehouse).entries().select("account_id"), [(1,), (2,), (3,)]
    )
    assert_same_rows(
        spark.table(warehouse.view_name("ad_spend")).select("account_id", "cost"),
        [(1, "0.750000"), (3, "0.750000")],
    )


def test_repair_is_idempotent(spark, warehouse, tmp_path):
    loads = [("logged.csv", "first"), ("logged.csv", "stopped"), ("other.csv", "first")]
    raw_df = made_up.make_raw_df(
        spark,
        FEED_A,
        *({"source_file": name, "batch_id": batch_id} for name, batch_id in loads),
    )
    entry = {"file_name": "logged.csv", "feed": "a", "env": "prod", "batch_id": "first"}
    inherited_paths = {
        "raw_reads_a": f"{tmp_path}/raw",
        "file_ledger": f"{tmp_path}/ledger",
    }
    raw_df.write.parquet(inherited_paths["raw_reads_a"])
    make_df(
        spark,
        [entry, entry, entry | {"env": "dev", "batch_id": "stopped"}],
        schemas.FILE_LEDGER_SCHEMA,
    ).write.parquet(inherited_paths["file_ledger"])

    valid_df, quarantined_df = quarantine_unlogged(
        replace(warehouse, inherited=inherited_paths), FEED_A
    )
    assert valid_df.count() == 1
    assert_same_rows(valid_df.union(quarantined_df), raw_df)
    inherited_paths["raw_reads_a"] = (
        warehouse.table("raw_reads_a_repaired").latest().path
    )
    assert quarantine_unlogged(replace(warehouse, inherited=inherited_paths), FEED_A)[
        1
    ].isEmpty()


def test_run_time_requires_time_zone_and_is_formatted_in_utc():
    assert (
        Run(datetime.fromisoformat("2025-11-10T08:00-08:00")).load_stamp
        == "2025-11-10 16:00:00.000000+00:00"
    )
    with pytest.raises(ValueError, match="time zone"):
        Run(datetime(2025, 11, 10))
