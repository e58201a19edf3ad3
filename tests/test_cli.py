"""End-to-end CLI tests using synthetic files, API responses and tokens."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from tests.support.compare import assert_same_table
from tests.support.made_up import (
    make_ad,
    make_archive,
    make_campaign,
    make_df,
    make_ad_report,
    make_workbook,
)
from tests.support.odd_tables import TABLES
from wharfinger import cli, commands, schemas
from wharfinger.jobs.file_load import read_raw
from wharfinger.plans.receivables import ACTIONS
from wharfinger.queries.catalog import all_queries
from wharfinger.streaming.ads import LiveSpend


@pytest.fixture
def run(warehouse):
    common_args = [
        "--warehouse",
        warehouse.root,
        "--view-database",
        warehouse.view_database,
    ]
    return lambda *args: cli.main([*args, *common_args])


@pytest.fixture
def landing(tmp_path) -> list[str]:
    actions_template = (
        b"Extraction Date;Unique Action Code;State\n%d/11/2025 6:00:00;k;%d"
    )
    files = {
        "b/reads.zip": make_archive(
            {"reads": "7|||Firm||ann@example.test||2025-11-09"}
        ),
        "c/reads.xlsx": make_workbook(
            ["Banner"],
            ["Date/time read", "Doc ID (contributor)"],
            ["9-Nov-2025 8:00", "EQ_7_EN"],
        ),
        **{
            f"receivables/Actions_2025110{day}.csv": actions_template % (day, day)
            for day in (1, 2, 3)
        },
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return [f"--landing={area}={tmp_path / area}" for area in ("b", "c", "receivables")]


def test_readership_builds_marts_from_landing_directories(run, landing, warehouse):
    run("readership", *landing)
    assert warehouse.table("report_weekly").read().select(
        "subject", "read_count", "readers"
    ).collect() == [("7", 2, 1)]
    run("recommend", "--cut-off", "2025-11-10")
    assert warehouse.table("recommendations").read().isEmpty()


def test_receivables_load_by_token_and_backfill_remaining_days(
    run, landing, warehouse, capsys
):
    run("receivables", *landing, "--extracts", "actions", "--token", "20251101")
    assert warehouse.table("actions_history").read().count() == 1
    run(
        "receivables-backfill",
        "actions",
        *landing,
        "--first-day",
        "2025-11-02",
        "--last-day",
        "2025-11-03",
    )
    assert warehouse.table("actions_history").read().count() == 3
    run("rebuild-history", "actions")
    assert warehouse.table("actions_history").read().count() == 3
    run("obsolete")
    assert capsys.readouterr().out.splitlines() == [
        warehouse.table("actions_history").writes()[0].path
    ]


def test_ads_are_backfilled_loaded_streamed_and_forecast_from_saved_responses(
    spark, run, warehouse, tmp_path
):
    body = make_ad_report(make_campaign("c", [make_ad("a", 1)]))
    fetched_at = datetime(2025, 3, 12, tzinfo=UTC)
    responses = [
        (day, 1, date(2025, 3, day), fetched_at, 200, body) for day in range(7, 12)
    ]
    make_df(spark, responses, schemas.AD_RESPONSES_SCHEMA).write.parquet(
        f"{tmp_path}/responses"
    )
    responses_arg = f"--responses={tmp_path}/responses"

    run(
        "ads-backfill",
        responses_arg,
        "--first-day",
        "2025-03-08",
        "--last-day",
        "2025-03-08",
    )
    run("ads", responses_arg, "--run-time", "2025-03-12T00:00")
    assert sorted(
        row.snapshot_date for row in warehouse.table("ad_spend").read().collect()
    ) == ["2025-03-08", "2025-03-10"]

    inherit_arg = f"--inherit=ad_responses={tmp_path}/responses"
    run("stream-ads", inherit_arg)
    assert LiveSpend(warehouse).spend().count() == 5
    run("forecast", inherit_arg, "--cut-off", "2025-03-10")
    assert {
        row.forecast_cost
        for row in warehouse.table("campaign_forecast").read().collect()
    } == {0.25}
    with pytest.raises(SystemExit, match="1 files or requests"):
        run("ads", responses_arg, "--run-time", "2025-03-20", "--strict")


def test_live_api_responses_are_loaded_and_persisted_for_spend_stream(
    spark, run, warehouse, tmp_path, monkeypatch
):
    body = make_ad_report(make_campaign("c", [make_ad("a", 5)]))
    monkeypatch.setenv(commands.TOKEN_VARIABLE, "made-up")
    monkeypatch.setenv(commands.KEY_VARIABLE, "made-up too")
    monkeypatch.setattr(
        commands,
        "Endpoint",
        lambda url, token, key: lambda query: (200 if key else 401, body),
    )
    make_df(spark, [(1, "first")], "account_id long, api_id string").write.parquet(
        f"{tmp_path}/accounts"
    )

    run(
        "ads",
        "--api-url",
        "https://api.example.test",
        "--accounts",
        f"{tmp_path}/accounts",
    )
    run("stream-ads")
    assert warehouse.table("ad_spend").read().first().clicks == "5"
    assert LiveSpend(warehouse).spend().select("clicks", "is_final").collect() == [
        (5, True)
    ]


def test_inherited_tables_support_repair_and_model_training(run, warehouse, table_root):
    inherit_args = [
        f"--inherit={name}={table_root}/sf0.001/{name}.parquet"
        for name in ("raw_transactions", "file_ledger")
    ]
    run("repair", "raw_transactions", *inherit_args)
    run("learn-payments", "--cut-off", "2025-10-21", *inherit_args)
    for name in ("raw_transactions_repaired", "late_payment_scores", "buyer_segments"):
        assert not warehouse.table(name).read().isEmpty()


def test_warehouse_reports_match_catalog_queries(
    spark, run, warehouse, table_root, tmp_path
):
    data_dir = table_root / "sf0.001"
    inherit_args = [f"--inherit={name}={data_dir}/{name}.parquet" for name in TABLES]
    (tmp_path / "empty").mkdir()
    run("readership", f"--landing=a={tmp_path}/empty", *inherit_args)
    run("rebuild-history", "transactions", *inherit_args)

    run(
        "report-collections",
        "--first-day",
        "2025-10-01",
        "--last-day",
        "2025-10-30",
        *inherit_args,
    )
    run("report-audience", *inherit_args)
    run(
        "report-ads",
        "--first-day",
        "2025-02-01",
        "--last-day",
        "2025-03-10",
        *inherit_args,
    )
    run("report-loads", "--run-time", "2025-11-10T16:00", *inherit_args)
    for name in (
        "aging_roll_rates",
        "receivables_aging",
        "feed_overlap",
        "ads_missing_days",
        "extract_gaps",
    ):
        assert_same_table(
            warehouse.table(name).read().toArrow(),
            all_queries()[name](spark, str(data_dir)).toArrow(),
        )


def test_custom_timestamp_formats_apply_to_clean_tables(run, warehouse, tmp_path):
    (tmp_path / "a").mkdir()
    text = "UUID,Transaction Date\n1,09.03.2025 02:30\n2,2025-11-09\n3,31.02.2025 08:00"
    (tmp_path / "a/readership.csv").write_text(text)
    run("readership", f"--landing=a={tmp_path}/a", "--time-form", "dd.MM.yyyy HH:mm")
    timestamps = (
        warehouse.table("readership_a")
        .read()
        .orderBy("uuid")
        .select("transaction_date")
        .collect()
    )
    assert timestamps == [
        (datetime(2025, 3, 9, 2, 30),),
        (datetime(2025, 11, 9),),
        (None,),
    ]


def test_files_are_ingested_withdrawn_and_compacted(
    run, landing, warehouse, tmp_path, capsys
):
    (tmp_path / "receivables/Actions_empty.csv").touch()
    (tmp_path / "receivables/_notes.txt").write_text("unrelated")
    with pytest.raises(SystemExit, match="1 files"):
        run("intake", *landing, "--strict")
    outcomes_df = (
        warehouse.table("intake_report").read().groupBy("outcome").sum("row_count")
    )
    assert dict(outcomes_df.collect()) == {"appended": 5, "rejected": 0, "ignored": 0}
    run("withdraw", "raw_actions", "Actions_20251102.csv")
    run("compact", "--tables", "raw_actions", "raw_kpi")
    assert capsys.readouterr().out.endswith(" 1\nraw_kpi 0 0\n")
    assert sorted(row.state for row in read_raw(warehouse, ACTIONS.feed).collect()) == [
        "1",
        "3",
    ]


def test_catalog_and_conf_options_are_passed_to_session_builder(
    spark, run, monkeypatch
):
    captured_conf = {}
    monkeypatch.setattr(
        cli, "build_session", lambda settings: captured_conf.update(settings) or spark
    )
    run("obsolete", "--catalog", "hive", "--conf", "spark.sql.shuffle.partitions=2000")
    assert captured_conf == {
        "spark.sql.catalogImplementation": "hive",
        "spark.sql.shuffle.partitions": "2000",
    }


def test_runs_query_by_name(spark, table_root, tmp_path):
    cli.main(
        [
            "query",
            "feed_overlap",
            "--tables",
            str(table_root / "sf0.001"),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10


def test_live_api_requires_token(run, monkeypatch):
    monkeypatch.delenv(commands.TOKEN_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=commands.TOKEN_VARIABLE):
        run("ads", "--api-url", "https://api.example.test", "--accounts", "unused")
