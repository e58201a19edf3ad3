"""Tests for session tuning, shared temporary storage and concurrent execution."""

from __future__ import annotations

import time
from unittest.mock import Mock

import pytest

from wharfinger.queries.receivables import receivables_aging
from wharfinger.session import run_concurrently, make_temp_path, apply_tuning_defaults


def mock_session_without_checkpoint_dir(master: str, conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf,
        **{
            "sparkContext.master": master,
            "sparkContext.getCheckpointDir.return_value": None,
        },
    )


def test_tuning_defaults_preserve_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert (
        apply_tuning_defaults(session).conf.get("spark.sql.files.maxPartitionBytes")
        == "1g"
    )
    assert session.conf.get("spark.sql.codegen.maxFields") == "64"


def test_query_does_not_modify_caller_session_conf(spark, table_root):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert receivables_aging(session, str(table_root / "sf0.001")).count() > 0
    assert session.conf.getAll == original_conf


def test_temp_path_uses_configured_checkpoint_dir():
    session = mock_session_without_checkpoint_dir(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    make_temp_path(session, "trial")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_temp_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_temp_path(mock_session_without_checkpoint_dir("yarn", {}), "trial")


def test_run_concurrently_waits_for_all_steps_and_reports_all_failures(spark):
    finished = []

    def slow_step() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError, match="another step failed too: .*second"):
        run_concurrently(spark, [lambda: 1 / 0, lambda: int("second"), slow_step])
    assert finished
