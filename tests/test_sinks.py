"""Tests for atomic writes to tables, ledgers and views."""

from __future__ import annotations

import re
from dataclasses import replace
from functools import partial
from threading import Barrier

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter

from tests.support.compare import assert_same_rows
from tests.support.made_up import make_df
from wharfinger.session import run_concurrently

PARTITIONED_SCHEMA = "value int, part string"


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their partitions."""
    return spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('stop')) AS id"
    )


def test_failed_replace_preserves_previous_table_and_view(
    spark, warehouse, failing_rows
):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    warehouse.publish("numbers")
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_rows)
    assert (
        table.read().count() == spark.table(warehouse.view_name("numbers")).count() == 3
    )

    table.replace(table.read().filter("id > 0"))
    warehouse.publish("numbers")
    assert (
        table.read().count() == spark.table(warehouse.view_name("numbers")).count() == 2
    )


def test_append_is_idempotent_per_tag(spark, warehouse, failing_rows):
    log = warehouse.log("numbers")
    with pytest.raises(SparkRuntimeException):
        log.append(failing_rows, "batch-1")
    for tag in ("batch-1", "batch-1", "1"):
        log.append(spark.range(1), tag)
    assert log.read().count() == 2


def test_replace_parts_overwrites_or_clears_only_listed_partitions(spark, warehouse):
    table = warehouse.partitioned("values")
    table.replace_parts(
        make_df(
            spark, [(1, "kept"), (2, "changed"), (3, "emptied")], PARTITIONED_SCHEMA
        ),
        ["kept", "changed", "emptied"],
    )
    table.replace_parts(
        make_df(spark, [(4, "changed")], PARTITIONED_SCHEMA), ["changed", "emptied"]
    )
    assert_same_rows(table.read(), [(1,), (4,)])
    assert_same_rows(table.read(parts=["kept", "unknown"]), [(1,)])


def test_failed_write_preserves_existing_partitions(spark, warehouse, failing_rows):
    table = warehouse.partitioned("values")
    table.replace_parts(spark.range(2).selectExpr("id", "'x' AS part"), ["x"])
    with pytest.raises(SparkRuntimeException):
        table.replace_parts(failing_rows.selectExpr("id", "'x' AS part"), ["x"])
    assert table.read().count() == 2


@pytest.mark.parametrize(
    ("kind", "write"),
    [
        ("table", lambda table, df: table.replace(df)),
        (
            "partitioned",
            lambda table, df: table.replace_parts(
                df.selectExpr("*", "'x' AS part"), ["x"]
            ),
        ),
        ("log", lambda table, df: table.append(df, "same-tag")),
    ],
)
def test_only_one_of_two_concurrent_writes_is_visible(
    spark, warehouse, monkeypatch, kind, write
):
    write_barrier = Barrier(2, timeout=60)
    original_parquet = DataFrameWriter.parquet

    def write_after_barrier(writer: DataFrameWriter, path: str) -> None:
        write_barrier.wait()
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_barrier)
    table = getattr(warehouse, kind)("numbers")
    run_concurrently(
        spark,
        (
            partial(write, table, spark.range(1000).selectExpr(f"{n} AS writer"))
            for n in (1, 2)
        ),
    )
    assert [count for _, count in table.read().groupBy("writer").count().collect()] == [
        1000
    ]


def test_environments_are_isolated_and_only_prod_publishes_views(spark, warehouse):
    dev_warehouse = replace(warehouse, env="dev")
    dev_warehouse.table("numbers").replace(spark.range(1))
    dev_warehouse.publish("numbers")
    assert not warehouse.table("numbers").exists()
    assert not spark.catalog.databaseExists(warehouse.view_database)


def test_obsolete_folders_excludes_latest_two_versions_and_all_logs(spark, warehouse):
    for i, partitions in enumerate([["x", "y"], ["x"], ["x"]]):
        warehouse.table("numbers").replace(spark.range(1))
        warehouse.log("events").append(spark.range(1), str(i))
        warehouse.partitioned("values").replace_parts(
            make_df(
                spark, [(i, partition) for partition in partitions], PARTITIONED_SCHEMA
            ),
            partitions,
        )
    obsolete = [
        re.sub(r".*/prod/|\.\w{8}", "", folder)
        for folder in warehouse.obsolete_folders()
    ]
    assert obsolete == [
        "partitioned/values/00000001-parts/part=x",
        "tables/numbers/00000001-full",
    ]
