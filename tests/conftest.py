"""Shared fixtures for the Spark session and the datasets used in end-to-end query tests."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from tests.support import odd_tables
from wharfinger import Warehouse
from wharfinger.run import new_id
from wharfinger.session import build_session

_TABLE_WRITERS = {
    "made-up": odd_tables.write_odd_tables,
    "empty": odd_tables.write_empty_tables,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="test whole queries on this folder below TEST_DATA_DIR, or on 'made-up' or 'empty' tables; repeatable",
    )


def _dataset_if_present(name: str) -> list[str]:
    return [name] if Path(os.environ.get("TEST_DATA_DIR", ""), name).is_dir() else []


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", None) or [
            "sf0.01",
            "made-up",
            *_dataset_if_present("odd"),
        ]
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, table_root, tmp_path_factory) -> str:
    if request.param not in _TABLE_WRITERS:
        return str(table_root / request.param)
    output_dir = tmp_path_factory.mktemp("tables")
    _TABLE_WRITERS[request.param](table_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with each test table registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in odd_tables.TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        yield connection


@pytest.fixture(scope="session")
def running_queries(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since a single query on small tables leaves most cores idle."""
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    queries = dict.fromkeys(
        spec.params["query"] for spec in callspecs if spec and "query" in spec.params
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query):
    """Return the result of the test's ``query`` parameter as an Arrow table."""
    return running_queries[query].result()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), view_database=f"test_{new_id()[:8]}"
    )
