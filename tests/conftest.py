"""Shared fixtures for the Spark session, input tables and query results."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from bidlens.plans.catalog import get_all_queries
from bidlens.session import build_session
from bidlens.sources.tables import SCHEMAS
from tests.support.odd_tables import write_edge_case_tables
from tests.support.rows import append_rows, collect_rows, session_settings

# Disable partition coalescing and broadcast joins so small inputs are shuffled like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
CONF_BY_DATASET = {
    "sample": {},
    "odd": FORCE_SHUFFLE_CONF | {"spark.sql.session.timeZone": "Asia/Kathmandu"},
    # Whole-stage codegen would dominate the runtime on empty tables.
    "empty": {"spark.sql.codegen.wholeStage": "false"},
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to tables with realistic data quality issues and enough rows for training."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Write small tables with nulls, ties, duplicates, skewed keys and malformed documents."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Write an empty table for each schema and return the directory."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_rows(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def scattered(spark):
    """Apply `FORCE_SHUFFLE_CONF` for the duration of a test."""
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture
def tables(request, table_set) -> str:
    """Return the input directory for a test decorated with `parametrize_queries`."""
    return request.getfixturevalue(f"{table_set}_tables")


@pytest.fixture
def answer(module_answers, table_set, name) -> list[dict]:
    """Return the query's result rows for a test decorated with `parametrize_queries`."""
    return module_answers[table_set, name].result()


@pytest.fixture(scope="module")
def module_answers(request, spark) -> dict:
    """Run the queries for a module's selected tests concurrently to avoid leaving cores idle.

    Queries on the edge-case tables use `FORCE_SHUFFLE_CONF` and a time zone far from UTC.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    cases = [test.callspec.params for test in tests if "answer" in test.fixturenames]

    def run_query(name: str, data_dir: str) -> list[dict]:
        return collect_rows(get_all_queries()[name](spark, data_dir))

    futures = {}
    for table_set in sorted({case["table_set"] for case in cases}):
        data_dir = request.getfixturevalue(f"{table_set}_tables")
        with session_settings(spark, CONF_BY_DATASET[table_set]), ThreadPoolExecutor(
            6
        ) as pool:
            for name in sorted(
                {case["name"] for case in cases if case["table_set"] == table_set}
            ):
                futures[table_set, name] = pool.submit(run_query, name, data_dir)
    return futures
