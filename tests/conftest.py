"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["wiki_dump", "revision_log", "snippets", "stop_entries"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quire-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="quire-test-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quire-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """The sf0.01 tables."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    """The sf0.001 tables."""
    return os.path.join(data_root, "sf0.001")


def plan_text(df) -> str:
    """The physical plan of a DataFrame, one operator per line, as `explain` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(value):
    """Rows and nested values as hashable tuples, floats rounded."""
    if hasattr(value, "asDict") or isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, float):
        return round(value, 9)
    return value


def as_multiset(rows) -> list:
    return sorted((normalise(r) for r in rows), key=repr)


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="quire-test-")
