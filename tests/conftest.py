"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable; tests that need it fail without it.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from custodia.sources.tables import SCHEMAS


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("custodia-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="custodia-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scale_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``location`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(location):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{location}/{name}'")
    return con


def norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        # Structs arrive as Rows from Spark and as dicts from DuckDB.
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return norm(tuple(value))
    return value


def rows_of(df) -> list:
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list:
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    got, want = rows_of(df), sql_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want), got[:3], want[:3])
    assert got == want, [(a, b) for a, b in zip(got, want) if a != b][:5]


def local_table(spark, rows, name):
    """A DataFrame with the stored schema of ``name`` from Python rows."""
    return spark.createDataFrame(rows, SCHEMAS[name])
