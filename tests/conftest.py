"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB runner.

``TEST_DATA_DIR`` must name the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from martworks.session import configure

INPUT_TABLES = ["customer_rows", "order_rows", "customer_versions", "check_rules"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("martworks-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = configure(builder.getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="martworks-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture(params=["sf0.01", "odd"], scope="session")
def data_dir(request) -> str:
    return f"{data_root()}/{request.param}"


def duck(sql: str, source_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _num(v):
    """Numbers compare by value whatever their type (Decimal, int, float)."""
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        return ("num", round(v, 6))
    return norm(v)


def as_bag(rows) -> Counter:
    return Counter(tuple(_num(v) for v in r) for r in rows)


def assert_same_rows(spark_df, expected_rows, columns: list[str] | None = None):
    """The Spark result equals the expected rows as a multiset (values compared by
    value: decimals, integers and floats to 6 places)."""
    if columns is not None:
        assert spark_df.columns == columns, (spark_df.columns, columns)
    got = as_bag(tuple(r) for r in spark_df.collect())
    want = as_bag(expected_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}"
        )
