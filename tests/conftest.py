"""Shared fixtures: one local Spark session, the test tables and a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import duckdb
import pytest

from claimguard.schema import SCHEMAS
from claimguard.session import AS_OF_CONF, build_session

# Collected timestamps are converted in the process time zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = tuple(SCHEMAS)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="claimguard-test-ckpt-")
    session = build_session(
        app_name="claimguard-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": ckpt,
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The stored tables end then.
            AS_OF_CONF: "2026-12-31",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf001(sf001_dir):
    return duck_for(sf001_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


def _norm(value):
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, decimal.Decimal):
        return ("n", round(float(value), 6))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("n", round(value, 6))
    if isinstance(value, int):
        return ("n", float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None):
    """Order-insensitive comparison of a Spark result with a DuckDB statement."""
    cols = columns or spark_df.columns
    got = normalized_rows(tuple(r[c] for c in cols) for r in spark_df.collect())
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    want = normalized_rows(tuple(r[i] for i in idx) for r in rel.fetchall())
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    assert got == want
