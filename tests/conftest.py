"""Shared fixtures: one local Spark session, the delivered test tables, DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile

import duckdb
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])  # for Python workers

TABLES = ("mh_responses", "sa_responses", "wave_csv_lines", "country_daily", "state_daily",
          "college_classes", "current_students", "new_students")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from wavelake.session import build_session

    scratch = tempfile.mkdtemp(prefix="wavelake-test-")
    session = build_session("local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.local.dir": scratch,
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every delivered table as a view under its own name."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (an order-free multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    expected = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected.columns]
    got, want = bag(df.collect()), bag(expected.fetchall())
    assert len(got) == len(want)
    assert got == want
