"""Shared fixtures: one local Spark session, the test tables and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "neo_records",
    "feed_pages",
    "staged_rows",
    "neo_loaded",
    "approach_text",
    "landing_files",
    "feed_runs",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="closepass-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("closepass-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False) -> None:
    """Compare a Spark result with SQL on DuckDB as multisets (or in order)."""
    got = rows_of(spark_df)
    want = [tuple(_norm(v) for v in r) for r in duck(tables_dir).execute(sql).fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
