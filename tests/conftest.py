"""Shared fixtures: one local Spark session, the test tables, a DuckDB
connection over the same tables, and a row-set comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Row

from millrace.session import build_session
from millrace.sources.shop import SOURCE_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-test-"))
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


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)


def norm(value, places: int = 6):
    """A comparable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return round(float(value), 2)
    if isinstance(value, float):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Row):
        return tuple(norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v, places) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, places) for v in value)
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(value):
    """A sort key that ignores the last digits of floats."""
    if isinstance(value, float):
        return (1, float(f"{value:.3g}"))
    if isinstance(value, tuple):
        return (2, tuple(_coarse(v) for v in value))
    if value is None:
        return (0, "")
    return (3, str(value))


def rows_of_spark(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(v) for v in row) for row in con.sql(sql).fetchall()]


def assert_same_rows(df, con, sql, ordered: bool = False):
    """``df`` and the DuckDB result of ``sql`` hold the same rows (as multisets,
    or in the same order when ``ordered``), with the same column names."""
    rel = con.sql(sql)
    assert df.columns == rel.columns, (df.columns, rel.columns)
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        if not missing and not extra:
            return
        # Floats may differ in the last bits (summation order): pair the rows
        # that differ by a coarse sort and compare them with a tolerance.
        got = sorted(Counter(extra).elements(), key=_coarse)
        want = sorted(Counter(missing).elements(), key=_coarse)
        assert len(got) == len(want), (want[:3], got[:3])
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:3]
