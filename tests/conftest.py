"""Shared fixtures: one local Spark session, the test-table folders and a DuckDB comparison."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("acct_flags", "ledger_sheet", "payment_rows", "action_rows", "action_limits", "action_catalog")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 tables")
    return root.rstrip("/")


def table_dir(name: str) -> str:
    path = f"{data_root()}/{name}"
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="arrears-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("arrears-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return table_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return table_dir("odd")


def duck(root: str):
    """A DuckDB connection with the raw tables of ``root`` registered as views under their names."""
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else v
    if isinstance(v, _dt.datetime):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(got, want, columns, ordered=False):
    """Multiset equality of two row lists, floats within 1e-9."""
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            pytest.fail(f"rows differ on {columns}:\n got  {g}\n want {w}")


def compare_with_sql(spark_df, con, sql, columns=None, ordered=False):
    columns = columns or spark_df.columns
    got = rows_of_spark(spark_df, columns)
    want = rows_of_sql(con, sql, columns)
    assert_same_rows(got, want, columns, ordered)
    return got
