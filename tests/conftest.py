"""Shared fixtures: one local Spark session and DuckDB access to the data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("cryptocurrencies", "coin_polls", "price_history", "price_ticks", "avg_messages", "dashboard_snapshots")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quotestream-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="quotestream-tests-"))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _json_number(x):
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return float(f"{float(x):.12g}")
    return x


def _parsed_json(v: str):
    """JSON objects compared as parsed values: key order, spacing and number spelling free."""
    import json

    try:
        parsed = json.loads(v)
    except ValueError:
        return v
    if isinstance(parsed, dict):
        return tuple(sorted((k, _json_number(x)) for k, x in parsed.items() if x is not None))
    return v


def _norm(v):
    if v is None:
        return None
    if isinstance(v, str) and v[:1] == "{":
        return _parsed_json(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def assert_same_rows(actual, expected, rel=1e-9):
    """Multiset equality of row tuples; doubles compared with a relative tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} vs {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            if u is None or w is None:
                assert u is w, f"{x} vs {y}"
            elif isinstance(u, float) or isinstance(w, float):
                assert math.isclose(float(u), float(w), rel_tol=rel, abs_tol=1e-9), f"{x} vs {y}"
            else:
                assert u == w, f"{x} vs {y}"


def compare_with_sql(df, folder: str, sql: str, rel=1e-9):
    rows = [tuple(r) for r in df.collect()]
    rel_ = duck(folder).execute(sql)
    cols = [d[0] for d in rel_.description]
    assert df.columns == cols, f"{df.columns} vs {cols}"
    assert_same_rows(rows, rel_.fetchall(), rel)
