"""Shared fixtures: a local Spark session and DuckDB comparisons.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
MEDIUM = os.path.join(DATA_ROOT, "sf0.01")
ODD = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="riskbeam-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("riskbeam-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            path = os.path.join(tables_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for column in out.columns:
        series = out[column]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            out[column] = series.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(series):
            out[column] = series.astype("datetime64[us]")
        elif series.dtype == object and any(isinstance(v, dt.date) for v in series.dropna()[:1]):
            out[column] = pd.to_datetime(series).astype("datetime64[us]")
        elif series.dtype == object:
            out[column] = series.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    return out


def _equal(a, b, tol: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT:
        return False
    if isinstance(a, (dt.date, pd.Timestamp)) and isinstance(b, (dt.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_value(v):
    if isinstance(v, tuple):
        return tuple(_sort_value(x) for x in v)
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return "~"
    if isinstance(v, float):
        return round(v, 6)
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual, expected = _normalise(actual), _normalise(expected)
    columns = list(actual.columns)

    def ordered(frame):
        keyed = frame.copy()
        keyed["_key"] = [repr(tuple(_sort_value(v) for v in row)) for row in frame.itertuples(index=False)]
        return keyed.sort_values("_key").drop(columns="_key").reset_index(drop=True)

    a, e = ordered(actual), ordered(expected)
    for i in range(len(a)):
        for c in columns:
            va, ve = a.at[i, c], e.at[i, c]
            va = None if (not isinstance(va, tuple) and pd.isna(va)) else va
            ve = None if (not isinstance(ve, tuple) and pd.isna(ve)) else ve
            if hasattr(va, "item"):
                va = va.item()
            if hasattr(ve, "item"):
                ve = ve.item()
            assert _equal(va, ve, tol), f"row {i} column {c}: spark={va!r} sql={ve!r}"


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def sql_rows(tables_dir: str, statement: str) -> pd.DataFrame:
    return duck(tables_dir).execute(statement).df()
