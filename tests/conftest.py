"""Shared fixtures: a local Spark session, the test data folders, DuckDB views."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    out = tempfile.mkdtemp(prefix="mandiflow-test-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("mandiflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "6g")
               .config("mandiflow.output.dir", out)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(out, "checkpoints"))
    yield session
    session.stop()


def duck_views(data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con


def _key(v):
    """Coarse sort key: doubles rounded so engines agree on the order."""
    if isinstance(v, float):
        return ("f", float(f"{v:.5g}")) if not math.isnan(v) else ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    if v is None:
        return ("~none",)
    if hasattr(v, "as_tuple"):
        return ("f", float(f"{float(v):.5g}"))
    return ("v", v)


def _same(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if hasattr(b, "as_tuple"):
        b = float(b)
    if hasattr(a, "as_tuple"):
        a = float(a)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, duck_rel, ordered: bool = False):
    """Spark rows equal DuckDB rows column by column; doubles to a relative 1e-9."""
    s_cols = spark_df.columns
    d = duck_rel.fetchall()
    d_cols = duck_rel.columns
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s = [tuple(r) for r in spark_df.collect()]
    if not ordered:
        s = sorted(s, key=lambda r: repr(_key(r)))
        d = sorted(d, key=lambda r: repr(_key(r)))
    assert len(s) == len(d), (len(s), len(d))
    for a, b in zip(s, d):
        assert _same(a, b), (a, b)
