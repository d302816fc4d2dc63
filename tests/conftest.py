"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

Tables come from the folder named by the TEST_DATA_DIR environment variable,
which holds the sf0.001, sf0.01 and sf0.1 sub-folders.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = (
    "sales_actuals", "sales_plan", "customer_master", "outlet_master", "product_master",
    "plant_master", "company_master", "geography_master", "sales_org_tse", "activation_mapping",
    "geography_keys", "customer_extracts",
)


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cellar-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("cellar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables beside the test data")
    return path


def duck(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_bag(actual: list[tuple], expected: list[tuple], rel=1e-6):
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"column counts differ at row {i}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)) and v is not None:
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (i, j, x, y)
            else:
                assert u == v, f"row {i} col {j}: {x} != {y}"


def assert_matches_sql(df, source_dir: str, sql: str):
    assert_same_bag(rows_of(df), duck(source_dir, sql))
