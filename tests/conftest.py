"""Shared fixtures: one local Spark session and DuckDB views over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from circula.schema import SCHEMAS, TABLES
from circula.sources.tables import Lending


def data_dir(scale: str) -> str:
    """Folder of one scale (e.g. 'sf0.01' or 'odd') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="circula-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("circula-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(ckpt, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(ckpt, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def clean_tables(spark) -> Lending:
    """A few made-up rows per table that break no integrity rule."""
    day, amount = dt.date, decimal.Decimal("30.00")
    rows = {
        "genres": [(1, "Essays")], "publishers": [(1, "Quay Press", None)], "authors": [(1, "Ada", "Reed", None, 1950), (2, "", "Moss", None, None)],
        "books": [(1, "Harbour", 1, 1, 1, 2001, None, 2), (2, "Inland", 2, 1, 1, None, None, 1)],
        "readers": [(1, "Kim", "Lake", None, None, day(2024, 1, 5)), (2, "Sam", "Hill", None, None, day(2025, 3, 1))],
        "loans": [(1, 1, 1, day(2026, 1, 1), day(2026, 1, 15), day(2026, 1, 18), "returned"), (2, 2, 2, day(2026, 8, 1), day(2026, 8, 15), None, "active")],
        "fines": [(1, 1, amount, day(2026, 1, 18), False)],
    }
    return Lending(**{t: spark.createDataFrame(rows[t], SCHEMAS[t]) for t in TABLES})


def duck_for(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per lending table at `location`."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql: str, ordered: bool = True):
    """The Spark result equals the DuckDB statement: same columns and rows."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    names = [d[0] for d in con.execute(sql).description]
    assert df.columns == names
    if not ordered:
        key = lambda r: tuple((x is None, str(x)) for x in r)
        got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want)
    assert got == want
