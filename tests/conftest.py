"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB runner for expected-result SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("incident_feed", "incidents_current", "api_pages", "check_suites", "target_columns")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def _builder(scratch: str):
    return (
        SparkSession.builder.master("local[*]")
        .appName("kindling-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="kindling-tests-")
    session = _builder(scratch).getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        # The checkpoint folder is fixed when the session starts; provide one only when none is configured.
        session.stop()
        session = _builder(scratch).config("spark.checkpoint.dir", f"{scratch}/checkpoints").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def run_duckdb(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return format(value.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in records]


def sortable(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))
