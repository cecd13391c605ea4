"""Shared fixtures: a local Spark session, the data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from flightmart.sources.schemas import SCHEMAS

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("flightmart-tests")
        .config("spark.driver.memory", "4g")  # one session runs all tests and keeps what it knows of their queries
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(DATA_DIR / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(DATA_DIR / "odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table of ``base`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def rows_equal(spark_rows, duck_rows, rel=1e-9, abs_=1e-9) -> None:
    """Assert two row multisets are equal, floats compared with a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None, (ra, rb)
                assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_), (ra, rb)
            else:
                assert va == vb, (ra, rb)
