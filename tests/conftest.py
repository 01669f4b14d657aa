"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "peers", "peer_docs", "ip_clients", "node_pages", "asn_ranges", "block_guesses", "feed_pages",
    "validator_records", "validator_returns", "deposits", "depositor_labels", "remote_results",
]


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    store = tempfile.mkdtemp(prefix="stakelens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stakelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("stakelens.store.dir", store)
        .config("stakelens.as_of", "2023-01-15T12:00:00")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "as_tuple"):
        return int(value) if value == int(value) else float(value)
    return value


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, expected_rows):
    got = normalized_rows(spark_df.collect())
    want = normalized_rows(expected_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
