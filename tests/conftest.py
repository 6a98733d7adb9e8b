"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from titlecat.session import build_session
from titlecat.sources.tables import TABLE_NAMES, table_path


def data_root(scale: str) -> str:
    """Folder of one scale ("sf0.001", "sf0.01", "sf0.1" or "odd") under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="titlecat-tests",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of `root` as a view, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con
