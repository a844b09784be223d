"""Shared fixtures: one local session and the test-data folders."""

from __future__ import annotations

import os

import duckdb
import pytest

from staylens.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = str(tmp_path_factory.mktemp("checkpoint"))
    session = build_session(
        master="local[4]", app_name="staylens-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": checkpoint, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the delivered tables registered as views."""
    con = duckdb.connect()
    for name in ("stays", "hospitals", "severity_lines", "code_catalog"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
