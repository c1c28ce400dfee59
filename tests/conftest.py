"""Shared fixtures: one local Spark session, the test data folders, and a
DuckDB connection over a data folder's tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from immoflow.session import build_session

TABLES = ("category_catalog", "known_locations", "result_pages", "listing_cards",
          "raw_listings", "stored_listings", "listing_sightings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", 8, checkpoint_dir=tempfile.mkdtemp(prefix="immoflow-tests-"),
        extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
