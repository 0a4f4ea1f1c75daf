"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from storelytics.runtime import build_session

STORE_TABLES = ("categories", "users", "products", "product_catalog", "sessions", "carts",
                "cart_items", "store_orders", "order_items", "payments", "return_lines",
                "user_events")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("storelytics-tests", master="local[8]", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    # The shared folder normally comes from the cluster; tests name one only
    # when the environment has not.
    if not session.conf.get("spark.checkpoint.dir", None) and \
            session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storelytics-test-"))
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    for name in (*STORE_TABLES, "addresses"):
        path = os.path.join(sf_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()
