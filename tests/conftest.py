"""Shared fixtures: one local Spark session and the warehouse test folders."""

from __future__ import annotations

import os

import pytest

from parcelsight.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one test scale; the base folder comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "parcelsight-tests",
                            {"spark.sql.shuffle.partitions": "8",
                             "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_factory():
    import duckdb

    cache = {}

    def make(root: str):
        if root not in cache:
            con = duckdb.connect()
            for f in os.listdir(root):
                if f.endswith(".parquet"):
                    name = f[:-len(".parquet")]
                    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{f}')")
            cache[root] = con
        return cache[root]

    return make
