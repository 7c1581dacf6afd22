"""Shared fixtures: one local Spark session, the test table folders and DuckDB over them."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from reptier.session import build_session

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reptier-tests-")
    session = build_session("local[4]", 8, extra={"spark.checkpoint.dir": f"{scratch}/ckpt"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{DATA}/sf0.001"


def duck_frame(root: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``root`` registered under its name."""
    con = duckdb.connect()
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()
