"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from dockflow.session import build_session, ensure_checkpoint_dir
from dockflow.sources.tables import TABLE_SCHEMAS


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", extra_conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="dockflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-data folder beside the scale folders")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def canonical(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of text, doubles to 9 significant digits, NULL/NaN alike."""
    out = []
    for r in df.itertuples(index=False):
        row = []
        for v in r:
            if v is None or (isinstance(v, float) and v != v):
                row.append("NULL")
            elif isinstance(v, float):
                row.append(f"{v:.9g}")
            elif hasattr(v, "tolist"):
                row.append(str(v.tolist()))
            elif not isinstance(v, (str, list, tuple, dict)) and pd.isna(v):
                row.append("NULL")
            elif hasattr(v, "year"):
                row.append(str(pd.Timestamp(v)))
            else:
                row.append(str(v))
        out.append(tuple(row))
    return sorted(out)


def assert_same(result, sql: str, data_dir: str) -> None:
    """A Spark result equals a DuckDB statement as a bag of rows, same columns."""
    got = result.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    assert canonical(got) == canonical(want[list(got.columns)])
