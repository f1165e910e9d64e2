"""Shared fixtures: one local Spark session, the test-table folders, DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from sanitas.session import local_session

TABLES = ("menu", "menu_page", "menu_item", "dish", "item_edits", "new_dish", "lineitem", "orders", "customer",
          "part", "supplier", "nation")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01, sf0.1 and odd", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = local_session("sanitas-tests", shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints",
                            extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str):
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _plain(value):
    import datetime
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return value


def _order(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of(df) -> list:
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=_order)


def sql_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_plain(v) for v in r) for r in res.fetchall()), key=_order)
