"""Shared fixtures: one local session and the folder of test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from candela.schemas import LISTINGS_SCHEMA, RAW_BARS_SCHEMA
from candela.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def raw_rows(spark, rows):
    """Raw bars from tuples (fetch_id, Stock_ID, Type, Date, O, H, L, C, Volume, fetched_at).

    ``Date`` may be a date (taken as midnight) or None; Adj_Close copies Close.
    """
    out = []
    for fid, sid, typ, day, o, h, lo, c, vol, at in rows:
        ts = midnight(day) if isinstance(day, dt.date) and not isinstance(day, dt.datetime) else day
        out.append((fid, sid, typ, ts, o, h, lo, c, c, vol, at))
    return spark.createDataFrame(out, RAW_BARS_SCHEMA)


def listing_rows(spark, rows):
    """Listings from (Stock_ID, Type) pairs."""
    return spark.createDataFrame(
        [(sid, typ, "name", "stock", None, None) for sid, typ in rows], LISTINGS_SCHEMA
    )
