"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from celltrace.session import local_session
from celltrace.sources.tables import TABLE_NAMES

DATA_DIR = os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="celltrace-tests")


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        p = os.path.join(path, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return str(v)


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)
