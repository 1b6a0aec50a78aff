"""Shared fixtures: one local Spark session, the table folders and a row comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest

from geoweft.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("geoweft-tests", cores="4", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geoweft-tests-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize_rows(rows) -> Counter:
    """Rows as a multiset of tuples, numbers rounded and dates as text."""
    return Counter(tuple(_cell(v) for v in row) for row in rows)


def assert_same_rows(actual_rows, expected_rows, limit: int = 5):
    a, e = normalize_rows(actual_rows), normalize_rows(expected_rows)
    if a != e:
        only_a = list((a - e).items())[:limit]
        only_e = list((e - a).items())[:limit]
        raise AssertionError(f"rows differ; only in actual: {only_a}; only in expected: {only_e}")
