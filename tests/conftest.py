"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1 (and the small 'odd'
copy with nulls, repeats and repeated keys next to them).
"""

from __future__ import annotations

import os
import sys
import time

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["TZ"] = "UTC"
time.tzset()
# Python workers inherit the path, so functions pickled by module path import cleanly.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH", "")) if p)
for p in (REPO, os.path.join(REPO, "tests")):
    if p not in sys.path:
        sys.path.insert(0, p)


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from cellwise.session import build_session

    session = build_session("cellwise-tests", master="local[*]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    root = _data_root()
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to TEST_DATA_DIR")
    return odd


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(_data_root(), "sf0.01")
