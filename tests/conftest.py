"""Shared fixtures: one local Spark session and the folder holding the test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "eventide-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="eventide-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")
