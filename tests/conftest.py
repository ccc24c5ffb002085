"""Shared fixtures: one local Spark session and the folders of landed test tables.

``TEST_DATA_DIR`` must name the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd``; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from pitwall.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pitwall-tests-")
    session = build_session(
        "pitwall-tests", master="local[4]", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch(spark):
    from pitwall.session import new_run_dir
    return new_run_dir(spark, "test")
