"""Shared fixtures: one local Spark session, and the folder of test tables.

The folder holding the scale folders comes from ``TEST_DATA_DIR``; tests read the
small ``odd`` copy (nulls, repeated rows and keys) and ``sf0.01``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from delayline.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="delayline-tests-")
    session = build_session("local[4]", "delayline-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                                   "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                                   "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return f"{data_root}/sf0.01"
