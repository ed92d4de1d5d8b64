"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder that holds the table sets (sf0.001, sf0.01,
sf0.1 and odd); it has no default.
"""

from __future__ import annotations

import os

import pytest

from waterline.session import build_session

@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark-work")
    session = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": str(work)})
    yield session
