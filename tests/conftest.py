"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with NULLs, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from cardwatch.session import local_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    s = local_session(8)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-test-ckpt-"))
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cardwatch-test-")
