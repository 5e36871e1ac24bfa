"""Shared fixtures: one local session per test run and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from harborline.session import local_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="harborline-tests-")
    session = local_session(cores=4, shuffle_partitions=4, checkpoint_dir=f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"
