"""Shared fixtures: one local Spark session and the data folders under TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from mezze.session import build_session

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers inherit the environment, so they find the package wherever pytest starts.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")]).rstrip(os.pathsep)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]",
        app_name="mezze-tests",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="mezze-ckpt-", dir="/tmp"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="mezze-test-", dir="/tmp")
