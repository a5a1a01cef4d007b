"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from voxsky.session import ensure_checkpoint_dir, local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = local_session("voxsky-tests", cores="4", shuffle_partitions=8)
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="voxsky-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    root = data_root()
    path = os.path.join(root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path
