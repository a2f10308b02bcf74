"""Shared fixtures: one local session for the whole run, and the folders of input tables.

Input folders live under the folder named by the environment variable ``TEST_DATA_DIR``
(``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``, a small copy with nulls and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from vitalstats.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", app_name="vitalstats-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        # Only a session without a shared checkpoint folder gets a scratch one here.
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def smallest() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_folder("odd")
