"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from quotemill.operators.ordered import BLOCK_ROWS_SETTING
from quotemill.session import WORKSPACE_SETTING, build_session
from quotemill.streaming.runner import StreamSettings
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session with task retries and a non-UTC time zone to expose time zone bugs."""
    session = build_session(
        "quotemill-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path of the sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small dataset with many ties, boundary values, duplicates and invalid values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_blocks(spark):
    """Lower the block size so that even small groups are split, like hot keys on a cluster."""
    spark.conf.set(BLOCK_ROWS_SETTING, "16")
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    """Return each dataset path in turn, enabling small blocks for the edge-case dataset."""
    if request.param == "awkward":
        request.getfixturevalue("small_blocks")
    return request.getfixturevalue(request.param)


@pytest.fixture
def lasting_workspace(spark, tmp_path):
    """Configure a persistent workspace so that each run of a job resumes from the previous one."""
    spark.conf.set(WORKSPACE_SETTING, str(tmp_path / "workspace"))
    yield tmp_path / "workspace"
    spark.conf.unset(WORKSPACE_SETTING)


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    """Return stream settings with fresh output and checkpoint directories."""
    return StreamSettings.one_off(str(tmp_path / "streams"))
