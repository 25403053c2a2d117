from __future__ import annotations

import os
from pathlib import Path

import pytest

from panelhouse import ResearchStore, build_session
from panelhouse.operators.skew import (
    MAX_BROADCAST_ROWS_CONF,
    MAX_GROUP_ROWS_CONF,
    MAX_PUSHED_SYMBOLS_CONF,
)
from tests.building import write_dirty_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_landing() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_landing() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_landing() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_landing(small_landing, tmp_path_factory) -> str:
    return write_dirty_landing(small_landing, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def store(spark, tmp_path) -> ResearchStore:
    return ResearchStore(spark, str(tmp_path / "store"))


@pytest.fixture(params=["ordinary", "crowded"])
def any_group_size(request, spark):
    """Run a test with default thresholds, then with low ones to force the large-data code paths."""
    low_thresholds = {
        MAX_GROUP_ROWS_CONF: "5",
        MAX_BROADCAST_ROWS_CONF: "0",
        MAX_PUSHED_SYMBOLS_CONF: "0",
    }
    overrides = low_thresholds if request.param == "crowded" else {}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)
