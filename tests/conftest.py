import os
from pathlib import Path

import pytest

from offblock.plans import crowds, joins
from offblock.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "offblock tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset large enough to train a model."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tight_limits(monkeypatch):
    """Lower the thresholds so a few rows trigger hot-key handling and no table is broadcast."""
    monkeypatch.setattr(crowds, "GROUP_ROWS", 5)
    monkeypatch.setattr(joins, "LANE_ROWS", 7)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
