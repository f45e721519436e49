import os
from pathlib import Path

import pytest

from landfall.session import build_session
from tests.fleet import Fleet
from tests.messy_fleet import build_messy_fleet
from tests.support import INTERPRETED_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession with a large UTC offset, so every test also checks time zone independence."""
    session = build_session(
        "landfall tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            **INTERPRETED_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the sample tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Path to the sample tables at a scale factor large enough to measure accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Path to a small, randomly generated fleet with a high rate of edge cases."""
    return build_messy_fleet(tmp_path_factory.mktemp("messy"), seed=1).write()


@pytest.fixture
def fleet(tmp_path):
    """An empty ``Fleet`` builder for the test to populate."""
    return Fleet(tmp_path / "data")
