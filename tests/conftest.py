from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from chartsweep import build_session
from tests import databases
from tests.support import write_database

# Every example runs Spark jobs, so use a few deterministic examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose any dependence on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample databases sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_database(spark, tmp_path_factory):
    return write_database(tmp_path_factory.mktemp("awkward"), databases.awkward(seed=7))


@pytest.fixture(scope="session")
def empty_database(spark, tmp_path_factory):
    return write_database(tmp_path_factory.mktemp("empty"), {})
