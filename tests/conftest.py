"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from friperie.session import build_session
from friperie.sources.tables import SCHEMAS
from tests.rough_data import DirtyDataGenerator
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, so the JVM's C1 JIT compiler is sufficient.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC zone to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    generator = DirtyDataGenerator(1)
    rows_by_table = {name: getattr(generator, name)() for name in SCHEMAS}
    return write_tables(tmp_path_factory.mktemp("rough"), rows_by_table)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["data_dir", "rough_dir", "empty_dir"])
def tables(request) -> str:
    """Parametrize a test over the sample, dirty and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
