import os
from pathlib import Path

import pytest

from facetry.session import build_session
from facetry.sources.scratch import temporary_scratch
from tests import awkward_tables
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    return build_session(
        "facetry-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def spark(session):
    with temporary_scratch(session):
        yield session


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths used for large data."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    return awkward_tables.write(
        data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    return awkward_tables.write(
        data_root / "sf0.001", tmp_path_factory.mktemp("empty"), size=0
    )
