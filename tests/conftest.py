import os
from pathlib import Path

import pytest

from riskframe.session import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override the Spark session config for a single test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that small shuffles span several partitions, as large ones would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def split_every(settings):
    """Return a function that sets the input split size in bytes, so that small files are split like large ones."""
    return lambda size: settings(
        {
            "spark.sql.files.maxPartitionBytes": size,
            "spark.sql.files.openCostInBytes": 1,
        }
    )


def _sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_data():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tiny_data, tmp_path_factory):
    return awkward_tables.write_edge_case_tables(
        tiny_data, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_data(tiny_data, tmp_path_factory):
    return awkward_tables.write_empty_tables(
        tiny_data, tmp_path_factory.mktemp("empty")
    )
