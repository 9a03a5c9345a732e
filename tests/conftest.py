"""Shared fixtures for the Spark session and test data directories."""

import os
import shutil
from pathlib import Path

import pytest
from millrace.session import get_or_create_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler: on tables this small it costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_or_create_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return a dataset large enough for models to generalise to held-out rows."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return a dataset large enough for models to reach their target quality."""
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir, **awkward.make_tables())
    shutil.copyfile(
        f"{small_dir}/network_layers.parquet", output_dir / "network_layers.parquet"
    )
    return str(output_dir)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
