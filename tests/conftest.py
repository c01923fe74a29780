import os
import tempfile

import pytest

from cabspark.session import build_session
from tests.helpers import scale_dir


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="cabspark-test-warehouse-")
    session = build_session(
        app_name="cabspark-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={
            "spark.sql.warehouse.dir": warehouse,
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="cabspark-test-ckpt-"),
            "spark.driver.memory": "4g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return scale_dir("odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cabspark-test-")


def pytest_configure(config):
    assert os.environ.get("TEST_DATA_DIR"), "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1"
