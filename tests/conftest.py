import os
import tempfile

import pytest

from opsfabric.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="opsfabric-test-checkpoints-")
    session = build_session(
        "opsfabric-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints,
              "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="opsfabric-test-warehouse-"),
              "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
