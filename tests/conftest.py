import os
import tempfile

import pytest

from tidings.session import build_session


def pytest_configure(config):
    # Force a UTC process clock so collected timestamps compare as UTC.
    os.environ["TZ"] = "UTC"


@pytest.fixture(scope="session")
def spark():
    session = build_session("tidings-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) \
            and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidings-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidings-run-", dir="/tmp")
