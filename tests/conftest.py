import os
import tempfile

import pytest

from reelrank.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="reelrank-test-")
    session = build_session("local[4]", app_name="reelrank-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g",
                                   "reelrank.work.dir": work + "/tables"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
