import os
import tempfile

import pytest

from paddock.session import build_session

from compare import data_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="paddock-tests", shuffle_partitions=8,
                      checkpoint_dir=None, extra={"spark.driver.memory": "12g"})
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")
