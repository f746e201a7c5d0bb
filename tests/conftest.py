import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from deskmetrics.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="deskmetrics-test-ck-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="deskmetrics-test-")
