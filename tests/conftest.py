import os
import tempfile

import pytest

from newswire.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="newswire-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "newswire-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.newswire.store": f"{scratch}/store",
              "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()
