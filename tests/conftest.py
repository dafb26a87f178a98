import os
import tempfile
from pathlib import Path

import pytest

from hazecast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="hazecast-tests")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hazecast-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return Path(root)


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
