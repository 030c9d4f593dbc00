import os
import tempfile

import pytest

from peakwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="peakwatch-tests", shuffle_partitions=4)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="peakwatch-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]
