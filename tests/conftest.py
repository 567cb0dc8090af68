import os
import tempfile

import pytest

from tarmac.session import build_session

# Folder holding sf0.001, sf0.01 and sf0.1; it has no default on purpose.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tarmac-tests-")
    session = build_session("local[8]", "tarmac-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    })
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="tarmac-test-")


@pytest.fixture(scope="session")
def tables():
    return os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(DATA_ROOT, "sf0.001")
