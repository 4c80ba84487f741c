import os
import tempfile

import pytest

from textgraph.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="textgraph-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="textgraph-test-"))
    yield session


@pytest.fixture(scope="session")
def tables_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="textgraph-scratch-")
