import os
import tempfile

import pytest

from quire.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the data folders")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    session = build_session("local[*]", "quire-tests", 8, extra)
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quire-test-ckpt-"))
    yield session


@pytest.fixture
def tmp_out(tmp_path):
    return str(tmp_path)
