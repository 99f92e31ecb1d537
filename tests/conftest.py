import os
import tempfile
import uuid

import pytest

from rsvpcast.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def fresh_checkpoint_dir(session) -> str:
    """A new folder inside the configured shared checkpoint folder (a temp folder if none is set)."""
    base = session.conf.get("spark.checkpoint.dir", None)
    folder = os.path.join(base, f"test-{uuid.uuid4().hex}") if base else tempfile.mkdtemp(prefix="rsvpcast-test-")
    session.conf.set("spark.rsvpcast.store.dir", folder)
    return folder


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    fresh_checkpoint_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")
