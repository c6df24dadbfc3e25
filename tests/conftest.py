import os
import tempfile

import pytest

from patronage.session import build_session


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_PRESET"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="patronage-test-ckpt-")
    session = build_session("local[4]", "patronage-tests", 4, extra)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")
