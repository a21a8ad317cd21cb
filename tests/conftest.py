import os
import tempfile

import pytest

from basketry.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="basketry-tests", shuffle_partitions=8,
                            extra_conf={"spark.ui.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # Tests run on one machine, so a scratch folder stands in for the shared one.
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="basketry-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
