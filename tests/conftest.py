import os

import pytest

from lendscope.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    extra = {}
    session = build_session("local[4]", shuffle_partitions=8, app_name="lendscope-tests", extra=extra)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getConf().get(
            "spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def testdata():
    return os.environ["TEST_DATA_DIR"]
