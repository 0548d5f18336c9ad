import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from telemetra.session import build_session

    s = build_session("telemetra-tests", master="local[4]", shuffle_partitions=4,
                      extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd; tests need TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]
