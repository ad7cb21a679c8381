import os
import tempfile

import pytest

from cardwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="cardwatch-test-")
    session = build_session("cardwatch-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": folder,
                                   "spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
