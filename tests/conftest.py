import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from tickframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="tickframe-tests", conf={"spark.sql.shuffle.partitions": "8"})
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
