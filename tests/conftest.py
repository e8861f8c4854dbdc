import os

import pytest

from aforo.session import get_spark


@pytest.fixture(scope="session")
def spark():
    return get_spark("local[4]", partitions=8)


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
