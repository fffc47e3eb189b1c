import os

import pytest

from txnrisk.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="txnrisk-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "4g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    # Beside the scale folders: the same tables with nulls, repeated rows
    # and repeated keys.
    return os.path.join(data_root, "odd")
