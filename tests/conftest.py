import os

import pytest

from modsift.session import local_session


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs a query over a whole test folder")


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="modsift-tests")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")
