import os

import pytest

from aerolens.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("aerolens-tests", cores=4, partitions=4)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
