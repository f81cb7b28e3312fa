import os

import pytest

from turnstats.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[8]", shuffle_partitions=8)


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df, order=None):
    """Collected rows as sorted tuples, for order-independent comparison."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
