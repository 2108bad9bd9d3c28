import pytest

from tests.brute_force.basics import Tables


@pytest.fixture(scope="session")
def large_sample(data_root):
    """Return realistic sample tables with 10,000 documents, enough to evaluate a classifier."""
    return Tables(data_root / "sf0.1")
