import pytest


@pytest.fixture(scope="session")
def samples(medium_logs: str) -> str:
    """Return the sample data directory containing 1,000 documents."""
    return medium_logs
