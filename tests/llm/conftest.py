import pytest

from tests.support import sample_dir


@pytest.fixture(scope="session")
def corpus() -> str:
    return sample_dir("sf0.01")
