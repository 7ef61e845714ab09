import pytest

from tests.books import generate_edge_case_rows
from tests.support import create_local_session, write_dataset


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def odd_books(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_books(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
