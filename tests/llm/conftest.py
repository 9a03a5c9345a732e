import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    write_documents,
)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_documents(
        tmp_path_factory.mktemp("odd"), make_edge_case_rows(), CONFLICTING_COLUMN_NAMES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def docs_dir(request):
    return request.getfixturevalue(request.param)
