import pytest

from tests.llm.corpora import make_edge_case_texts, read_stored_texts


@pytest.fixture(params=["typical", "odd", "empty"])
def texts(request):
    """Return (doc_id, text) pairs, parametrized over typical, edge-case and empty corpora."""
    if request.param == "typical":
        return read_stored_texts(request.getfixturevalue("small_dir"))
    return make_edge_case_texts() if request.param == "odd" else []
