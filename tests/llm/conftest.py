"""Parametrized corpus fixture shared by the operator tests."""

import pytest

from tests.builders import read_rows
from tests.llm.corpus import make_edge_case_rows


@pytest.fixture(params=["ordinary", "odd", "empty"])
def rows(request: pytest.FixtureRequest, small_data: str) -> list[tuple]:
    if request.param == "ordinary":
        documents = read_rows(small_data, "documents")
        return [(row["doc_id"], row["text"], row["source"]) for row in documents]
    return make_edge_case_rows() if request.param == "odd" else []
