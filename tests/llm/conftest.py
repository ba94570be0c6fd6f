"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), odd=True)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), odd=False)


@pytest.fixture(params=["sample_tables", "odd_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the sample and edge-case corpora."""
    return request.getfixturevalue(request.param)
