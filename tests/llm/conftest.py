"""Fixtures for the corpus operators."""

import pytest


@pytest.fixture
def corpus(table):
    """Return a factory that builds a document DataFrame from (id, text) pairs or texts (ids from 0)."""

    def make_corpus(texts):
        rows = [
            text if isinstance(text, tuple) else (n, text)
            for n, text in enumerate(texts)
        ]
        return table(rows, "doc_id bigint, text string")

    return make_corpus
