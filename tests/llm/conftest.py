"""Tables that the tests of the corpus operators build."""

from __future__ import annotations

import os

import pytest
from made_text import prose

os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def docs_of(spark):
    """A table of documents with columns whose names operators use themselves."""

    def make(texts: dict | list):
        rows = [(i, t, "en", "s", 0, "x", 1.0) for i, t in (texts.items() if isinstance(texts, dict) else texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard string, score double")

    return make


@pytest.fixture(scope="session")
def odd(docs_of):
    """Null ids and texts, empty and blank texts, repeated rows, one very long text."""
    long = prose(1, 9000)
    return docs_of([(1, None), (None, "lost words here"), (2, ""), (3, "   "), (4, "a"), (4, "a"), (5, long), (6, long), (7, "x  y \n\n z "), (None, None)])


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
