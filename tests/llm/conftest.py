"""Made-up documents with odd rows, shared by the tests of this folder."""

from __future__ import annotations

import os

import pytest

ODD_ROWS = [
    (1, "One two  three", "web", 9), (2, "one two three", None, 9), (3, None, "web", 9), (4, "", "books", None),
    (5, "One\ttwo three", "web", 9), (5, "One\ttwo three", "web", 9), (5, "other text", "news", 9), (None, "One two three", "web", 9),
    (None, None, None, None), (8, "é ß — \U0001f600 " * 4000, "books", 9), (9, " \n ", "web", 9),
]


@pytest.fixture
def odd_documents(spark):
    """Nulls, blank and very long texts, repeated ids and rows, and columns named like internal ones."""
    rows = [(*r, 1, "x", "y", 0.5) for r in ODD_ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, row int, digest string, blob string, size double")


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
