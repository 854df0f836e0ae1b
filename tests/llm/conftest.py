"""Small tables that the tests build. The texts are made up."""

from __future__ import annotations

import pytest

from llm_data import prose

DOCUMENTS = "doc_id long, text string, source string, size int, node string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, ties, repeated
    rows and columns whose names the operators use themselves."""
    long = prose(1, 30_000)
    near = prose(2, 200)
    rows = [
        (1, None, "a", 1, "x"), (2, "", "a", 2, None), (3, " \n\t", None, 3, "x"), (4, "!?", "b", 4, "x"),
        (5, long, "a", 5, "x"), (6, long + " tail", "b", 6, "x"), (7, long.upper(), None, 7, "x"),
        (8, near, "b", None, "x"), (9, near + " end", "b", 9, "x"), (9, near + " end", "b", 9, "x"),
        (None, near, None, 10, "x"), (None, prose(3, 50), "c", 11, "x"), (12, "two words", "c", 12, "x"),
        (13, "two words", "c", 13, "x"), (14, "one", "é", 14, "x"),
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
