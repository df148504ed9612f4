"""Rows that every operator has to survive."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, source string, n_tokens string, row string, id string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: nulls everywhere, empty, blank, very long, repeated; columns named as results are."""
    sentence = "the quick brown fox jumps over the lazy dog near the river bank "
    rows = [
        (1, None, "a", None, None, None),
        (2, "", "a", "x", "y", "z"),
        (3, " \n\t ", None, "x", None, "z"),
        (4, sentence * 3000, "a", "x", "y", "z"),
        (5, "ÀB c d ẞ İ 漢字", "b", "x", "y", "z"),
        (6, "àb C d ẞ İ 漢字", "b", "x", "y", "z"),
        (7, sentence * 5, "b", "x", "y", "z"),
        (8, sentence.upper() * 5, "", "x", "y", "z"),
        (9, sentence * 5, "", "x", "y", "z"),
        (9, sentence * 5, "", "x", "y", "z"),
        (None, sentence * 5, "", "x", "y", "z"),
        (None, None, None, None, None, None),
        (12, "one", "c", "x", "y", "z"),
        (13, "x" * 70000, "c", "x", "y", "z"),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
