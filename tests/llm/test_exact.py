"""Exact duplicates against grouping in plain Python."""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict

import pytest

from ridelens.llm.exact import drop_exact_duplicates, exact_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_equal_those_of_a_dictionary(odd_docs, keep):
    groups = defaultdict(list)
    for row in odd_docs.collect():
        groups[(row.text or "").translate(LOWER)].append(row.doc_id)
    found = defaultdict(list)
    for row in exact_duplicates(odd_docs, keep=keep).collect():
        found[row.text_sha256].append(row)
    assert len(found) == len(groups)
    for text, ids in groups.items():
        rows = found[hashlib.sha256(text.encode()).hexdigest()]
        known = [i for i in ids if i is not None]
        best = (min if keep == "smallest" else max)(known) if known else None
        assert sorted((r.doc_id for r in rows), key=str) == sorted(ids, key=str)
        assert {(r.keep_id, r.group_size) for r in rows} == {(best, len(ids))}
        assert [r.doc_id for r in rows if r.kept] == [best]


def test_dropping_leaves_one_whole_row_of_each_text(odd_docs):
    left = drop_exact_duplicates(odd_docs)
    texts = [(r.text or "").translate(LOWER) for r in odd_docs.collect()]
    assert left.columns == odd_docs.columns
    assert sorted((r.text or "").translate(LOWER) for r in left.collect()) == sorted(set(texts))


def test_no_rows(no_docs):
    assert exact_duplicates(no_docs).collect() == []
    assert drop_exact_duplicates(no_docs).collect() == []


def test_nothing_runs_in_python(odd_docs):
    plan = exact_duplicates(odd_docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
