"""Licence phrases against a plain search, notices against changed wordings."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm.licenses import NOTICES, PHRASES, LicenceIndex, scan_licences, scan_text

INDEX, NOTICES_ONLY = LicenceIndex(), LicenceIndex(phrases=())
WORDS = sorted({w for p, _ in PHRASES for w in p.split()}) + ["Mit", "é", "x"]


def plain(text):
    """Number of words, and (start, label) of every phrase."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for i in range(len(words)) for p, label in PHRASES if words[i : i + len(p.split())] == p.split()]
    return len(words), places


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(WORDS), st.sampled_from([p for p, _ in PHRASES])), max_size=30), st.sampled_from([" ", "-", ".\n"]))
def test_phrases_equal_a_plain_search(words, between):
    text = between.join(words)
    found = scan_text(text.encode(), INDEX, 0.8)
    n_words, places = plain(text)
    assert found.n_words == n_words
    assert sorted(found.starts) == sorted(i for i, _ in places)
    assert found.base == {label for _, label in places} <= found.labels


@pytest.mark.parametrize("label, text, keys", NOTICES, ids=[n[0] for n in NOTICES])
def test_notices_are_found_unless_a_key_phrase_is_missing(label, text, keys):
    around = "some code\n# {}.\nmore code"
    assert label in scan_text(around.format(text.title()).encode(), NOTICES_ONLY, 0.8).labels
    for key in keys:
        other = text.replace(key, key[:-1] + "x")
        assert label not in scan_text(around.format(other).encode(), NOTICES_ONLY, 0.8).labels


def test_a_notice_may_differ_in_some_words():
    text = dict((n[0], n[1]) for n in NOTICES)["bsd"]
    changed = text.replace("following", "next").replace("redistribution", "distribution")
    found = scan_text(changed.encode(), INDEX, 0.8)
    assert found.labels == {"bsd"} and found.base == set() and 0.8 <= found.score < 1
    assert scan_text(changed.encode(), INDEX, 0.95).labels == set()


def test_added_and_missing_words():
    """Notices as they are found: with a word more, with one less, and in comments of which each line begins with a word."""
    notices = {n[0]: n[1] for n in NOTICES}
    labels = lambda text: scan_text(text.encode(), INDEX, 0.8).labels
    assert labels(notices["mit"].replace("any person", "any one person")) == {"mit"}
    assert labels("x y " * 30 + notices["isc"].replace("and or distribute", "and distribute")) == {"isc"}
    for leader in ("dnl", "C", "REM"):
        words = notices["gpl-2-or-later"].split()
        lines = [f"{leader} " + " ".join(words[i : i + 7]) for i in range(0, len(words), 7)]
        assert labels("\n".join(lines)) == {"gpl-2-or-later"}


@pytest.mark.parametrize("label, text, keys", NOTICES, ids=[n[0] for n in NOTICES])
def test_notices_are_told_apart(label, text, keys):
    assert scan_text(text.encode(), NOTICES_ONLY, 0.8).labels == {label}


def test_odd_rows(spark, odd_docs, no_docs):
    extra = spark.createDataFrame([(99, "CC-BY-NC, under the MIT license; cc by nc", *["x"] * 4)], odd_docs.schema)
    rows = scan_licences(odd_docs.union(extra)).collect()
    assert len(rows) == odd_docs.count() + 1
    (last,) = (r for r in rows if r.doc_id == 99)
    assert last[1:] == (10, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)
    assert {r[1:] for r in rows if r.doc_id in (1, 2, 3)} == {(0, 0, None, None, "", "", 0.0)}
    assert scan_licences(no_docs).collect() == []
