"""Runs and collapsed texts against a search through all periods and places."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm.repetitions import COVER, CYCLE, SuffixSample, collapse_repetitions, find_runs


def all_runs(words, min_length=6, exponent=4):
    """Every run, found by comparing each word with that a period before."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                length = i - start
                if length >= max(min_length, exponent * period):
                    found.setdefault((start, length), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_words(draw, size):
    """Words with stretches that repeat, some nested or broken by one word."""
    words = []
    while len(words) < size:
        unit = [draw.choice("abcde") for _ in range(draw.choice([1, 1, 2, 3, 5, 8, 40, 90]))]
        unit = unit * draw.choice([1, 1, 2, 5]) + [draw.choice("abc")] * draw.choice([0, 0, 1])
        words += (unit * draw.choice([1, 1, 1, 3, 4, 5, 7]))[: draw.choice([None, -1])]
    return words[:size]


def test_the_cover_has_all_distances():
    assert {(i - j) % CYCLE for i in COVER for j in COVER} == {*range(CYCLE)}


@pytest.mark.parametrize("seed", range(8))
def test_common_words_of_any_two_places(seed):
    words = np.array([ord(w) for w in made_up_words(random.Random(seed), 300)] + [0])
    i, j = (x.ravel() for x in np.meshgrid(np.arange(301), np.arange(301)))
    i, j = i[i != j], j[i != j]
    expected = np.zeros((302, 302), dtype=int)
    for a in range(300, -1, -1):
        for b in range(300, -1, -1):
            expected[a, b] = expected[a + 1, b + 1] + 1 if a != b and words[a] == words[b] else 0
    assert (SuffixSample(words).common(i, j) == expected[i, j]).all()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=4), st.integers(3, 5))
def test_runs_of_small_texts(texts, exponent):
    words = np.array([w for text in texts for w in text], dtype=np.int64)
    found = find_runs(words, np.array([len(t) for t in texts], dtype=np.int64), 6, exponent)
    expected = [(i, *run) for i, text in enumerate(texts) for run in all_runs(text, 6, exponent)]
    assert [*map(tuple, found.tolist())] == expected


def test_long_texts_beside_short_ones(spark):
    draw = random.Random(3)
    texts = {i: made_up_words(draw, draw.choice([0, 5, 60, 400, 1500])) for i in range(60)}
    texts |= {60: ["spam"] * 3000, 61: [str(i % 700) for i in range(3000)], 62: [str(i) for i in range(3000)]}
    blank = {i: draw.choice(["\n", "\t ", "  "]) for i in texts}
    rows = [(i, blank[i].join([*words, ""]) if i % 2 else " ".join(words)) for i, words in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: ([*map(tuple, r.runs)], r.text) for r in collapse_repetitions(docs).collect()}
    for i, words in texts.items():
        runs = all_runs(words)
        assert found[i] == (runs, collapsed(words, runs)), i


def test_odd_rows(odd_docs, no_docs):
    assert collapse_repetitions(no_docs).collect() == []
    found = collapse_repetitions(odd_docs).collect()
    expected = []
    for row in odd_docs.collect():
        words = re.findall(r"[^ \t-\r]+", row.text or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 13)]
        expected.append((row.doc_id, runs, collapsed(words, runs)))
    assert sorted(((r.doc_id, [*map(tuple, r.runs)], r.text) for r in found), key=str) == sorted(expected, key=str)
    with pytest.raises(ValueError, match="exponent"):
        collapse_repetitions(odd_docs, exponent=2)
