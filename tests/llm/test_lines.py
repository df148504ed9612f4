"""Repeated lines against comparing all lines."""

from __future__ import annotations

import numpy as np
import pytest

from ridelens.llm import lines
from ridelens.llm.lines import drop_repeated_lines, repeated_lines


def plain(docs, shingle, similarity):
    """Per document, the numbers of repeated lines, their classes and the links of all lines, by comparing every line with every other."""
    lines = []
    for doc, text in sorted(docs):
        for number, line in enumerate((text or "").encode().lower().split(b"\n")):
            words = line.split()
            if words:
                lines.append((doc, number, tuple(words), {tuple(words[i : i + shingle]) for i in range(max(len(words) - shingle, 0) + 1)}))
    alike = lambda x, y: len(x[3] & y[3]) >= similarity * len(x[3] | y[3])
    first, links, repeated = list(range(len(lines))), {i: 0 for i, _ in docs}, {i: [] for i, _ in docs}
    near = [[j for j, y in enumerate(lines) if j != i and alike(x, y)] for i, x in enumerate(lines)]
    changed = True
    while changed:
        new = [min([first[i], *(first[j] for j in near[i])]) for i in range(len(lines))]
        changed, first = new != first, new
    for i, (doc, number, words, _) in enumerate(lines):
        links[doc] += len({lines[j][2] for j in near[i]} - {words})
        if any(j < i for j in near[i]):
            repeated[doc].append((number, first[i]))
    return repeated, links


def check(found, docs, shingle=5, similarity=0.8):
    """Results of the operator against ``plain``; classes may have any names."""
    repeated, links = plain(docs, shingle, similarity)
    rows = {r.doc_id: r for r in found}
    assert {i: r.repeated for i, r in rows.items()} == {i: [n for n, _ in some] for i, some in repeated.items()}
    assert {i: r.n_links for i, r in rows.items()} == links
    names = {(c, name) for i, r in rows.items() for (_, c), name in zip(repeated[i], r.classes)}
    assert len(names) == len({c for c, _ in names}) == len({name for _, name in names})
    return repeated, links


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents whose lines are copies, near copies and chains of near copies of each other."""
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(60)]
    pool = [list(rng.choice(words, rng.integers(1, 40))) for _ in range(25)]
    docs = []
    for doc in range(60):
        text = []
        for _ in range(rng.integers(0, 6)):
            line = list(pool[rng.integers(0, len(pool))])
            for _ in range(rng.integers(0, 3)):
                line[rng.integers(0, len(line))] = str(rng.choice(words))
            text.append(" ".join(line[rng.integers(0, 2) :]).title())
        docs.append((doc, "\n".join(text)))
    return docs


@pytest.mark.parametrize("shingle, similarity, group", [(5, 0.8, 1000), (1, 0.8, 1000), (1, 0.7, 3)])
def test_repeats_equal_those_of_all_comparisons(spark, corpus, monkeypatch, shingle, similarity, group):
    monkeypatch.setattr(lines, "GROUP", group)
    table = spark.createDataFrame(corpus, "doc_id long, text string").repartition(5)
    rows = repeated_lines(table, shingle=shingle, similarity=similarity).collect()
    expected, links = check(rows, corpus, shingle, similarity)
    assert sum(map(len, expected.values())) > 20 and sum(links.values()) > 20
    found = {r.doc_id: r for r in rows}
    for doc, text in corpus:
        assert found[doc].n_lines == (text.count("\n") + 1 if text else 0)


def test_long_lines_and_small_chunks(spark, corpus, monkeypatch):
    long = [(100 + i, " ".join(f"x{k}" for k in range(3000)) + f" end{i}\nshort") for i in range(3)]
    monkeypatch.setattr(lines, "CHUNK", 500)
    table = spark.createDataFrame(corpus + long, "doc_id long, text string").repartition(2)
    found = repeated_lines(table).collect()
    check(found, corpus + long)
    assert {r.doc_id: r.repeated for r in found if r.doc_id >= 100} == {100: [], 101: [0, 1], 102: [0, 1]}


def test_a_later_line_between_two_marks_only_itself(spark):
    """Lines 1 and 2 aren't similar; line 3 resembles both."""
    words = [f"w{i}" for i in range(20)]
    docs = [(1, " ".join(words[:16])), (2, " ".join(words[4:])), (3, " ".join(words[2:18]))]
    found = repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), shingle=1, similarity=0.75).collect()
    assert {r.doc_id: (r.repeated, r.n_links) for r in found} == {1: ([], 1), 2: ([], 1), 3: ([0], 2)}


def test_short_lines_repeat_only_equal_ones(spark):
    docs = [(1, "Share this\n\nHome"), (2, "share  this\nshare this page\n\n}"), (3, "home\n}\nshare")]
    found = repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.repeated for r in found} == {1: [], 2: [0], 3: [0, 1]}


def test_dropping_keeps_all_other_lines(spark):
    same = "one two three four five six"
    rows = [(2, f"a\n{same}\n\nb", "x"), (1, same.upper(), "y"), (3, None, "z"), (3, None, "z"), (None, f"{same}\nc", "z"), (2, f"a\n{same}\n\nb", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    left = sorted(map(tuple, drop_repeated_lines(docs).collect()), key=str)
    assert left == sorted([(1, same.upper(), "y"), (2, "a\n\nb", "x"), (2, "", "x"), (3, None, "z"), (3, None, "z"), (None, "c", "z")], key=str)
    full = drop_repeated_lines(docs, report=True)
    assert full.columns == ["doc_id", "text", "n_lines", "n_repeated", "repeated", "classes", "n_links"]
    assert sorted((r.n_lines, r.n_repeated) for r in full.collect()) == [(0, 0), (0, 0), (1, 0), (2, 1), (4, 1), (4, 3)]


def test_odd_rows(odd_docs, no_docs):
    found = repeated_lines(odd_docs).collect()
    assert len(found) == odd_docs.count()
    # Saying the same over and over adds no tokens: all five lines equal that of document 4.
    assert {r.doc_id: r.n_repeated for r in found if r.doc_id in (4, 7, 8, 9)} == {4: 0, 7: 1, 8: 1, 9: 1}
    assert sum(r.n_repeated for r in found) == 5
    assert drop_repeated_lines(odd_docs).columns == odd_docs.columns
    assert repeated_lines(no_docs).collect() == []


def test_marks_reach_the_driver_as_a_few_bitmaps(spark, monkeypatch):
    keys = spark.range(-20000, 20000).selectExpr("id * 32767 as key")
    wanted = np.zeros(1 << lines.MARK_BITS, dtype=bool)
    wanted[np.arange(-20000, 20000) * 32767 & (1 << lines.MARK_BITS) - 1] = True
    collect, collected = type(keys).collect, []
    monkeypatch.setattr(type(keys), "collect", lambda df: collected.append(collect(df)) or collected[-1])
    assert (lines.marked(keys) == wanted).all()
    assert [len(rows) <= 128 for rows in collected] == [True]
