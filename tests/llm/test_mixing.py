"""Mixtures: apportionment against dealing seats one by one, pieces against their documents."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm.mixing import mix_sources, sainte_lague, share_out, shard_quotas, take_mixture, words_of


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=8), st.integers(0, 300))
def test_seats_go_to_the_highest_quotients(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats if sum(votes) else 0):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * expected[i] + 1), -i))
        expected[best] += 1
    assert sainte_lague(votes, seats).tolist() == expected


def test_more_seats_cost_no_source_one():
    quotas = shard_quotas([700.5, 30, 200, 0, 11], 940, 16)
    assert (np.diff(quotas, axis=1) >= 0).all() and quotas[:, -1].sum() == 940


def test_shares_stop_at_their_most():
    assert share_out(150, [3, 1, 2], [60, 100, 40]) == [60, 50, 40]
    assert share_out(60, [3, 1, 2], [100, 100, 100]) == [30, 10, 20]
    assert share_out(0, [1, 1], [0, 0]) == [0, 0]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(3)
    rows = []
    for source, count in (("b", 300), ("a", 60), (None, 40), ("é", 9)):
        for _ in range(count):
            rows.append((len(rows), " ".join(f"{len(rows)}.{k}" for k in range(rng.integers(0, 200))), source))
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


def test_every_source_comes_near_its_target(corpus):
    plan = mix_sources(corpus).collect()
    texts = {r.doc_id: r for r in corpus.collect()}
    sizes, taken, shards = Counter(), Counter(), defaultdict(Counter)
    for row in plan:
        source = texts[row.doc_id].source
        assert row.size == len(texts[row.doc_id].text.split()) and 0 <= row.taken <= 2 * row.size
        sizes[source] += row.size
        taken[source] += row.taken
        for piece in row.pieces:
            shards[piece.shard][source] += piece.n_words
    names = ["a", "b", "é", None]
    targets = share_out(1.5 * sum(sizes.values()), [3, 1, 2, 3], [2 * sizes[n] for n in names])
    for name, target in zip(names, targets):
        (found,) = {(r.source_size, r.target) for r in plan if texts[r.doc_id].source == name}
        assert found == pytest.approx((sizes[name], target))
        assert abs(taken[name] - target) <= 64
        for counts in shards.values():
            assert abs(counts[name] - target / 16) <= 64


def test_reruns_agree_whatever_the_partitions(corpus):
    assert sorted(mix_sources(corpus).collect()) == sorted(mix_sources(corpus.repartition(11)).collect())


def test_the_mixture_holds_the_planned_words(corpus):
    plan = mix_sources(corpus)
    mixture = take_mixture(corpus, plan)
    assert mixture.schema == corpus.schema
    words = Counter()
    for row in mixture.collect():
        words[row.doc_id] += len(row.text.split())
        numbers = [int(w.split(".")[1]) for w in row.text.split()]
        assert numbers == list(range(numbers[0], numbers[0] + len(numbers)))
    assert words == Counter({r.doc_id: r.taken for r in plan.collect() if r.taken})


def test_cutting_keeps_the_white_space_between_words():
    assert words_of(" a\n b\tc  d ", 1, 2) == "b\tc"


def test_odd_rows(odd_docs, no_docs):
    plan = mix_sources(odd_docs).collect()
    assert len(plan) == odd_docs.count()
    assert all(r.taken <= 2 * r.size for r in plan)
    assert {r.taken for r in plan if r.doc_id in (1, 2, 3)} == {0}
    assert take_mixture(odd_docs, mix_sources(odd_docs)).columns == odd_docs.columns
    assert mix_sources(no_docs).collect() == [] == take_mixture(no_docs, mix_sources(no_docs)).collect()
