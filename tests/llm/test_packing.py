"""Bucket widths against all choices, batches against their budget."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm.packing import bucket_widths, pack_documents
from ridelens.llm.queries import document_packing
from ridelens.llm.tokens import count_tokens, vocabulary_file


def padding(widths, sizes):
    return sum(n * (min(w for w in widths if w >= length) - length) for length, n in sizes.items())


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=8), st.integers(1, 5))
def test_no_other_widths_pad_less(sizes, buckets):
    lengths = sorted(sizes)
    widths = bucket_widths(np.array(lengths), np.array([sizes[x] for x in lengths]), buckets)
    assert len(widths) <= buckets and widths == sorted(widths)
    choices = [c + (lengths[-1],) for k in range(buckets) for c in combinations(lengths[:-1], k)]
    assert padding(widths, sizes) == min(padding(c, sizes) for c in choices)


def test_batches_keep_to_their_budget(spark):
    rng = np.random.default_rng(2)
    sizes = {i: int(n) for i, n in enumerate(rng.geometric(0.01, 3000) - 1)}
    docs = spark.createDataFrame([(i, "w " * n) for i, n in sizes.items()], "doc_id long, text string").repartition(7)
    rows = pack_documents(docs, max_length=128, buckets=6, batch_tokens=1000).collect()
    covered, batches = defaultdict(list), defaultdict(list)
    for row in rows:
        covered[row.doc_id].append((row.first_token, row.length))
        if row.length:
            assert row.length <= row.width
            batches[row.width, row.batch].append(row.slot)
    for doc, size in sizes.items():
        assert sorted(covered[doc]) == [(i, min(128, size - i)) for i in range(0, max(size, 1), 128)]
    assert len({w for w, _ in batches}) == 6
    for (width, batch), slots in batches.items():
        last = (width, batch + 1) not in batches
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) == 1000 // width or last and len(slots) < 1000 // width
    again = pack_documents(docs.repartition(2), max_length=128, buckets=6, batch_tokens=1000).collect()
    assert sorted(again, key=str) == sorted(rows, key=str)


def test_sequences_of_documents_are_cut_by_tokens(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_packing(spark, str(tmp_path)).collect()
    counts = count_tokens(odd_docs, vocabulary_file()).collect()
    found, expected = defaultdict(int), defaultdict(int)
    for row in rows:
        assert row.length <= 2048
        found[row.doc_id] += row.length
    for row in counts:
        expected[row.doc_id] += row.n_tokens
    assert found == expected
    assert sum(r.doc_id == 13 for r in rows) > 1  # one long word


def test_odd_rows(odd_docs, no_docs):
    rows = pack_documents(odd_docs).collect()
    words = sum(len((r.text or "").encode().split()) for r in odd_docs.collect())
    assert sum(r.length for r in rows) == words
    assert {r.width for r in rows if r.doc_id in (1, 2, 3)} == {None}
    assert len({(r.width, r.batch, r.slot) for r in rows if r.length}) == sum(r.length > 0 for r in rows)
    assert pack_documents(no_docs).collect() == []
    with pytest.raises(ValueError, match="max_length"):
        pack_documents(odd_docs, max_length=10, batch_tokens=5)
