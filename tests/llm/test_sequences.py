"""Sequences against the best possible packing of small sets, and texts read back from them."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm.queries import document_sequences
from ridelens.llm.sequences import dominating_partners, pack_pieces, plan_sequences, token_pieces
from ridelens.llm.tokens import vocabulary_file

WORDS = vocabulary_file("word_bpe_49k.json")


def fewest(lengths, capacity):
    """The fewest sequences that hold pieces of these lengths, by trying every way."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def place(at, filled):
        if len(filled) >= best[0]:
            return
        if at == len(lengths):
            best[0] = len(filled)
            return
        for i in {used: i for i, used in enumerate(filled) if used + lengths[at] <= capacity}.values():
            place(at + 1, [*filled[:i], filled[i] + lengths[at], *filled[i + 1 :]])
        place(at + 1, [*filled, lengths[at]])

    place(0, [])
    return best[0]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(3, 30), min_size=1, max_size=8))
def test_proven_partners_belong_to_a_best_packing(lengths):
    counts = Counter(lengths)
    for length in counts:
        partners = dominating_partners(length, sorted(counts), counts, 30)
        if partners is not None:
            rest = Counter(lengths) - Counter([length, *partners])
            assert sum([length, *partners]) <= 30 and rest.total() == len(lengths) - 1 - len(partners)
            assert 1 + fewest([*rest.elements()], 30) == fewest(lengths, 30)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), min_size=1, max_size=12))
def test_every_piece_gets_its_own_place(counts):
    plan, filled = plan_sequences(counts, 40), defaultdict(list)
    entries = sorted(plan.entries)
    ends = [n[1] if n[0] == e[0] else counts[e[0]] for e, n in zip(entries, [*entries[1:], (0,)])]
    for (length, first, sequence, each, offset), end in zip(entries, ends):
        for k in range(end - first):
            filled[sequence + k // each].append((offset + k % each * length, length))
    assert sum(map(len, filled.values())) == sum(counts.values()) and len(filled) == plan.sequences
    for places in filled.values():
        places.sort()
        assert [at for at, _ in places] == [0, *np.cumsum([length for _, length in places])[:-1]]
        assert sum(length for _, length in places) <= 40
    least = sum(k * n for k, n in counts.items()) / 40
    assert least <= plan.sequences < 2 * least + 1  # no two sequences would fit into one


def test_texts_are_read_back_from_their_sequences(spark, odd_docs):
    pieces = token_pieces(odd_docs, WORDS, capacity=64, end_id=1, block_chars=500)
    rows = pack_pieces(pieces.withColumn("offset", F.lit("replaced")), capacity=64).collect()
    sequences, texts = defaultdict(dict), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == row.length <= 64 and row.start == 64 * row.piece
        sequences[row.sequence_id].update({row.offset + i: t for i, t in enumerate(ids)})
        texts[row.doc_id].append((row.piece, ids))
    assert all(sorted(places) == list(range(len(places))) and len(places) <= 64 for places in sequences.values())
    assert sum(map(len, sequences.values())) == sum(row.length for row in rows)
    tokenizer = Tokenizer.from_file(WORDS)
    expected = [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in odd_docs.collect()]
    for doc_id in {i for i, _ in expected}:
        same = sorted(t for i, ids in expected if i == doc_id for t in ids)
        assert sorted(t for _, ids in texts[doc_id] for t in ids) == same
        if sum(i == doc_id for i, _ in expected) == 1:
            assert [t for _, ids in sorted(texts[doc_id]) for t in ids] == dict(expected)[doc_id]


def test_registered_result(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_sequences(spark, str(tmp_path))
    assert rows.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert sorted(r.length for r in rows.collect() if r.doc_id == 4) == [13 * 3000 + 1 - 9 * 4096, *[4096] * 9]


def test_odd_lengths(spark, odd_docs, no_docs):
    assert pack_pieces(token_pieces(no_docs, WORDS)).collect() == []
    rows = spark.createDataFrame([(None, "a"), (0, "b"), (5, "c"), (5, "d"), (10, "e")], "length int, row string")
    placed = {r.row: (r.sequence_id, r.offset) for r in pack_pieces(rows, capacity=10).collect()}
    assert placed["a"] == placed["b"] == (None, None) and placed["e"][1] == 0
    assert placed["c"][0] == placed["d"][0] != placed["e"][0] and {placed["c"][1], placed["d"][1]} == {0, 5}
    with pytest.raises(PySparkException, match="between 0 and 9"):
        pack_pieces(rows, capacity=9).collect()
