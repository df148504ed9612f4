"""Token counts against the tokenizer applied to each whole text."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridelens.llm.tokens import can_split, count_tokens, pieces


TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)


def whole_count(text):
    return len(TOKENIZER.encode(text, add_special_tokens=False))


def test_counts_equal_those_of_whole_texts(odd_docs):
    found = count_tokens(odd_docs, TOKENIZER_FILE, piece_chars=50, batch_bytes=500, limit=60).collect()
    texts = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    expected = [(i, len(t.encode()), whole_count(t), whole_count(t) > 60) for i, t in texts]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_no_rows(no_docs):
    assert count_tokens(no_docs, TOKENIZER_FILE).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab1'é漢 \n\t  .<|endoftext|>s"), max_size=80), st.integers(1, 10))
def test_cutting_changes_no_count(text, size):
    cut = list(pieces(text, size))
    assert "".join(cut) == text
    assert sum(map(whole_count, cut)) == whole_count(text)


def test_only_tokenizers_that_start_tokens_at_white_space_are_cut():
    with open(TOKENIZER_FILE, encoding="utf-8") as file:
        assert can_split(file.read())
    with open(os.path.join(os.path.dirname(TOKENIZER_FILE), "word_bpe_49k.json"), encoding="utf-8") as file:
        assert not can_split(file.read())
