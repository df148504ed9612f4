"""Texts encoded word by word against the tokenizer applied to whole texts."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm.tokens import vocabulary_file
from ridelens.llm.wordwise import WordEncoder


def _encoder(name, most=1 << 20):
    with open(vocabulary_file(name), encoding="utf-8") as file:
        return WordEncoder(file.read(), most)


ENCODERS = [_encoder(name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json")]


def _whole(encoder, text):
    return encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("encoder", ENCODERS)
def test_every_latin_character_alone_and_inside_words(encoder):
    assert encoder.wordwise
    for char in map(chr, range(0x300)):
        for text in (char, f"a{char}", f"{char}a1", f"É{char} b", f" .{char}.\n {char}\n b"):
            assert np.frombuffer(encoder.ids(text), "<u4").tolist() == _whole(encoder, text), repr(text)


@settings(max_examples=1000, deadline=None)
@given(st.text(st.sampled_from("abE1'éİΣß漢́ \n\t\x00\x1c\x85\xa0 .,<|endoftext|>s"), max_size=30), st.sampled_from(ENCODERS))
def test_any_text(text, encoder):
    assert np.frombuffer(encoder.ids(text), "<u4").tolist() == _whole(encoder, text)


def test_forgetting_words_changes_nothing():
    encoder = _encoder("byte_bpe_50k.json", most=3)
    text = "one two three four, one two three four! five"
    assert encoder.counts([text, "", text]) == [len(_whole(encoder, text)), 0, len(_whole(encoder, text))]
