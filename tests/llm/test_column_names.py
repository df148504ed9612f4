"""Filters and mixtures leave columns of any name as they are."""

from __future__ import annotations

import pytest

from ridelens.llm.exact import drop_exact_duplicates
from ridelens.llm.mixing import mix_sources, take_mixture
from ridelens.llm.packing import pack_documents
from ridelens.llm.simhash import drop_near_duplicates
from ridelens.llm.tokens import count_tokens, vocabulary_file

NAMES = ["sha", "SHA_", "_sha", "kept_id", "kept_sha", "gone", "_gone", "id", "hash", "size", "_size", "pieces", "kept", "order", "row"]


@pytest.fixture(scope="module")
def named(spark):
    """Made-up documents, two of them alike, with a value in every column that an operator might use itself."""
    texts = ["one two three four five", "One two three four five", "something else entirely, and longer", None]
    rows = [(i, text, "a", *(f"{name} {i}" for name in NAMES)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_filters(named, drop):
    before = {tuple(r) for r in named.collect()}
    kept = drop(named)
    assert kept.columns == named.columns
    rows = {tuple(r) for r in kept.collect()}
    assert rows < before and {r[0] for r in rows} == {0, 2, 3}


def test_mixture(named):
    taken = take_mixture(named, mix_sources(named, share=1.0, most_repeats=1, block_words=1))
    assert taken.columns == named.columns
    others = {r.doc_id: tuple(r)[2:] for r in named.collect()}
    rows = taken.collect()
    assert {r.doc_id for r in rows} == {0, 1, 2} and all(tuple(r)[2:] == others[r.doc_id] for r in rows)


def test_columns_that_are_kept(named):
    packed = pack_documents(count_tokens(named, vocabulary_file(), keep=["row", "kept"]), text_col=None, length_col="n_tokens", keep=["kept", "row"])
    assert {(r.doc_id, r.kept, r.row) for r in packed.collect()} == {(i, f"kept {i}", f"row {i}") for i in range(4)}
