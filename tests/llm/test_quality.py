"""Document statistics against plain counting, trees against held-out labels and their constraints."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm.quality import COUNTS, FEATURES, drop_low_quality, features, fit_trees, judge_quality, statistics, train_quality_model


def plain(text):
    """The first five counts, straight from their descriptions."""
    white = " \t\n\v\f\r"
    words = "".join(" " if c in white else c for c in text).split(" ")
    words = [w for w in words if w]
    lines = [x for x in text.split("\n") if x.strip(white)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    dups = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dups, len(covered)


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("aab  \n\n\t#%é漢 \x1c"), max_size=60))
def test_counts_equal_plain_counting(text):
    assert statistics(text.encode())[:5] == plain(text)


def test_scores_never_rise_with_a_constrained_feature():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 3))
    good = rng.random(2000) < 1 / (1 + np.exp(2 * x[:, 0] - np.sin(3 * x[:, 1]) - x[:, 0] ** 2 * (x[:, 0] > 0)))
    model = fit_trees(x, good, np.array([-1, 0, 1]))
    for feature, sign in ((0, -1), (2, 1)):
        steps = np.repeat(x[:50], 60, axis=0)
        steps[:, feature] = np.tile(np.linspace(-4, 4, 60), 50)
        assert (sign * np.diff(model.score(steps).reshape(50, 60), axis=1) >= -1e-9).all()
    free = fit_trees(x, good, np.array([0, 0, 0]))
    assert ((free.score(x) > 0) == good).mean() > 0.7


def test_trees_tell_held_out_documents_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = train_quality_model(docs, labels.where("doc_id % 2 = 0"))
    rows = judge_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").toPandas()
    good = rows["quality"] == 1
    assert rows["kept"][good].mean() > 0.97
    assert rows["kept"][~good].mean() < 0.25
    score = model.score(features(rows[list(COUNTS)].to_numpy()))
    assert ((score > 0) == good).mean() > 0.9


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (None, 0), (7, None)], "doc_id long, quality int")
    assert train_quality_model(odd_docs, labels) is None
    assert train_quality_model(odd_docs, labels.limit(0)) is None
    found = judge_quality(odd_docs, None).collect()
    assert len(found) == odd_docs.count()
    assert all(r.base_failed != r.kept for r in found) and all(r.base_failed for r in found if r.n_words < 50)
    left = drop_low_quality(odd_docs, None)
    assert left.schema == odd_docs.schema and left.count() == sum(r.kept for r in found)
    assert judge_quality(no_docs, None).collect() == []


def test_every_feature_has_a_column():
    assert features(np.zeros((2, len(COUNTS)), dtype=np.int64)).shape == (2, len(FEATURES))


@pytest.mark.parametrize("text", ["", " ", "a", "a b", "a b c"])
def test_short_texts_repeat_nothing(text):
    assert statistics(text.encode())[4] == 0
