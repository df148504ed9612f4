"""Quality rules: document statistics, hard limits and a learned verdict."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import slices, utf8, word_lists

#: Counted in every document, in this order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals", "n_digits", "n_marks", "n_distinct")

_SPACE = b" \t\n\v\f\r"
_CONTINUED = bytes(range(0x80, 0xC0))  # all but the first byte of a character
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# ASCII letters, and the first byte of characters beyond ASCII and its symbols.
_LETTERS = _CAPITALS + _CAPITALS.lower() + bytes(range(0xC3, 0xF5))
_DIGITS = b"0123456789"
_MARKS = b"!?.,;:"

#: What the model sees, and whether more of it may only lower (-1) the quality.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
    "letters": 0,
    "capitals": 0,
    "digits": 0,
    "marks": 0,
    "distinct_words": 0,
}


# Statistics


def repeated_words(ids: np.ndarray) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    if len(ids) < 4:
        return 0
    pairs = np.unique(ids[:-1].astype(np.int64) << 32 | ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] << 32 | ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(ids), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def statistics(text: bytes) -> tuple[int, ...]:
    """``COUNTS`` of one text."""
    numbers: dict[bytes, int] = {}
    ids = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64) for words in word_lists(text)]
    ids = np.concatenate(ids) if ids else np.empty(0, np.int64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    without = lambda chars: len(text) - len(text.translate(None, chars))
    return (
        len(ids),
        len(text.translate(None, _SPACE + _CONTINUED)),
        without(_SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(ids),
        without(_LETTERS),
        without(_CAPITALS),
        without(_DIGITS),
        without(_MARKS),
        len(numbers),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """The columns of ``FEATURES`` from rows of ``COUNTS``."""
    words, chars, symbols, lines, repeats, letters, capitals, digits, marks, distinct = counts.astype(float).T
    some, size = np.maximum(words, 1), np.maximum(chars, 1)
    return np.column_stack(
        [np.log1p(words), chars / some, symbols / some, lines / some, repeats / some]
        + [letters / size, capitals / np.maximum(letters, 1), digits / size, marks / some, distinct / np.sqrt(some)]
    )


# Gradient-boosted trees


@dataclass(frozen=True)
class Trees:
    """All trees in flat arrays: a node's children, split and value; a leaf is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float
    cut: float  # documents that score less are rejected

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of good quality of every row, all rows and trees at once."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return self.base + self.value[node].sum(1)


def fit_trees(
    x: np.ndarray, good: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, lost: float = 0.005
) -> Trees:
    """Boosted trees for the log-loss.

    Where ``signs`` is -1 (or 1) for a feature, the score never rises (falls)
    as that feature grows: a split on it must order its children so, and what
    lies below each child stays on its side of the middle between them.
    ``cut`` is set so that at most a share ``lost`` of the good rows score less.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in x.T]
    bins = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    nodes: list[list[float]] = []  # feature, threshold, left, right, value

    def leaf_value(gradient, weight, low, high):
        return np.clip(gradient / (weight + 1.0), low, high)

    def grow(rows, gradient, weight, level, low, high):
        g, w = gradient[rows].sum(), weight[rows].sum()
        own = len(nodes)
        nodes.append([0, np.inf, own, own, rate * leaf_value(g, w, low, high)])
        best = (1e-6, None)
        for f in range(x.shape[1]) if level < depth and len(rows) >= 10 else ():
            gs = np.cumsum(np.bincount(bins[rows, f], gradient[rows], len(cuts[f]) + 1))[:-1]
            ws = np.cumsum(np.bincount(bins[rows, f], weight[rows], len(cuts[f]) + 1))[:-1]
            ns = np.cumsum(np.bincount(bins[rows, f], minlength=len(cuts[f]) + 1))[:-1]
            a, b = leaf_value(gs, ws, low, high), leaf_value(g - gs, w - ws, low, high)
            gain = gs**2 / (ws + 1) + (g - gs) ** 2 / (w - ws + 1) - g**2 / (w + 1)
            gain[(ns < 5) | (len(rows) - ns < 5) | (signs[f] * (b - a) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, a[k], b[k]))
        if best[1]:
            f, k, a, b = best[1]
            middle, goes = (a + b) / 2, bins[rows, f] <= k
            ranges = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            nodes[own][:2] = f, cuts[f][k]
            nodes[own][2] = grow(rows[goes], gradient, weight, level + 1, *ranges[signs[f]][0])
            nodes[own][3] = grow(rows[~goes], gradient, weight, level + 1, *ranges[signs[f]][1])
        return own

    base = float(np.log(good.sum() / (len(good) - good.sum())))
    score, roots = np.full(len(x), base), []
    flat = lambda: dict(zip(("feature", "threshold", "left", "right", "value"), map(np.array, zip(*nodes))))
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        roots.append(grow(np.arange(len(x)), good - chance, chance * (1 - chance), 0, -np.inf, np.inf))
        score = score + _trees(flat(), roots[-1:], depth, 0.0, 0.0).score(x)
    cut = min(0.0, float(np.quantile(score[good], lost)))
    return _trees(flat(), roots, depth, base, cut)


def _trees(flat: dict[str, np.ndarray], roots: list[int], depth: int, base: float, cut: float) -> Trees:
    whole = {k: flat[k].astype(int) for k in ("feature", "left", "right")}
    return Trees(**flat | whole, roots=np.array(roots), depth=depth, base=base, cut=cut)


# Operators


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, and the columns of ``COUNTS``) of every document; a null text has no words."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            counts = np.array([statistics(t) for t in utf8(part.column(1))], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, counts.T)], ["id", *COUNTS])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = 4000
) -> Trees | None:
    """Learn to tell good (1) from bad (0) documents from ``sample`` labelled ones at most.

    The sample is drawn by a hash of the id, so reruns agree.  None if either
    kind is missing.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good"))
        .dropna()
        .dropDuplicates(["id"])
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample)
    )
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id", "left_semi")
    rows = document_statistics(labelled, "id", "text").join(F.broadcast(chosen), "id").orderBy("id", *COUNTS).toPandas()
    good = rows["good"].to_numpy() == 1
    if not 0 < good.sum() < len(good):
        return None
    return fit_trees(features(rows[list(COUNTS)].to_numpy()), good, np.array(list(FEATURES.values())))


def base_failed(counts: np.ndarray, min_words: int = 50, max_repeated: float = 0.5) -> np.ndarray:
    """Too few words, or too many of them in repeated three-word windows."""
    words, repeats = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
    return (words < min_words) | (repeats > max_repeated * words)


def verdicts(counts: np.ndarray, model: Trees | None) -> np.ndarray:
    """Whether each document stays: it passes the limits, and the model, if any, doesn't reject it."""
    stays = ~base_failed(counts)
    if model is not None and stays.any():
        stays[stays] = model.score(features(counts[stays])) >= model.cut
    return stays


def judge_quality(docs: DataFrame, model: Trees | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics and verdict of every document.

    Returns one row per input row: the id, the columns of ``COUNTS``,
    ``base_failed`` (fewer than 50 words, or over half of them in repeated
    three-word windows) and ``kept``.  Without a model the limits alone decide.
    Null and empty texts fail.  Repeated rows and null ids are judged row by
    row; other columns are ignored.
    """
    stats = document_statistics(docs, id_col, text_col)

    def judge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            counts = np.column_stack([part.column(c).to_numpy() for c in COUNTS])
            verdict = [pa.array(base_failed(counts)), pa.array(verdicts(counts, model))]
            yield pa.RecordBatch.from_arrays([*part.columns, *verdict], [*part.schema.names, "base_failed", "kept"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stats.schema)
    return stats.mapInArrow(judge, f"{schema}, base_failed boolean, kept boolean").withColumnRenamed("id", id_col)


def drop_low_quality(docs: DataFrame, model: Trees | None, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that ``judge_quality`` rejects, all columns unchanged, in one pass."""
    at = docs.columns.index(text_col)

    def keep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            counts = np.array([statistics(t) for t in utf8(part.column(at))], dtype=np.int64).reshape(-1, len(COUNTS))
            yield part.filter(pa.array(verdicts(counts, model)))

    return docs.mapInArrow(keep, docs.schema)
