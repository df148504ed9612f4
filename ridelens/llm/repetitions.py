"""Finding and collapsing stretches of text that repeat the same words over and over.

A *run* is a stretch of words in which each equals the one ``period`` words before,
as long as possible.  Whether two places in a text go on alike, and how far, is
answered in constant time by an index over a sample of its suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import slices

#: Any two numbers modulo ``CYCLE`` are the same distance before two members of ``COVER``.
CYCLE, COVER = 32, (0, 1, 2, 3, 7, 11, 19)
#: Places that agree for so many words are compared by the index.
_FEW = 10
_MOST_PAIRS = 1 << 22

_SLOT = np.full(CYCLE, -1)
_SLOT[list(COVER)] = np.arange(len(COVER))
_AHEAD = np.array([[next(d for d in range(CYCLE) if {(i + d) % CYCLE, (j + d) % CYCLE} <= {*COVER}) for j in range(CYCLE)] for i in range(CYCLE)])


def common_words(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many words from each ``i`` on equal those from ``j`` on, up to ``most``, compared one by one."""
    count, most = np.zeros(len(i), dtype=np.int64), np.broadcast_to(most, len(i))
    active = np.flatnonzero(most > 0)
    while len(active):
        at = count[active]
        active = active[words[i[active] + at] == words[j[active] + at]]
        count[active] += 1
        active = active[count[active] < most[active]]
    return count


class SuffixSample:
    """Tells how far any two places of a text go on alike.

    Only suffixes that begin at a place of ``COVER`` modulo ``CYCLE`` are sorted, by
    blocks of ``CYCLE`` words.  Two places reach such beginnings together after
    fewer than ``CYCLE`` words, which are compared one by one.  From there on, the
    number of equal blocks is the least among neighbours in sorted order, which a
    sparse table holds for every range.  Less than one block is left to compare.

    Every word that ends a text must be unique.
    """

    def __init__(self, words: np.ndarray):
        self.words, self.blocks = words, len(words) // CYCLE + 1
        end = words.max(initial=0) + 1
        names = np.r_[words, np.arange(end, end + (self.blocks + 1) * CYCLE - len(words))]
        for half in (1, 2, 4, 8, 16):
            names = np.unique(names * (names.max() + 1) + np.r_[names[half:], np.zeros(half, np.int64)], return_inverse=True)[1]
        starts = np.add.outer(np.array(COVER), CYCLE * np.arange(self.blocks))
        levels = [np.unique(names[starts], return_inverse=True)[1].reshape(starts.shape)]
        while levels[-1].max() + 1 < starts.size:
            rank, after = levels[-1], np.zeros_like(levels[-1])
            span = 1 << len(levels) - 1
            after[:, :-span] = rank[:, span:]
            levels.append(np.unique(rank * starts.size + after, return_inverse=True)[1].reshape(starts.shape))
        levels = [level.ravel() for level in levels]
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        alike = np.zeros(starts.size - 1, dtype=np.int64)
        for k in reversed(range(len(levels) - 1)):
            alike += (levels[k][order[:-1] + alike] == levels[k][order[1:] + alike]).astype(np.int64) << k
        self.least = [alike]
        while (span := 1 << len(self.least) - 1) * 2 <= len(alike):
            self.least.append(np.minimum(self.least[-1][:-span], self.least[-1][span:]))
        self.first = np.r_[0, np.cumsum([len(level) for level in self.least])]
        self.least = np.concatenate(self.least)

    def _equal_blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        i, j = (self.rank[_SLOT[x % CYCLE] * self.blocks + x // CYCLE] for x in (i, j))
        low, high = np.minimum(i, j), np.maximum(i, j)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self.least[self.first[level] + low], self.least[self.first[level] + high - (1 << level)])

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from each ``i`` on equal those from ``j`` on; no ``i`` may equal its ``j``."""
        ahead = _AHEAD[i % CYCLE, j % CYCLE]
        count = common_words(self.words, i, j, ahead)
        far = np.flatnonzero(count == ahead)
        i, j, found = i[far], j[far], count[far]
        found += CYCLE * self._equal_blocks(i + found, j + found)
        count[far] = found + common_words(self.words, i + found, j + found, CYCLE)
        return count


def _grid(starts: np.ndarray, sizes: np.ndarray, exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places to test and the period to test there.

    A run of a period covers ``exponent - 1`` periods of words that equal the one a period
    later, so it is enough to look every ``exponent - 2`` periods: about n log n places.
    """
    periods = sizes // exponent
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (exponent - 2) * period
    places = -(-(sizes[text] - period) // step)
    total = np.cumsum(places)
    cuts = np.searchsorted(total, np.arange(_MOST_PAIRS, total[-1] if len(total) else 0, _MOST_PAIRS))
    for some in np.split(np.arange(len(text)), np.unique(cuts)):
        n = places[some]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(starts[text[some]], n) + nth * np.repeat(step[some], n), np.repeat(period[some], n)


def _stretches(common, place: np.ndarray, period: np.ndarray, first: np.ndarray, exponent: int) -> tuple[np.ndarray, ...]:
    """Runs around tested places: number of the place, start, length and period; ``first`` is where the place's text begins."""
    step = (exponent - 2) * period
    ahead = common(place, place + period)
    keep = ahead > period
    # A run that the place before lies in, too, is found from there.
    before = np.flatnonzero(keep & (place - step >= first))
    at = place[before] - step[before]
    keep[before[common(at, at + period[before]) >= step[before]]] = False
    place, period, ahead, low = (x[keep] for x in (place, period, ahead, np.maximum(first, place - step + 1)))
    high = place.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        inside = common(middle, middle + period[open_]) >= place[open_] - middle
        high[open_[inside]], low[open_[~inside]] = middle[inside], middle[~inside] + 1
    return np.flatnonzero(keep), high, place + ahead + period - high, period


def find_runs(words: np.ndarray, sizes: np.ndarray, min_length: int = 6, exponent: int = 4) -> np.ndarray:
    """Runs of several texts whose words, as numbers, follow each other in ``words``.

    Returns rows of text, start, length and period, in this order: the runs that are at
    least ``min_length`` words and ``exponent`` (3 or more) periods long.
    """
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    joined = np.empty(len(words) + len(sizes), dtype=np.int64)
    last = np.zeros(len(joined), dtype=bool)
    last[ends - 1] = True
    joined[~last] = words
    joined[last] = words.max(initial=0) + 1 + np.arange(len(sizes))

    tested = []
    for place, period in _grid(starts, sizes, exponent):
        alike = common_words(joined, place, place + period, np.minimum(period + 1, _FEW))
        some = alike == np.minimum(period + 1, _FEW)
        tested.append((place[some], period[some]))
    place, period = (np.concatenate(x) for x in zip(*tested))
    text = np.searchsorted(ends, place, side="right")
    long = np.zeros(len(sizes), dtype=bool)
    long[text[common_words(joined, place, place + period, _FEW) == _FEW]] = True

    # Where no places agree for long, even the whole of a run is compared within a few words.
    groups = [(~long[text], lambda i, j: common_words(joined, i, j, exponent * _FEW))]
    moved = np.zeros_like(place)
    if long.any():
        kept = np.repeat(long, sizes + 1)
        sample = SuffixSample(np.unique(joined[kept], return_inverse=True)[1])
        moved = np.where(long[text], np.cumsum(~kept)[place], 0)
        groups.append((long[text], sample.common))
    runs = []
    for some, common in groups:
        first = starts[text[some]]
        which, start, length, repeated = _stretches(common, (place - moved)[some], period[some], first - moved[some], exponent)
        runs.append(np.column_stack([text[some][which], start + moved[some][which] - first[which], length, repeated]))
    runs = np.concatenate(runs)
    runs = runs[runs[:, 2] >= np.maximum(min_length, exponent * runs[:, 3])]
    # A run is found at multiples of its period, too.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapse_repetitions(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6, exponent: int = 4
) -> DataFrame:
    """Find words that are repeated over and over, and keep them once.

    Returns one row per input row: the id, ``runs`` (an array of ``start``, ``length`` and
    ``period`` in words, by start and period) and the text: the words joined by single
    blanks, without those that a run contains after its first period.

    A run is at least ``min_length`` words and ``exponent`` (3 or more) periods long, the period being the
    smallest possible, and no neighbouring word continues it.  Words are what white space
    separates.  Texts are read in groups, so small ones share the work; memory grows with
    the longest text.  A null or empty text has no words.  Repeated rows and null
    ids are kept row by row; other columns are ignored.
    """
    if exponent < 3:
        raise ValueError("exponent must be 3 or more")

    def collapse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, 500):
            lists = pc.ascii_split_whitespace(part.column(1))
            words, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy()
            filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            if not filled.all():  # white space at either end of a text
                sizes = np.diff(np.r_[0, np.cumsum(filled)][np.r_[0, np.cumsum(sizes)]])
                words = words.filter(pa.array(filled))
            numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            text, start, length, period = find_runs(numbers, sizes, min_length, exponent).T
            offsets = np.r_[0, np.cumsum(sizes)]
            depth = np.zeros(len(numbers) + 1, dtype=np.int64)
            np.add.at(depth, offsets[text] + start + period, 1)
            np.add.at(depth, offsets[text] + start + length, -1)
            kept = np.cumsum(depth)[:-1] == 0
            left = pa.ListArray.from_arrays(np.r_[0, np.cumsum(kept)][offsets].astype(np.int32), words.filter(pa.array(kept)))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            per_text = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32), runs)
            columns = [part.column(0), per_text, pc.binary_join(left, " ")]
            yield pa.RecordBatch.from_arrays(columns, ["id", "runs", "words"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .mapInArrow(collapse, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, words string")
        .select(F.col("id").alias(id_col), "runs", F.col("words").alias(text_col))
    )
