"""Licence notices inside texts, found through a positional index of rare licence words."""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import slices, utf8, word_lists

#: Short phrases that name a licence, with its label.  Every place counts.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: Notices as licences ask for them: label, wording, and key phrases without which it is another licence.
NOTICES = (
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        ("free of charge", "deal in the software without restriction"),
    ),
    (
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        ("apache license", "in compliance with the license"),
    ),
    (
        "gpl-2-or-later",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 2 of the license or at your option any later version",
        ("gnu general public license", "either version 2"),
    ),
    (
        "gpl-3-or-later",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation either version 3 of the license or at your option any later version",
        ("gnu general public license", "either version 3"),
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
        ("source and binary forms", "are permitted provided that"),
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ("with or without fee",),
    ),
    (
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        ("mozilla public license", "v 2"),
    ),
    (
        "cc-by",
        "this work is licensed under a creative commons attribution 4 0 international license",
        ("creative commons attribution 4",),
    ),
    (
        "cc-by-sa",
        "this work is licensed under a creative commons attribution sharealike 4 0 international license",
        ("creative commons attribution sharealike",),
    ),
    (
        "cc-by-nc",
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
        ("creative commons attribution noncommercial",),
    ),
    (
        "lgpl",
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public "
        "license as published by the free software foundation either version 2 1 of the license or at your option any later version",
        ("gnu lesser general public license",),
    ),
    (
        "agpl-3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public "
        "license as published by the free software foundation either version 3 of the license or at your option any later version",
        ("gnu affero general public license",),
    ),
    (
        "bsd-3-clause",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission",
        ("to endorse or promote products",),
    ),
    (
        "cc0",
        "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
        ("related or neighboring rights",),
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    (
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable "
        "for any damages arising from the use of this software",
        ("without any express or implied warranty", "held liable for any damages"),
    ),
    (
        "epl",
        "this program and the accompanying materials are made available under the terms of the eclipse public license",
        ("eclipse public license",),
    ),
)

#: How many words may be missing or added before a rare word of a notice.
DRIFT = 10

_UPPER = string.ascii_uppercase.encode()
_KEPT = string.digits.encode() + string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
#: Lower-cases A-Z and turns whatever belongs to no word into blanks.
_WORD_BYTES = bytes(b if b in _KEPT else b + 32 if b in _UPPER else 32 for b in range(256))


@dataclass(frozen=True)
class Template:
    """Wording to look for; ``keys`` are (place, length) of its mandatory phrases."""

    label: str
    words: np.ndarray
    keys: tuple[tuple[int, int], ...]
    whole: bool  # every word has to be there, in place


class LicenceIndex:
    """Where licence words stand in the templates, by word, for those that few templates use."""

    def __init__(self, phrases: Sequence = PHRASES, notices: Sequence = NOTICES) -> None:
        texts = [(label, text.split(), (text,), True) for text, label in phrases]
        texts += [(label, text.split(), keys, False) for label, text, keys in notices]
        used = Counter(w for _, words, _, _ in texts for w in set(words))
        self.numbers = {w.encode(): i + 1 for i, w in enumerate(sorted(used))}
        self.templates, self.least_hits = [], []
        postings = defaultdict(list)
        for number, (label, words, keys, whole) in enumerate(texts):
            ids = np.array([self.numbers[w.encode()] for w in words])
            self.templates.append(Template(label, ids, tuple(self._place(words, k.split()) for k in keys), whole))
            # The highest inverse document frequency is that of the words which the fewest templates use.
            order = sorted(range(len(words)), key=lambda i: (used[words[i]], -len(words[i]), i))[: 2 if whole else 4]
            for place in order:
                postings[ids[place]].append((number, place))
            self.least_hits.append(min(2, len(order)))
        self.whole = np.array([t.whole for t in self.templates], dtype=bool)
        self.first = np.zeros(len(self.numbers) + 2, dtype=np.int64)
        for word, found in postings.items():
            self.first[word + 1] = len(found)
        self.first = np.cumsum(self.first)
        flat = [p for word in sorted(postings) for p in postings[word]]
        self.template, self.place = np.array(flat, dtype=np.int64).reshape(-1, 2).T

    @staticmethod
    def _place(words: list[str], key: list[str]) -> tuple[int, int]:
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        return at, len(key)

    def candidates(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """(template, start) wherever enough of a template's rare words stand at about the right distances.

        Those of a phrase have to agree on where it starts; a notice may start up to
        ``DRIFT`` words apart for neighbouring ones, and the first start is given.
        """
        at = np.flatnonzero(self.first[ids + 1] > self.first[ids])
        counts = self.first[ids[at] + 1] - self.first[ids[at]]
        if not counts.sum():
            return
        posting = np.repeat(self.first[ids[at]] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        template, place = self.template[posting], self.place[posting]
        start = np.repeat(at, counts) - place
        order = np.lexsort((start, template))
        template, start, place = template[order], start[order], place[order]
        drift = np.where(self.whole[template[1:]], 0, DRIFT)
        apart = np.flatnonzero((template[1:] != template[:-1]) | (start[1:] - start[:-1] > drift)) + 1
        for low, high in zip([0, *apart.tolist()], [*apart.tolist(), len(start)]):
            number = int(template[low])
            if high - low >= self.least_hits[number] and len({*place[low:high].tolist()}) >= self.least_hits[number]:
                yield number, int(start[low])

    def verify(self, ids: np.ndarray, template: Template, start: int) -> float:
        """Share of the template's words that follow each other in the text from about ``start`` on; 0 if a mandatory phrase is missing.

        Words that no template has, such as those that begin the lines of a comment, are passed over.
        """
        size = len(template.words)
        if template.whole:
            return float(start >= 0 and np.array_equal(ids[start : start + size], template.words))
        text = ids[max(start - DRIFT, 0) : max(start, 0) + size + size // 2 + DRIFT]
        text = text[text > 0].tolist()
        for a, n in template.keys:
            key = template.words[a : a + n].tolist()
            if not any(text[i : i + n] == key for i in range(len(text) - n + 1)):
                return 0.0
        # The longest common subsequence, row by row.
        longest = [0] * (len(text) + 1)
        for word in template.words.tolist():
            before = 0
            for i, other in enumerate(text, 1):
                before, longest[i] = longest[i], before + 1 if word == other else max(longest[i], longest[i - 1])
        return longest[-1] / size


@dataclass
class Found:
    n_words: int
    starts: list[int]
    base: set[str]
    labels: set[str]
    score: float


def scan_text(text: bytes, index: LicenceIndex, least: float) -> Found:
    """Licences of one text: exact phrases, and notices of which at least a share ``least`` is in place."""
    known = index.numbers.get
    ids = [np.fromiter((known(w, 0) for w in words), np.int32) for words in word_lists(text.translate(_WORD_BYTES))]
    ids = np.concatenate(ids) if ids else np.empty(0, np.int32)
    found = Found(len(ids), [], set(), set(), 0.0)
    for number, start in index.candidates(ids):
        template = index.templates[number]
        share = index.verify(ids, template, start)
        if share >= (1.0 if template.whole else least):
            found.labels.add(template.label)
            found.score = max(found.score, share)
            if template.whole:
                found.starts.append(start)
                found.base.add(template.label)
    return found


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Sequence = PHRASES,
    notices: Sequence = NOTICES,
    least: float = 0.8,
) -> DataFrame:
    """Label every text with the licences it states.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places of
    ``phrases``), ``first_word`` and ``last_word`` (the first and last of these,
    counted in words from 0, else null), ``base_labels`` and ``labels`` (with
    those of ``notices``; both sorted and joined by commas, empty if there are
    none) and ``score``, the largest share of a wording found in place.

    Words are runs of digits, letters and characters beyond ASCII, A-Z in lower
    case.  A text's words are looked up in an index of each wording's rarest
    words.  Where these agree on where the wording would start, it is compared
    there: a phrase has to match entirely.  Of a notice, the mandatory phrases and a share of ``least`` of
    all words have to be there in order; a few may be missing, changed or added.

    Whole texts are read.  A null text has no words.  Repeated rows and null
    ids are scanned row by row; other columns are ignored.
    """
    index = LicenceIndex(phrases, notices)

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            found = [scan_text(t, index, least) for t in utf8(part.column(1))]
            columns = [
                pa.array([f.n_words for f in found], pa.int64()),
                pa.array([len(f.starts) for f in found], pa.int64()),
                pa.array([min(f.starts, default=None) for f in found], pa.int64()),
                pa.array([max(f.starts, default=None) for f in found], pa.int64()),
                pa.array([",".join(sorted(f.base)) for f in found], pa.string()),
                pa.array([",".join(sorted(f.labels)) for f in found], pa.string()),
                pa.array([f.score for f in found], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = [rows.schema["id"].dataType.simpleString(), *["long"] * 4, *["string"] * 2, "double"]
    return rows.mapInArrow(scan, ", ".join(map(" ".join, zip(names, kinds)))).withColumnRenamed("id", id_col)
