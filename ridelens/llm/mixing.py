"""Mixing sources to target weights, in blocks of equally many words."""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.common import WORD, unused
from ridelens.session import checkpointed as saved

#: Parts of a source's stream that are ordered separately.
SLICES = 256
#: Sources whose sizes fit on the driver; each takes some hundred bytes there.
MOST_SOURCES = 1_000_000
#: Plans for more sources than this are joined like any other table.
BROADCAST_SOURCES = 10_000


def share_out(total: float, weights: Sequence[float], most: Sequence[float]) -> list[float]:
    """``total`` shared by weight; shares stop at ``most``, and what is left over is shared again by weight."""
    shares, open_ = [0.0] * len(weights), set(range(len(weights)))
    while open_:
        level = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * level > most[i]}
        for i in full or open_:
            shares[i] = float(most[i]) if full else weights[i] * level
            total -= shares[i]
        open_ = open_ - full if full else set()
    return shares


def sainte_lague(votes: Sequence[float], seats: int) -> np.ndarray:
    """``seats`` given one by one to the highest quotient votes / (2 * seats so far + 1); the first of equals wins.

    Votes over a common divisor, rounded, give most seats at once: those of the
    quotients that are sure to be among the highest.  The last few, no more
    than there are sources, are dealt one at a time.
    """
    votes = np.asarray(votes, dtype=float)
    if seats <= 0 or votes.sum() <= 0:
        return np.zeros(len(votes), dtype=np.int64)
    divisor = votes.sum() / max(seats - len(votes) / 2, 0.5)
    given = np.floor(votes / divisor + 0.5).astype(np.int64)
    next_seats = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, given))]
    heapq.heapify(next_seats)
    for _ in range(seats - int(given.sum())):
        i = next_seats[0][1]
        given[i] += 1
        heapq.heapreplace(next_seats, (-votes[i] / (2 * given[i] + 1), i))
    return given


def shard_quotas(votes: Sequence[float], seats: int, shards: int) -> np.ndarray:
    """Blocks of each source (row) up to the end of each shard (column), of shards of about equally many blocks.

    More seats never cost a source one of those it has, so the differences
    between neighbouring columns are the shards' own quotas.
    """
    return np.column_stack([sainte_lague(votes, seats * (k + 1) // shards) for k in range(shards)]).reshape(-1, shards)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 32,
    shards: int = 16,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Plan a mixture in which each source fills its target.

    Returns one row per input row: the id, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words that the mixture takes,
    repeats counted), ``text_hash``, and ``pieces``: an array of (first_word,
    n_words, shard), each a run of words to be copied into one of ``shards``
    training shards.

    Sources in the order of their names (null last) take ``weights`` in turn.
    All targets together are ``share`` of all words; a target stops at
    ``most_repeats`` times the source's words, and the rest goes to the others.

    Targets become whole blocks of ``block_words`` words by Sainte-Laguë, shard
    by shard.  A source's documents, in a seeded random order, form an endless
    ring of words.  Its blocks are read off the ring from a seeded start, so
    every source misses its target by about a block, and no word is taken more
    than ``most_repeats`` times.  Most documents are taken whole; those at the
    ends of a source's share or of a shard are cut.

    Only one row per source reaches the driver.  A large source is ordered in
    ``SLICES`` slices.  Reruns agree.  A text without words, null included, has
    size 0 and nothing to take.  Repeated rows and null ids count row by row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = saved(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), text.alias("text")).select(
            "id",
            "source",
            F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64("text").alias("text_hash"),
            F.xxhash64(F.lit(seed), "id", "text").alias("order"),
        )
    )
    listed = sizes.groupBy("source").agg(F.sum("size").alias("size")).limit(MOST_SOURCES + 1).collect()
    if len(listed) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; {source_col} is not a column of sources")
    listed.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    plan = docs.sparkSession.createDataFrame(
        _source_plan(listed, weights, share, most_repeats, block_words, shards, seed),
        "number int, source string, source_size long, target double, start long, shards array<struct<shard int, low long, high long>>",
    )
    plan = F.broadcast(plan) if len(listed) <= BROADCAST_SOURCES else plan
    placed = sizes.join(plan, sizes["source"].cast("string").eqNullSafe(plan["source"])).drop("source")
    placed = placed.withColumn("slice", F.pmod("order", F.lit(SLICES)))
    in_source, in_slice = Window.partitionBy("number"), Window.partitionBy("number", "slice")
    slices = (
        placed.groupBy("number", "slice")
        .agg(F.sum("size").alias("words"))
        .select("number", "slice", (F.sum("words").over(in_source.orderBy("slice")) - F.col("words")).alias("ahead"))
    )
    before = F.sum("size").over(
        in_slice.orderBy("order", "text_hash", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")
    # Where the document's words stand on the ring, counted from its source's start, in round k.
    here = "(ahead + before + k * source_size - start)"
    cut = f"""
        filter(flatten(transform(sequence(0, {most_repeats}), k -> transform(shards, s -> named_struct(
            'first_word', greatest(s.low, {here}) - {here},
            'n_words', least(s.high, {here} + size) - greatest(s.low, {here}),
            'shard', s.shard)))), p -> p.n_words > 0)"""
    return (
        placed.withColumn("before", before)
        .join(slices, ["number", "slice"])
        .withColumn("pieces", F.expr(cut))
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            F.expr("aggregate(pieces, 0L, (n, p) -> n + p.n_words)").alias("taken"),
            "pieces",
            "text_hash",
        )
    )


def _source_plan(listed, weights, share, most_repeats, block_words, shards, seed) -> list[tuple]:
    """Target, start on the ring and range of words in each shard, per source."""
    sizes = [r["size"] for r in listed]
    most = [most_repeats * size for size in sizes]
    targets = share_out(share * sum(sizes), [weights[i % len(weights)] for i in range(len(sizes))], most) if sizes else []
    ends = block_words * shard_quotas(targets, round(sum(targets) / block_words), shards)
    ends = np.minimum(ends, np.array(most, dtype=np.int64).reshape(-1, 1))
    rows = []
    for i, row in enumerate(listed):
        name = None if row["source"] is None else str(row["source"])
        start = xxhash.xxh64_intdigest(repr(name), seed) % max(1, sizes[i])
        low = [0, *ends[i].tolist()]
        parts = [(k, low[k], low[k + 1]) for k in range(shards) if low[k] < low[k + 1]]
        rows.append((i, name, sizes[i], targets[i], start, parts))
    return rows


def take_mixture(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents as the plan of ``mix_sources`` takes them, one row per piece, all columns of ``docs``.

    A piece that covers its document holds the text unchanged, else the text
    from the piece's first word to its last.  Documents that the mixture
    doesn't take are missing.  Rows that repeat both id and text are all taken
    like one of them.
    """
    id_, hash_, size, found = unused(docs, "id", "hash", "size", "pieces")
    pieces = plan.where("taken > 0").dropDuplicates([id_col, "text_hash"]).select(
        F.col(id_col).alias(id_), F.col("text_hash").alias(hash_), F.col("size").alias(size), F.col("pieces").alias(found)
    )
    same_text = F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == F.col(hash_)
    taken = docs.join(pieces, docs[id_col].eqNullSafe(F.col(id_)) & same_text).select(docs["*"], size, found)
    at, width = docs.columns.index(text_col), len(docs.columns)

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for low in range(0, part.num_rows, 256):
                rows, texts = [], []
                some = part.slice(low, 256)
                for row, (text, size, found) in enumerate(zip(*(some.column(c).to_pylist() for c in (at, width, width + 1)))):
                    for piece in found:
                        rows.append(row)
                        texts.append(text if piece["n_words"] == size else words_of(text, piece["first_word"], piece["n_words"]))
                columns = some.take(pa.array(rows, pa.int64())).columns[:width]
                columns[at] = pa.array(texts, columns[at].type)
                yield pa.RecordBatch.from_arrays(columns, part.schema.names[:width])

    return taken.mapInArrow(cut, docs.schema)


def words_of(text: str, first: int, count: int) -> str:
    """``text`` from word number ``first`` on, ``count`` words long, white space between them unchanged."""
    spans = list(islice(re.finditer(WORD, text), first, first + count))
    return text[spans[0].start() : spans[-1].end()]
