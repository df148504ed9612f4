"""Near duplicates: texts whose SimHash fingerprints differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import slices, unused, utf8, word_lists
from ridelens.session import checkpointed as saved
from ridelens.session import checkpointed_round

BITS = 64
ALL = np.uint64(2**BITS - 1)
ONE = np.uint64(1)

#: A key shared by more fingerprints than this is split by further bits.
HOT_KEY = 2000
#: (fingerprint, word of 64 others) comparisons held at once.
TASKS = 1 << 17


# Fingerprints


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    votes, total, last = np.zeros(BITS, dtype=np.int64), 0, []
    for words in word_lists(text.lower()):
        words = last + words
        last = words[-(shingle - 1) :] if shingle > 1 else []
        if len(words) >= shingle:
            joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(42)), dtype="<u8")
            votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(last), 42) if last else 0
    return int.from_bytes(np.packbits(2 * votes > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, print) of every row, the fingerprint as a signed 64-bit number."""

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts):
            found = np.array([fingerprint(t, shingle) for t in utf8(part.column(1))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, print long")


# Candidates: fingerprints that agree on some blocks of bits


def _blocks(bits: list[int], count: int) -> list[int]:
    """The given bit positions as ``count`` masks of about equal size."""
    cuts = [len(bits) * i // count for i in range(count + 1)]
    return [sum(1 << b for b in bits[a:z]) for a, z in zip(cuts, cuts[1:])]


def key_masks(bits: list[int], radius: int, spare: int) -> list[int]:
    """Masks such that two fingerprints within ``radius`` agree on all bits of at least one.

    The bits are cut into ``radius + spare`` blocks.  At most ``radius`` of
    them differ, so some ``spare`` blocks agree entirely.
    """
    return [sum(chosen) for chosen in combinations(_blocks(bits, radius + spare), spare)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def candidate_keys(prints: DataFrame, radius: int) -> DataFrame:
    """(mask, value, print): rows with equal mask and value are candidates.

    Two agreeing blocks make a key.  Where more than ``HOT_KEY`` fingerprints
    share one, each of its members gets keys of three more agreeing blocks of
    the bits left over instead.  That loses no pair, and leaves so few free
    bits that no key can gather an unbounded number of distinct fingerprints.
    """
    masks = key_masks(list(range(BITS)), radius, 2)
    finer = {m: [m | f for f in key_masks([b for b in range(BITS) if not m >> b & 1], radius, 3)] for m in masks}
    lit = lambda ms: F.array(*(F.lit(_signed(m)).cast("long") for m in ms))
    keys = prints.select("print", F.explode(lit(masks)).alias("mask")).withColumn(
        "value", F.col("print").bitwiseAND(F.col("mask"))
    )
    hot = saved(keys.groupBy("mask", "value").count().where(F.col("count") > HOT_KEY).select("mask", "value", "count"))
    split = F.lit(None)
    for mask, more in finer.items():
        split = F.when(F.col("mask") == _signed(mask), lit(more)).otherwise(split)
    return (
        keys.join(hot, ["mask", "value"], "left")
        .select("print", F.explode(F.when(F.col("count").isNull(), F.array("mask")).otherwise(split)).alias("mask"))
        .select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("value"), "print")
    )


# Bit-sliced comparison


def close_pairs(prints: np.ndarray, runs: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (a < b) of fingerprints of the same run that differ in at most ``radius`` bits.

    ``runs`` numbers the run of each fingerprint, in order.  64 neighbours of a
    run share a machine word per bit plane.  A fingerprint is compared with
    all 64 at once: their differences are added bit by bit to counters held
    as planes too, and words whose 64 distances all exceed the radius are
    abandoned on the way.
    """
    n = len(prints)
    first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    length = np.diff(np.r_[first, n])
    place = np.arange(n) - np.repeat(first, length)
    per_run = -(-length // 64)
    run_word = np.cumsum(per_run) - per_run
    index = np.repeat(np.arange(len(first)), length)
    word, lane = run_word[index] + place // 64, (place % 64).astype(np.uint64)
    start = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])  # first member of each word
    planes = [np.bitwise_or.reduceat(((prints >> np.uint64(b)) & ONE) << lane, start) for b in range(BITS)]
    present = np.bitwise_or.reduceat(ONE << lane, start)

    todo = run_word[index] + per_run[index] - word  # from its own word to the last of its run
    ends = np.cumsum(todo)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + TASKS, "right")))
        own = np.repeat(np.arange(low, high), todo[low:high])
        step = np.arange(len(own)) - np.repeat(np.cumsum(todo[low:high]) - todo[low:high], todo[low:high])
        other = word[own] + step
        gone = ~present[other]
        gone[step == 0] |= (ONE << lane[own[step == 0]] << ONE) - ONE  # itself and those before it
        width = radius.bit_length()
        preset = (1 << width) - 1 - radius  # so that the counters overflow just beyond the radius
        counters = [np.full(len(own), ALL if preset >> i & 1 else 0, dtype=np.uint64) for i in range(width)]
        for b in range(BITS):
            if b % 8 == 0:
                alive = gone != ALL
                if np.count_nonzero(alive) < 0.7 * len(alive):
                    own, other, gone = own[alive], other[alive], gone[alive]
                    counters = [c[alive] for c in counters]
            carry = planes[b][other] ^ (np.uint64(0) - ((prints[own] >> np.uint64(b)) & ONE))
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            gone |= carry
        near = np.flatnonzero(gone != ALL)
        for bit in range(64) if len(near) else ():
            hit = near[(gone[near] >> np.uint64(bit)) & ONE == 0]
            if len(hit):
                yield own[hit], start[other[hit]] + bit
        low = high


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give both ends of every pair, and all that share a label with them, the same smallest label."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not (labels == (up := labels[labels])).all():
            labels = up


def run_links(parts: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join the close fingerprints of each run; parts hold mask, value, print in key order.

    Each fingerprint is linked to one representative of those it can reach
    in its run, so a run never gives more links than it has members.
    """

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        runs = np.cumsum(np.r_[0, (keys[1:] != keys[:-1]).any(1)])
        again = np.bincount(runs)[runs] > 1
        prints, runs = prints[again], runs[again]
        labels = np.arange(len(prints))
        if len(prints):
            for a, b in close_pairs(prints, runs, radius):
                labels = join_labels(labels, a, b)
        linked = prints != prints[labels]
        ends = [prints[linked].view(np.int64), prints[labels][linked].view(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])

    keys, prints = np.empty((0, 2), dtype=np.int64), np.empty(0, dtype=np.uint64)
    for part in parts:
        if not part.num_rows:
            continue
        keys = np.concatenate([keys, np.column_stack([part.column(0).to_numpy(), part.column(1).to_numpy()])])
        prints = np.concatenate([prints, part.column(2).to_numpy().view(np.uint64)])
        open_run = (keys != keys[-1]).any(1)  # the last run may go on in the next part
        end = int(np.flatnonzero(open_run)[-1]) + 1 if open_run.any() else 0
        if end:
            yield links(keys[:end], prints[:end])
            keys, prints = keys[end:], prints[end:]
    if len(prints):
        yield links(keys, prints)


# Components


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); nodes share a root if links connect them.

    Each round every node joins the neighbour, or itself, that comes first in
    a random order, and the graph shrinks to the nodes that were joined.  The
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    steps = []
    while not edges.isEmpty():
        first = lambda node: F.struct(F.xxhash64(node, F.lit(len(steps))), F.col(node).alias("to"))
        step = saved(
            edges.groupBy("a")
            .agg(F.min(first("b")).alias("b"))
            .select(F.col("a").alias("node"), F.least(first("a"), "b")["to"].alias("to"))
        )
        steps.append(step)
        left, right = (step.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")) for end in "ab")
        edges = checkpointed_round(
            edges.join(left, "a")
            .join(right, "b")
            .where("a_to <> b_to")
            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
            .distinct()
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    roots = steps[0].withColumnRenamed("to", "root")
    for step in steps[1:]:
        up = step.select(F.col("node").alias("root"), "to")
        roots = checkpointed_round(roots.join(up, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
    return roots


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Group texts whose fingerprints differ in at most ``radius`` bits, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of its group.

    Texts are lower-cased (A-Z) and cut into shingles of ``shingle`` words.  A
    bit of the fingerprint is set if it is set in over half of the shingles'
    hashes (XXH64, seed 42).  A text with fewer words is one shingle; one
    without words, null included, has fingerprint zero and is linked like any
    other.

    Equal fingerprints are compared once.  No pair within the radius is
    missed, see ``candidate_keys``.  Repeated rows give repeated results.  A
    null id is ignored when the smallest id is chosen; a group with none but
    null ids has a null ``component_id``.  Other columns are ignored.
    """
    prints = saved(fingerprints(docs, id_col, text_col, shingle))
    distinct = saved(prints.groupBy("print").agg(F.min("id").alias("least")))
    keys = candidate_keys(distinct, radius)
    links = (
        keys.repartition("mask", "value")
        .sortWithinPartitions("mask", "value")
        .mapInArrow(lambda parts: run_links(parts, radius), "a long, b long")
    )
    linked = components(links).withColumnRenamed("node", "print")
    rooted = saved(
        distinct.join(linked, "print", "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    )
    smallest = saved(rooted.groupBy("root").agg(F.min("least").alias("component")))
    groups = saved(rooted.join(smallest, "root").select("print", "component"))
    return prints.join(groups, "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged.

    The document with the smallest id stays.  Rows that repeat its id stay or
    go together; rows without an id stay, as none of them can be told apart.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, radius)
    (gone_id,) = unused(docs, "gone")
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(gone_id)).distinct()
    return docs.join(gone, F.col(id_col) == F.col(gone_id), "left_anti")
