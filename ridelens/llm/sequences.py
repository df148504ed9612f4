"""Packing tokenized texts into as few fixed-length sequences as possible.

This is bin packing with whole lengths up to the capacity, so all that matters
about a corpus is how many pieces have each length.  That histogram has at most
``capacity`` rows, whatever the size of the corpus.  The packing is planned on
it, and each piece then looks up its place by its number among the pieces of
its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.common import slices
from ridelens.llm.tokens import pieces
from ridelens.llm.wordwise import encoder
from ridelens.session import checkpointed as saved

#: Numbers of pieces of one length stay below this.
_NUMBERS = 1 << 50


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = 1 << 20,
) -> DataFrame:
    """The token ids of every text, ``end_id`` after its last, in pieces of at most ``capacity`` ids.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (ids of the
    text before it), ``length`` and ``token_ids`` (little-endian unsigned 32-bit
    integers, for ``numpy.frombuffer``).  All pieces of a text but the last are full.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library.  Texts longer
    than ``block_chars`` are encoded block by block where the tokenizer allows it,
    and pieces leave as soon as they are full.  A null or empty text is one
    piece that holds ``end_id`` only.  Repeated rows and null ids are encoded
    row by row; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end, full = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def cut(texts: list[str | None]) -> Iterator[tuple[int, int, int, bytes]]:
        encode = encoder(spec.value)
        for row, text in enumerate(texts):
            ids, number = b"", 0
            for block in pieces(text or "", block_chars) if encode.wordwise else [text or ""]:
                ids += encode.ids(block)
                while len(ids) > full:
                    yield row, number, capacity, ids[:full]
                    ids, number = ids[full:], number + 1
            for piece in [ids, end] if len(ids) == full else [ids + end]:
                yield row, number, len(piece) // 4, piece
                number += 1

    def encode_all(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(parts, 256):
            found, size = [], 0
            for item in cut(part.column(1).to_pylist()):
                found.append(item)
                size += len(item[3])
                if size > 1 << 24:
                    yield batch(part.column(0), found)
                    found, size = [], 0
            if found:
                yield batch(part.column(0), found)

    def batch(ids: pa.Array, found: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        rows, numbers, lengths, tokens = zip(*found)
        starts = [n * capacity for n in numbers]
        columns = [ids.take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(starts), pa.array(lengths), pa.array(tokens, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    encoded = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode_all, f"id {kind}, piece int, start long, length long, token_ids binary"
    )
    return encoded.withColumnRenamed("id", id_col)


class _Plan:
    """Places for pieces, by length.

    Each entry gives ``count`` pieces of one length a place: ``per_sequence`` of them in
    each sequence from ``sequence`` on, side by side from ``offset`` on.
    """

    def __init__(self, counts: dict[int, int]):
        self.left = dict(counts)
        self.taken = dict.fromkeys(counts, 0)
        self.entries: list[tuple[int, int, int, int, int]] = []  # length, first number, sequence, per sequence, offset
        self.sequences = 0

    def put(self, length: int, count: int, sequence: int, per_sequence: int, offset: int) -> None:
        self.entries.append((length, self.taken[length], sequence, per_sequence, offset))
        self.taken[length] += count
        self.left[length] -= count


def dominating_partners(length: int, lengths: list[int], counts: dict[int, int], capacity: int) -> list[int] | None:
    """Pieces that go with one of ``length`` in an optimal packing whatever the rest; None if none are proven to.

    ``lengths`` are those of the pieces left, ascending, and ``counts`` says how many have each.  A
    set of partners dominates another if the other's pieces can be dealt to its own so
    that each group is no longer than the piece it is dealt to: swapping them then
    never costs a sequence.  Sets of up to two partners are tried (Martello and Toth).
    """
    room = capacity - length
    spare = lambda size: counts[size] - (size == length)
    at = bisect_left(lengths, room + 1) - 1
    while at >= 0 and not spare(lengths[at]):
        at -= 1
    if at < 0:
        return []
    best = lengths[at]
    if best == room:
        return [best]
    smallest, left = [], 3
    for size in lengths:
        smallest += [size] * min(left, spare(size))
        left = 3 - len(smallest)
        if not left or size > room:
            break
    if sum(smallest[:2]) > room or len(smallest) < 2:
        return [best]
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    # At most two partners fit.  The second is the longest beside the best first one.
    second = next((s for s in reversed(lengths[: bisect_left(lengths, room - best + 1)]) if spare(s) - (s == best) > 0), 0)
    low, high, longest = bisect_left(lengths, second + 1), at, 0
    while low <= high:  # the longest pair of which both are longer than the second
        pair = lengths[low] + lengths[high]
        if not spare(lengths[low]):
            low += 1
        elif pair > room or spare(lengths[high]) < 1 + (low == high):
            high -= 1
        else:
            longest = max(longest, pair)
            low += 1
    if longest > best:
        return None
    return [best, second] if second else [best]


def plan_sequences(counts: dict[int, int], capacity: int) -> _Plan:
    """Pack ``counts[length]`` pieces of each length: fix dominating sets first, then place the rest by best fit.

    Going from long to short, pieces whose partners are proven are fixed with them, as
    many at a time as there are.  Every fixed set shortens the rest, so this
    is repeated until nothing more can be proven.  The remaining pieces go, longest
    first, into the fullest sequence that has room.  Equal sequences are handled
    together: the work and the size of the plan depend on ``capacity``, not on
    the number of pieces.
    """
    plan = _Plan({k: n for k, n in counts.items() if n})
    lengths, found = sorted(plan.left), True
    while found:
        found = False
        for length in reversed(lengths.copy()):
            while plan.left[length]:
                partners = dominating_partners(length, lengths, plan.left, capacity)
                if partners is None:
                    break
                group = [length, *partners]
                times = min(plan.left[size] // group.count(size) for size in group)
                offset = 0
                for size in group:
                    plan.put(size, times, plan.sequences, 1, offset)
                    offset += size
                plan.sequences += times
                for size in {*group}:
                    if not plan.left[size]:
                        lengths.remove(size)
                found = True
    rooms: list[int] = []  # room left in open sequences, ascending
    open_: dict[int, list[tuple[int, int]]] = {}  # the sequences (first, how many) with that room

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in open_:
                insort(rooms, room)
                open_[room] = []
            open_[room].append((first, many))

    for length in sorted(lengths, reverse=True):
        while plan.left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                leave(capacity, plan.sequences, -(-plan.left[length] // (capacity // length)))
                plan.sequences += open_[capacity][-1][1]
                continue
            room = rooms[at]
            first, many = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            each = min(room // length, plan.left[length])
            used = min(many, plan.left[length] // each)
            plan.put(length, used * each, first, each, capacity - room)
            leave(room - each * length, first, used)
            leave(room, first + used, many - used)
    return plan


def pack_pieces(rows: DataFrame, length_col: str = "length", capacity: int = 4096) -> DataFrame:
    """Give every row a place in as few sequences of ``capacity`` as possible.

    Returns the rows with ``sequence_id`` and ``offset``: where in that sequence the row's
    ``length_col`` tokens stand.  Sequences are filled from 0 without gaps.  Columns of
    these names are replaced.

    Rows keep their partition: each is numbered among those of its length in its
    partition, and only the numbers of rows per partition and length are shuffled,
    so a length that most rows share costs no more than others.  Null or zero lengths get
    no place (nulls).  A length beyond ``capacity`` or below 0 raises an error.
    """
    length, columns = F.col(length_col).cast("long"), [c for c in rows.columns if c not in ("sequence_id", "offset")]
    checked = F.when(length.between(0, capacity), length).when(length.isNotNull(), F.raise_error(f"a {length_col} isn't between 0 and {capacity}").cast("long"))
    source = rows.select(F.struct(*columns).alias("row"), F.coalesce(checked, F.lit(0)).alias("length"))
    fields = source.schema["row"].dataType.simpleString()

    def number(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part_id = np.zeros(capacity + 1, dtype=np.int64), TaskContext.get().partitionId()
        for part in parts:
            sizes = part.column(1).to_numpy(zero_copy_only=False)
            order = np.argsort(sizes, kind="stable")
            ordered = sizes[order]
            numbers = np.empty(len(sizes), dtype=np.int64)
            numbers[order] = seen[ordered] + np.arange(len(sizes)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(sizes, minlength=capacity + 1)
            columns = [*part.columns, pa.array(np.full(len(sizes), part_id)), pa.array(numbers)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "length", "part", "number"])

    numbered = saved(source.mapInArrow(number, f"row {fields}, length long, part long, number long"))
    per_part = numbered.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    ahead = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    starts = per_part.select("part", "length", ahead.alias("ahead"))
    counts = {r["length"]: r["n"] for r in per_part.where("length > 0").groupBy("length").agg(F.sum("n").alias("n")).collect()}
    entries = np.array(sorted(plan_sequences(counts, capacity).entries), dtype=np.int64).reshape(-1, 5)
    plan = rows.sparkSession.sparkContext.broadcast((entries[:, 0] * _NUMBERS + entries[:, 1], entries))

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, entries = plan.value
        for part in parts:
            sizes, numbers = (part.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            none = sizes == 0
            found = np.searchsorted(keys, sizes * _NUMBERS + numbers, side="right") - 1
            _, first, sequence, each, offset = entries[np.where(none, 0, found)].T if len(entries) else np.ones((5, len(sizes)), dtype=np.int64)
            behind = numbers - first
            columns = [part.column(0), pa.array(sequence + behind // each, mask=none), pa.array(offset + behind % each * sizes, mask=none)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "sequence_id", "offset"])

    placed = numbered.join(starts, ["part", "length"]).select("row", "length", (F.col("ahead") + F.col("number")).alias("number"))
    return placed.mapInArrow(place, f"row {fields}, sequence_id long, offset long").select("row.*", "sequence_id", "offset")
