"""Repairing conversations: finding faulty turns and the cheapest edits that put the roles in order.

A conversation is in order if an optional system turn is followed by user and
assistant turns in alternation, the assistant's last; an empty one is, too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.common import WORD

#: Costs of the edits; a truncated turn that stays costs ``TRUNCATED`` on top.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_NEVER = 1 << 40

# Where the repaired conversation stands: nothing yet, after system, user or assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: What a rewritten or inserted turn becomes in each state.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: What a turn that stays becomes, by state and role (system, user, assistant, any other).
_KEPT = ((_SYSTEM, _USER, None, None), (None, _USER, None, None), (None, None, _ASSISTANT, None), (None, _USER, None, None))
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_ROLES = "sua"

# A turn's symbol is 4 * role + fault.
_FINE, _CUT_SHORT, _BLANK, _REPEATED = range(4)


def _times(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Min-plus product: the cheapest way through ``left`` and then ``right``."""
    return (left[..., :, :, None] + right[..., None, :, :]).min(-2)


#: Cost of inserting turns, none included, between any two states.
_INSERTS = np.array([[0, _NEVER, 5, 10], [_NEVER, 0, 5, 10], [_NEVER, _NEVER, 0, 5], [_NEVER, _NEVER, 5, 0]]) * INSERT // 5
#: Cost of ending in each state, insertions included.
_END = _INSERTS[:, [_START, _ASSISTANT]].min(1)


def _choices(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: the edit's initial, its cost and the state after it, by initial."""
    role, fault = divmod(symbol, 4)
    found = [("D", DELETE, state)]
    if fault in (_FINE, _CUT_SHORT):
        extra = TRUNCATED if fault == _CUT_SHORT else 0
        if _KEPT[state][role] is not None:
            found.append(("K", extra, _KEPT[state][role]))
        found.append(("R", REROLE + extra, _NEXT[state]))
    return found


@lru_cache(maxsize=None)
def _power(symbol: int, exponent: int) -> np.ndarray:
    """Cost between any two states of 2 ** ``exponent`` turns with this symbol."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return np.minimum(_times(half, half), _NEVER)
    step = np.full((4, 4), _NEVER)
    for state in range(4):
        for _, cost, after in _choices(symbol, state):
            step[state, after] = min(step[state, after], cost)
    return np.minimum(_times(_INSERTS, step), _NEVER)


def _before(symbol: int, length: int, after: np.ndarray) -> np.ndarray:
    """Cost to the end, by state, before ``length`` turns with the same symbol, given that after them."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = (_power(symbol, exponent) + after).min(1)
    return after


def _inside(symbol: int, length: int, after: np.ndarray) -> np.ndarray:
    """As ``_before``, for 0 to ``length`` turns: each power doubles the rows that are known."""
    rows, exponent = after[None], 0
    while len(rows) <= length:
        rows = np.concatenate([rows, (_power(symbol, exponent) + rows[:, None]).min(-1)])
        exponent += 1
    return rows[: length + 1]


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """The lowest cost of putting turns with these symbols in order, and the initials of the edits.

    Equal consecutive symbols form runs.  From the last run to the first, binary
    powers of a symbol's min-plus matrix give the cost to the end before each run.
    Then the edits are read off from the first turn on: always the first in
    the alphabet among those that lie on a cheapest way.
    """
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    after = [_END]
    for symbol, length in reversed(runs):
        after.append(_before(symbol, length, after[-1]))
    cost, state, audit = int(after[-1][_START]), _START, []
    for (symbol, length), end in zip(runs, after[-2::-1]):
        left = _inside(symbol, length, end).tolist()
        choices = [_choices(symbol, s) for s in range(4)]
        while length:
            now, then = left[length], left[length - 1]
            delete, *others = choices[state]
            if delete[1] + then[state] == now[state]:
                audit.append("D")
                length -= 1
            elif INSERT + now[_NEXT[state]] == now[state]:
                audit.append("I")
                state = _NEXT[state]
            else:
                edit, _, state = next(c for c in others if c[1] + then[c[2]] == now[state])
                audit.append(edit)
                length -= 1
    while _END[state]:
        audit.append("I")
        state = _NEXT[state]
    return cost, "".join(audit)


_remembered = lru_cache(maxsize=1 << 16)(cheapest_edits)


def _stream_audits(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from turns in order, which may go on in the next batch."""
    names = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def finished(ids: pa.Array, found: list) -> pa.RecordBatch:
        rows = []
        for symbols, low, high, turns in found:
            codes = np.frombuffer(symbols, dtype=np.uint8)
            roles, faults = codes >> 2, np.bincount(codes & 3, minlength=4)
            pairs = 4 * roles[:-1] + roles[1:]
            legal = int(np.isin(pairs, (1, 6, 9)).sum())  # system user, user assistant, assistant user
            cost, audit = (_remembered if len(symbols) <= 64 else cheapest_edits)(symbols)
            gaps = high - low + 1 - turns if turns else 0
            rows.append((gaps, int(faults[_BLANK]), int(faults[_REPEATED]), int(faults[_CUT_SHORT]), len(pairs) - legal, cost, audit))
        return pa.RecordBatch.from_arrays([ids, *(pa.array(c) for c in zip(*rows))], names)

    open_id, open_ = None, None  # the last conversation seen: symbols so far, first, last and number of turns
    for part in parts:
        if not part.num_rows:
            continue
        runs = pc.run_end_encode(part.column(0), run_end_type=pa.int64())
        ends, ids = np.asarray(runs.run_ends), runs.values
        turn, first, rest, copies = (part.column(i) for i in (1, 2, 3, 4))
        known, turns = turn.is_valid().to_numpy(zero_copy_only=False), turn.fill_null(0).to_numpy()
        copies = copies.to_numpy()
        at = np.r_[0, np.cumsum(copies)]
        symbols = np.repeat(rest.to_numpy(), copies).astype(np.uint8)
        symbols[at[:-1]] = first.to_numpy()
        new = known & np.r_[True, (turns[1:] != turns[:-1]) | ~known[:-1]]
        found = []
        for start, end in zip([0, *ends[:-1]], ends):
            new[start] = known[start]
            dated = start + int((~known[start:end]).sum())
            low, high = (int(turns[dated]), int(turns[end - 1])) if dated < end else (None, None)
            found.append([symbols[at[start] : at[end]].tobytes(), low, high, int(new[start:end].sum())])
        if open_ is not None:
            if open_id.equals(ids.slice(0, 1)):
                symbols_before, low, high, count = open_
                more = found[0]
                if count:
                    more[3] += count - (more[1] == high)
                    more[1], more[2] = low, high if more[2] is None else more[2]
                more[0] = symbols_before + more[0]
            else:
                yield finished(open_id, [open_])
        if len(found) > 1:
            yield finished(ids.slice(0, len(found) - 1), found[:-1])
        open_id, open_ = ids.slice(len(found) - 1), found[-1]
    if open_ is not None:
        yield finished(open_id, [open_])


def _stream_repaired(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's findings with the digest of its repaired turns, from the findings followed by the turns in order."""
    digest, edits, state, separator = hashlib.sha256(), iter(""), _START, b""

    def add(role: str, text: str) -> None:
        nonlocal separator
        digest.update(separator + f"{role}:{text}".encode())
        separator = b"\n"

    def insert() -> str | None:
        """Add the turns to be inserted here; returns the edit after them."""
        nonlocal state
        for edit in edits:
            if edit != "I":
                return edit
            state = _NEXT[state]
            add(_NAMES[state], "")
        return None

    open_ = None  # findings of the conversation whose turns are being read
    for part in parts:
        heads, digests = [], []
        for row, (audit, role, text) in enumerate(zip(*(part.column(i).to_pylist() for i in (1, 2, 3)))):
            if audit is None:
                edit = insert()
                if edit == "K":
                    state = _KEPT[state][_ROLES.find(role[:1])]
                    add(role, text)
                elif edit == "R":
                    state = _NEXT[state]
                    add(_NAMES[state], text)
                continue
            if heads or open_:
                insert()
                digests.append(digest.hexdigest())
            heads.append(row)
            digest, edits, state, separator = hashlib.sha256(), iter(audit), _START, b""
        found = part.column(0).take(pa.array(heads, pa.int64()))
        found = pa.concat_arrays([open_, found]) if open_ else found
        yield pa.RecordBatch.from_arrays([found.slice(0, len(digests)), pa.array(digests, pa.string())], ["found", "sha"])
        open_ = found.slice(len(digests))
    if open_:
        insert()
        yield pa.RecordBatch.from_arrays([open_, pa.array([digest.hexdigest()])], ["found", "sha"])


def _symbol(role: Column, fault: Column) -> Column:
    first = F.substring(role, 1, 1)
    return (F.when(first == "s", 0).when(first == "u", 4).when(first == "a", 8).otherwise(12) + fault).cast("int")


def repair_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    order_col: str | None = None,
) -> DataFrame:
    """Find faulty turns and the cheapest edits after which the roles are in order.

    Returns one row per conversation:

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: turns whose first fault is having no text, repeating
      role and text of an earlier turn, or not ending in ``.``, ``!`` or ``?``;
    * ``illegal``: neighbours whose roles don't follow each other;
    * ``cost`` and ``audit``: the cheapest edits, by initial in order: Delete (2; blank and
      repeated turns have to go), Insert (5) an empty turn, Keep (0), Rerole (1) to user or assistant.
      A truncated turn that stays costs 5 more.  Of equally cheap audits the first in the alphabet is taken;
    * ``repaired_sha256``: of the repaired turns, ``role:text`` joined by line feeds.

    Turns are taken by ``turn_col``, a whole number, nulls first; then by ``order_col`` if given, else by
    content.  A null role or text counts as empty.  A role counts by its first letter (s, u, a); any other
    can't stay.  Null ids form one conversation.  Other columns are ignored.

    Texts are compared by SHA-256 within a conversation, spread over all tasks.  Each
    result depends on all turns in order, so one task reads a conversation, as a
    stream: first a byte per turn to find the edits, then the texts to hash them.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    order = F.col(order_col) if order_col else F.lit(0)
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), order.alias("place"), role.alias("role"), text.alias("text")
    ).withColumn("said", F.unhex(F.sha2(F.concat_ws(":", F.char_length("role"), "role", "text"), 256)))
    where = F.struct(F.col("turn").isNotNull().alias("dated"), "turn", "place").alias("where")
    fault = F.when(~F.col("text").rlike(WORD), _BLANK).when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), _CUT_SHORT).otherwise(_FINE)
    same = (
        rows.select("id", "said", where, _symbol(F.col("role"), fault).alias("first"))
        .groupBy("id", "said", "where", "first")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    earliest = same.groupBy(F.col("id").alias("id_"), F.col("said").alias("said_")).agg(F.min("where").alias("earliest"))
    again = F.when(F.col("first") % 4 == _BLANK, F.col("first")).otherwise(F.col("first") - F.col("first") % 4 + _REPEATED)
    compared = same.join(earliest, F.col("id").eqNullSafe(F.col("id_")) & (F.col("said") == F.col("said_")))
    kind = rows.schema["id"].dataType.simpleString()
    audits = (
        compared.withColumn("again", again)
        .withColumn("first", F.when(F.col("where") == F.col("earliest"), F.col("first")).otherwise(F.col("again")))
        .repartition("id")
        .sortWithinPartitions("id", "where", "said")
        .select("id", F.col("where.turn").alias("turn"), "first", "again", "copies")
        .mapInArrow(
            _stream_audits,
            f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string",
        )
    )
    found = F.struct("id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    heads = audits.select("id", found.alias("found"), "audit")
    stream = heads.unionByName(rows.select("id", where, "said", "role", "text"), allowMissingColumns=True)
    fields = stream.schema["found"].dataType.simpleString()
    return (
        stream.repartition("id")
        .sortWithinPartitions("id", F.col("found").isNull(), "where", "said")
        .select("found", "audit", "role", "text")
        .mapInArrow(_stream_repaired, f"found {fields}, sha string")
        .select(F.col("found.id").alias(id_col), *(f"found.{c}" for c in audits.columns[1:]), F.col("sha").alias("repaired_sha256"))
    )
