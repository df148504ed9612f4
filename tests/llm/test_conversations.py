"""Repairs against the best of all edits, tried one by one.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st


from ridelens.llm.conversations import cheapest_edits, repair_conversations

IN_ORDER = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn int, role string, text string, place int, cost string, audit string"


def repairs(turns):
    """Cost, audit and repaired turns: the first of all edits by cost and alphabet, without any states or matrices.

    ``turns`` are (role, text, must go, truncated).
    """
    queue, seen = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, kept = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in kept)
        if at == len(turns) and IN_ORDER.fullmatch(initials):
            return cost, audit, kept
        if (at, initials[-1:]) in seen or not any(IN_ORDER.fullmatch(initials + rest) for rest in ("", "a", "ua")):
            continue
        seen.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, (*kept, (role, ""))))
        if at < len(turns):
            role, text, goes, truncated = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, kept))
            if not goes:
                heapq.heappush(queue, (cost + 5 * truncated, audit + "K", at + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + 5 * truncated, audit + "R", at + 1, (*kept, (new, text))))
    raise AssertionError("there is always a repair")


def findings(rows):
    """All that is expected of a conversation's (turn, place, role, text), in order."""
    faults, said, turns = [], set(), []
    for _, _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in said else "truncated" if words[-1] not in ".!?" else None
        said.add((role, text))
        faults.append(fault)
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [a[2][:1] + b[2][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, kept = repairs(turns)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 15), max_size=9))
def test_edits_are_the_cheapest_and_first_in_the_alphabet(symbols):
    roles = ["system", "user", "assistant", "tool"]
    turns = [(roles[s >> 2], "x", s & 3 > 1, s & 3 == 1) for s in symbols]
    assert cheapest_edits(bytes(symbols)) == repairs(turns)[:2]


def test_long_runs():
    """A user who says 5,000 different things in a row, then an assistant as often: half of each are given to the other."""
    cost, audit = cheapest_edits(bytes([4] * 5000 + [8] * 5000))
    assert len(audit) - audit.count("I") == 10000
    assert cost == 5000 == audit.count("R") + 2 * audit.count("D") + 5 * audit.count("I")


def test_results_equal_those_of_all_edits(spark):
    draw = random.Random(5)
    rows, names = [], ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    texts = ["Hello.", "Why?", "It depends", "Fine!\n", " \t", "", None, "Ça va. ", "x. "]
    for conv in [None, *range(300)]:
        for _ in range(draw.randint(1, 7)):
            rows.append((conv, draw.choice([None, 0, 1, 2, 3, 5, 9]), draw.choice(names), draw.choice(texts), len(rows), "x", None))
    expected, grouped = {}, defaultdict(list)
    for conv, turn, role, text, place, *_ in rows:
        grouped[conv].append((turn, place, role or "", text or ""))
    for conv, turns in grouped.items():
        expected[conv] = findings(sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1])))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)  # conversations that go on in the next batch
    try:
        table = spark.createDataFrame(rows, SCHEMA).repartition(3)
        found = {row[0]: tuple(row[1:]) for row in repair_conversations(table, order_col="place").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected


def test_repeated_rows_without_an_order(spark):
    rows = [(1, 1, "user", "Hi.", None, None, None)] * 4 + [(1, 2, "assistant", "Hello.", None, None, None)]
    (row,) = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (row.duplicate, row.illegal, row.cost, row.audit) == (3, 3, 6, "KDDDK")
    assert row.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
