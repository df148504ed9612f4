"""Near duplicates against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from ridelens.llm import simhash
from ridelens.llm.simhash import candidate_keys, close_pairs, components, drop_near_duplicates, near_duplicates


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_search(ends, close):
    """Smallest member of each item's component, by searching all pairs."""
    least = list(range(len(ends)))
    for _ in ends:
        for i, x in enumerate(ends):
            for j, y in enumerate(ends):
                if close(x, y):
                    least[i] = least[j] = min(least[i], least[j])
    return least


def flipped(rng, base, most):
    return base ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, most + 1), replace=False))


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_pairs_equal_those_of_all_comparisons(radius):
    rng = np.random.default_rng(radius)
    runs, prints = [], []
    for run, size in enumerate([1, 2, 64, 65, 200, 3]):
        base = int(rng.integers(0, 2**63)) * 2
        prints += [flipped(rng, base, 5) for _ in range(size)]
        runs += [run] * size
    expected = {
        (i, j)
        for i in range(len(runs))
        for j in range(i + 1, len(runs))
        if runs[i] == runs[j] and (prints[i] ^ prints[j]).bit_count() <= radius
    }
    pairs = list(close_pairs(np.array(prints, dtype=np.uint64), np.array(runs), radius))
    found = [(int(i), int(j)) for a, b in pairs for i, j in zip(a, b)]
    assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("hot", [2, 2000])
def test_close_fingerprints_share_a_key(spark, monkeypatch, hot):
    monkeypatch.setattr(simhash, "HOT_KEY", hot)
    rng = np.random.default_rng(1)
    base = int(rng.integers(0, 2**62))
    prints = sorted({flipped(rng, base, 4) for _ in range(60)})
    keys = {}
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "print long")
    for mask, value, p in candidate_keys(table, 3).collect():
        keys.setdefault(p % 2**64, set()).add((mask, value))
    for x in prints:
        for y in prints:
            if (x ^ y).bit_count() <= 3:
                assert keys[x] & keys[y]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)]
    found = components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    roots = {}
    for node, root in found:
        roots.setdefault(root, set()).add(node)
    assert sorted(map(sorted, roots.values())) == [list(range(7, 40)), list(range(100, 161))]


def test_size_estimates_do_not_grow_with_the_rounds(spark, capsys):
    """Estimates with ever more digits, such as 1.2E+300 bytes, would keep long chains from ever being planned."""
    chain = spark.range(300).selectExpr("id as a", "id + 1 as b")
    components(chain).explain("cost")
    assert re.findall(r"sizeInBytes=(\S+ \w+)", capsys.readouterr().out) == ["8.0 EiB"]


def test_documents_against_all_comparisons(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, "One"), (3, "one"), (4, "one two")]
    for group in range(12):
        text = list(rng.choice(words, 300))
        for _ in range(6):
            if rng.random() < 0.7:
                text[int(rng.integers(0, 300))] = str(rng.choice(words))
            rows.append((len(rows), " ".join(text)))
    expected = [plain_fingerprint(t or "") for _, t in rows]
    least = groups_by_search(expected, lambda x, y: (x ^ y).bit_count() <= 3)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).orderBy("doc_id").collect()
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in expected]
    assert [r.component_id for r in found] == least
    assert 12 < len(set(least)) < len(rows)


def test_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {1}
    for row, text in ((r, d) for r in found for d in odd_docs.collect() if d.doc_id == r.doc_id and d.doc_id):
        assert row.fingerprint == f"{plain_fingerprint(text.text or ''):016x}"
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert {r.component_id for r in found} == {r.doc_id for r in left.collect() if r.doc_id is not None}
    assert near_duplicates(no_docs).collect() == []
