"""Near-duplicate groups equal those of a brute-force comparison."""

from __future__ import annotations

import random

import pytest

from cabwise.llm import near_duplicates as module
from cabwise.llm.components import connected
from cabwise.llm.near_duplicates import near_duplicates

from .helpers import documents, prose


def expected(texts, size, percent=80):
    """(number of shingles, smallest reachable id) of each text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def edited(text: str, seed: int, changes: int) -> str:
    draw, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("unit", [module.UNIT, 2_000])
def test_groups_match_brute_force(spark, monkeypatch, unit):
    """Chains of edits around the threshold, copies, short and empty texts; also with groups cut into blocks."""
    monkeypatch.setattr(module, "UNIT", unit)
    chain = [prose(1, 120)]
    for i in range(60):
        chain.append(edited(chain[random.Random(i).randrange(len(chain))], i, 1 + i % 6))
    texts = chain + [prose(i, 80) for i in range(2, 30)] + [chain[3], chain[3].upper(), chain[5].replace(" ", " \n")]
    texts += [None, "", " \t", "one", "ONE", "one two", "one two three", "two one"] + [edited(prose(50, 30), i, 1) for i in range(12)]
    rows = near_duplicates(documents(spark, texts, extra="component_id"), size=4).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == expected(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_odd_tables(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
    rows = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (0, "x")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(rows).collect()), key=str)
    assert found == [(0, 0, True), (1, 1, True), (1, 1, True), (None, None, True)]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (9, 9), (5, 7)]
    found = {r.id: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 3: 3, 5: 3, 7: 3}
