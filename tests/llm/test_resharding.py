"""Flows are cheapest, shards near equal, and copies stay together."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabwise.llm.resharding import cheapest_flow, plan_moves, reshard

from .helpers import documents, prose


@pytest.mark.parametrize("supply, room", [([5, 1, 0], [2, 2, 2]), ([3, 3], [1, 4, 1]), ([0, 4], [4]), ([], [3])])
def test_flow_matches_brute_force(supply, room):
    cost = lambda i, j: (i - j) ** 2
    flow = cheapest_flow(supply, room, cost)
    assert [sum(n for (a, _), n in flow.items() if a == i) for i in range(len(supply))] == supply
    assert all(sum(n for (_, b), n in flow.items() if b == j) <= room[j] for j in range(len(room)))
    units = [i for i, n in enumerate(supply) for _ in range(n)]
    least = min(
        sum(cost(i, j) for i, j in zip(units, way))
        for way in itertools.product(range(len(room)), repeat=len(units))
        if all(c <= room[j] for j, c in Counter(way).items())
    )
    assert sum(cost(i, j) * n for (i, j), n in flow.items()) == least


def test_transfers_are_met_by_whole_texts(spark):
    """Few texts, each of them large beside a shard: what moves is what the flow sends, to within a text."""
    docs = documents(spark, [prose(i, 20 + i % 50) for i in range(900)])
    plan = plan_moves(docs, 3, 5)
    sizes = docs.groupBy(F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(3)).alias("old")).agg(F.sum(F.octet_length("text") + 16)).collect()
    flow = cheapest_flow([r[1] for r in sorted(sizes)], [plan.shard_bytes] * 5, lambda i, j: int(i != j))
    assert abs(plan.moved_bytes - sum(n for (i, j), n in flow.items() if i != j)) < 1000
    assert len(plan.groups) > 800 and plan.moved_bytes > plan.shard_bytes


def test_documents_are_spread_evenly_and_once(spark, scratch):
    texts = [prose(i, 20 + i % 50) for i in range(900)] + [None, ""] + [prose(1, 40)] * 200
    rows = reshard(documents(spark, texts, extra="shard"), 3, 5, f"{scratch}/shards").collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == [(i, t or "") for i, t in enumerate(texts)]
    sizes, slots, homes = Counter(), {}, {}
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 16
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(r.text or "", set()).add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 5 and len(sizes) == 5
    assert all(len(h) == 1 for h in homes.values())


def test_a_group_larger_than_a_shard_is_split(spark, scratch):
    texts = ["the same line in most documents"] * 800 + [prose(i, 8) for i in range(200)]
    rows = reshard(documents(spark, texts), 4, 4, f"{scratch}/shards").groupBy("shard").agg(F.sum(F.octet_length("text") + 16)).collect()
    assert len(rows) == 4 and max(r[1] for r in rows) < 1.2 * min(r[1] for r in rows)


def test_balanced_shards_stay_where_they_are(spark):
    plan = plan_moves(documents(spark, [prose(i, 30) for i in range(2000)]), 4, 4)
    assert plan.moved_bytes < 0.05 * 4 * plan.shard_bytes


def test_empty_table(spark, scratch):
    assert reshard(documents(spark, []), 3, 5, f"{scratch}/shards").collect() == []
