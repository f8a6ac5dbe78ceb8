"""Hard negatives equal those of scoring every anchor against every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabwise.llm.hard_negatives import Block, hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, row string, x string"


def mined(spark, rows):
    found = hard_negatives(spark.createDataFrame([(*r, "mine", "mine") for r in rows], VECTORS), F.col("vec_id") % 10 == 0)
    return sorted(tuple(r) for r in found.collect())


def expected(rows):
    whole = {i: (np.floor(np.array(e, float) * 256).astype(int), label) for i, e, label in rows}
    out = []
    for anchor in (i for i in whole if i % 10 == 0):
        own, label = whole[anchor]
        scored = sorted((-int(own @ x), i, other) for i, (x, other) in whole.items() if i != anchor)
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -30 * best <= -100 * s[0] <= -90 * best][:10]
            out += [(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("dims,spread", [(3, 0.01), (20, 0.3), (20, 500.0)])
def test_matches_brute_force(spark, dims, spread):
    draw = np.random.default_rng(dims)
    centres = draw.standard_normal((4, dims))
    labels = draw.integers(0, 4, 400)
    data = ((centres[labels] * 0.5 + draw.standard_normal((400, dims))) * spread).astype("f4").tolist()
    rows = [(i, e, int(label)) for i, (e, label) in enumerate(zip(data, labels))]
    rows += [(400 + i, rows[i][1], (rows[i][2] + i) % 4) for i in range(60)]  # copies, so that scores tie
    odd = [(500, None, 1), (510, [math.nan] * dims, 1), (520, [None] * dims, 1), (530, [1.0] * dims, None), (540, [math.inf] * dims, 2)]
    assert mined(spark, rows + odd) == expected(rows) != []


def test_odd_tables(spark):
    assert mined(spark, []) == [] and mined(spark, [(0, None, 1), (10, [], 1)]) == []
    assert mined(spark, [(0, [1.0], 1), (1, [2.0], 1)]) == []  # no other label
    short = [(0, [1.0, 1.0], 1), (1, [2.0], 1), (2, [1.0, 0.5], 2), (3, [3e38, 1.0], 2)]
    assert mined(spark, short) == [(0, 1, 1, 2, 512 * 256, 384 * 256)]
    repeated = [(0, [2.0], 1), (0, [2.0], 1), (1, [1.0], 2), (1, [1.0], 2)]
    assert len(mined(spark, repeated)) == 4


def test_scan_drops_vectors_early():
    draw = np.random.default_rng(5)
    x = (draw.standard_normal((5000, 64)) * 30).astype("i4")
    block = Block([(np.arange(5000), np.arange(5000), np.zeros(5000, int), x)])
    at, scores = block.search(x[7], np.arange(5000), [(-(2**62), 2**62), (1000, 2000)], 5)
    plain = x.astype(int) @ x[7].astype(int)
    inside = sorted(((-s, i) for i, s in enumerate(plain) if 1000 <= s <= 2000))[:5]
    best = sorted((-s, i) for i, s in enumerate(plain))[:5]
    assert sorted(at) == sorted({i for _, i in best + inside}) and (scores == plain[at]).all()
