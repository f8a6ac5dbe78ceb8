"""Scores equal those of a context tree that is walked node by node."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabwise.llm import context_tree
from cabwise.llm.context_tree import score_texts

from .helpers import documents, prose

END = 255


def decisions(text, depth):
    """Every context from the longest to none, node of the byte and decision, for all bytes of a text and its end."""
    data = [END] * depth + list(("" if text is None else text).encode().lower()) + [END]
    for at in range(depth, len(data)):
        for i in range(8):
            node = (i, data[at] >> 8 - i)
            yield [(tuple(data[at - d : at]), node) for d in range(depth, -1, -1)], data[at] >> 7 - i & 1


def plain_scores(texts, taught, depth):
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in taught:
        for path, bit in decisions(text, depth):
            for deep, at in zip([None, *path], path):
                counts[at][bit] += 1
                if deep:
                    longer[at].add(deep)

    def own(at):
        a, b = counts.get(at, (0, 0))
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.log(math.pi) - math.lgamma(a + b + 1)

    weights = {}

    def weighted(at):
        if at not in weights:
            weights[at] = own(at)
            if len(at[0]) < depth:
                below = sum(weighted(child) for child in longer[at])
                weights[at] = math.log(0.5) + np.logaddexp(own(at), below)
        return weights[at]

    def chance(path, bit):
        result = None
        for at in path:
            n = counts.get(at, (0, 0))
            estimate = (n[bit] + 0.5) / (sum(n) + 1)
            share = math.exp(math.log(0.5) + own(at) - weighted(at))
            result = estimate if result is None else share * estimate + (1 - share) * result
            if not sum(n):
                result = None  # a context that was never seen says nothing
        return estimate if result is None else result

    return [sum(math.log10(chance(*step)) for step in decisions(t, depth)) for t in texts]


def plain_base(texts, taught):
    words = lambda t: [*("" if t is None else t).encode().lower().split(), END]
    counts = defaultdict(int)
    for text in taught:
        for word in words(text):
            counts[word] += 1
    size, kinds = sum(counts.values()), len(counts)
    found = [[counts.get(w, 0) for w in words(t)] for t in texts]
    base = [sum(math.log10((c + 0.5) / (size + 0.5 * (kinds + 1))) for c in f) for f in found]
    return [(len(f), sum(c > 0 for c in f), size, b) for f, b in zip(found, base)]


@pytest.mark.parametrize("depth", [2, 3, 6])
def test_matches_a_walk_through_the_tree(spark, depth):
    texts = [prose(i, 12) for i in range(8)] + ["ABAB abab", "", None, "\x1f a\x0b ÄÖ ä\n", prose(0, 12), "é" * 40, "a"]
    docs = documents(spark, texts, extra="value").withColumn("asks", F.lit("mine")).withColumn("key", F.lit("mine"))
    found = sorted(score_texts(docs, F.col("doc_id") % 3 != 1, depth).collect())
    taught = [t for i, t in enumerate(texts) if i % 3 != 1]
    assert [(r.doc_id, r.held_out) for r in found] == [(i, i % 3 == 1) for i in range(len(texts))]
    for row, score, base in zip(found, plain_scores(texts, taught, depth), plain_base(texts, taught)):
        assert (row.n_tokens, row.n_known, row.train_tokens) == base[:3]
        assert row.base_score == pytest.approx(base[3], abs=1e-9) and row.score == pytest.approx(score, abs=1e-8)


def test_odd_tables(spark):
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []
    untaught = score_texts(documents(spark, ["some text", None]), F.lit(None)).orderBy("doc_id").collect()
    assert [(r.n_known, r.train_tokens, r.held_out) for r in untaught] == [(0, 0, True)] * 2
    assert [r.score for r in untaught] == pytest.approx([-80 * math.log10(2), -8 * math.log10(2)])
    repeated = documents(spark, ["one text", "one text"]).withColumn("doc_id", F.lit(7))
    assert len(set(score_texts(repeated, F.lit(True)).collect())) == 1


def test_portions_change_nothing(monkeypatch):
    texts = [prose(i, 20).encode() for i in range(5)] + [b"", prose(9, 900).encode()]

    def told():
        counts = context_tree.Counts()
        for i in range(0, len(texts), 2):
            counts.add(texts[i : i + 2], True, 4)
        keys, n = counts.total()
        answers = context_tree.Answers([(keys[::2], n[::2] + 0.5), (keys[1::2], n[1::2] + 0.5)], 10, 10, 4)
        return keys, n, answers.scores(texts), np.stack(answers.word_scores(texts))

    whole = told()
    monkeypatch.setattr(context_tree, "PART", 37)
    assert all(np.allclose(a, b) for a, b in zip(whole, told()))
