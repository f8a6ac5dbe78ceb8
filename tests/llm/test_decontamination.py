"""Benchmark windows in documents equal those of a brute-force search."""

from __future__ import annotations

import random
import re

from cabwise.llm.decontamination import contamination_report, find_contamination, fingerprints

from .helpers import documents, prose

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, doc_id string"


def expected(texts, items):
    windows: dict = {}
    for item, text in items:
        words = WORD.findall((text or "").encode().lower())
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    rows = []
    for text in texts:
        words, hit, found = WORD.findall((text or "").encode().lower()), set(), set()
        for size in range(1, 11):
            for i in range(len(words) - size + 1):
                if (items_here := windows.get(tuple(words[i : i + size]))):
                    hit |= set(range(i, i + size))
                    found |= items_here
        rows.append((len(words), len(hit), sorted(found), bool(hit)))
    return rows


def report(spark, texts, items, extra=""):
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS)
    found = contamination_report(documents(spark, texts, extra), benchmark).orderBy("doc_id").collect()
    return [tuple(r)[1:] for r in found]


def test_matches_brute_force(spark):
    items = [(i, prose(i, 12 + i)) for i in range(12)] + [(20, "Tiny Item"), (21, "four words, no more"), (22, None), (23, " .. "), (11, prose(11, 23)), (24, "É été " * 8), (25, "ΑΣ Β " * 8)]
    draw = random.Random(1)
    texts = [None, "", "tiny item tiny ITEM!", "tiny\x01item", "éÉ été " * 12, "É été " * 30, "ΑΣ'Β " * 8, "ας β " * 8]
    for i in range(80):
        words = items[i % 12][1].split()
        start = draw.randrange(len(words))
        part = words[start : start + draw.choice([4, 9, 10, 11, 40])]
        texts.append(" ".join(prose(100 + i, draw.randrange(20)).split() + part + prose(300 + i, draw.randrange(20)).split() + part[:10]).upper())
    texts.append(prose(500, 30_000) + " - " + items[3][1])
    assert report(spark, texts, items, extra="item_id") == expected(texts, items)


def test_empty_tables(spark):
    assert report(spark, [], [(1, "some words")]) == []
    assert report(spark, ["some words"], []) == [(2, 0, [], False)]


def test_short_items_pair_no_document_with_long_ones(spark):
    """Of a long item and a document that share single words, none reaches the comparison of whole texts."""
    long = [(i, f"{prose(i, 30)} and", "x") for i in range(20)]
    benchmark = spark.createDataFrame([*long, (99, "tiny", "x")], ITEMS)
    items = benchmark.select("item_id", "text")
    docs = documents(spark, [f"{prose(50 + i, 30)} and" for i in range(20)] + ["a tiny one"])
    pairs = fingerprints(docs, "text", ["doc_id"], [1]).join(fingerprints(items, "text", ["item_id"], [1], whole=True), "print")
    assert [(r.doc_id, r.item_id) for r in pairs.collect()] == [(20, 99)]
    assert [(r.doc_id, r.item_id, r.start, r.end) for r in find_contamination(docs, benchmark).collect()] == [(20, 99, 1, 2)]
