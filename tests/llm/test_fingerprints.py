"""Fingerprints add up over paragraphs and tell near from far texts."""

from __future__ import annotations

import numpy as np

from cabwise.llm.fingerprints import delete, fingerprint, fingerprint_texts, from_text, insert, likeness

from .helpers import documents, prose


def test_paragraph_order_insertion_and_deletion():
    a, b, c = (prose(i, 30) for i in range(3))
    whole = fingerprint(f"{a}\n{b}\n{c}")
    assert np.array_equal(whole, fingerprint(f"{c}\n{a}\n{b}"))
    assert np.array_equal(insert(fingerprint(f"{a}\n{b}"), fingerprint(c)), whole)
    assert np.array_equal(delete(whole, fingerprint(b)), fingerprint(f"{a}\n{c}"))
    others = [f"{a}\n{b}", f"{a} \n{b}\n{c}", f"{a}\n{a}\n{b}\n{c}", f"{a}\n{b}{c}", "", "\n"]
    assert not any(np.array_equal(whole, fingerprint(t)) for t in others)


def test_likeness_follows_the_shared_part():
    text = prose(1, 2000)
    words = text.split()
    for share in (0.25, 0.5, 0.75):
        other = " ".join(words[: int(2000 * share)] + prose(2, 2000 - int(2000 * share)).split())
        assert abs(likeness(fingerprint(text), fingerprint(other)) - share) < 0.25
    assert likeness(fingerprint(None), fingerprint("")) == 1 and likeness(fingerprint(""), fingerprint("a")) == 0


def test_columns(spark):
    texts = [None, "", "same", "same", prose(1, 50_000)]
    docs = documents(spark, texts, extra="fingerprint").selectExpr("*", "concat(text, ' end') AS later")
    rows = fingerprint_texts(docs, "text", {"later": "later"}).orderBy("doc_id").collect()
    assert [from_text(r.fingerprint).tolist() for r in rows] == [fingerprint(t).tolist() for t in texts]
    assert rows[0].fingerprint == rows[1].fingerprint and rows[4].later_likeness > 0.9 and rows[2].source == "src"
    assert fingerprint_texts(docs.limit(0), "text", {"later": "later"}).collect() == []
