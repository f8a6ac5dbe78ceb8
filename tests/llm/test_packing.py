"""Packing places every token once, without gaps, in about as few sequences as can be."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabwise.llm.packing import WordTokenizer, best_fit, pack, token_pieces, vocabulary

from .helpers import documents, prose


def one_by_one(lengths: list[int], capacity: int) -> int:
    """Sequences that plain best-fit decreasing needs."""
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else capacity) - length)
    return len(room)


@pytest.mark.parametrize("seed", range(12))
def test_plan_equals_best_fit_document_by_document(seed):
    draw = random.Random(seed)
    capacity = draw.choice([7, 32, 100])
    lengths = [draw.randint(1, draw.choice([capacity, capacity // 2 + 1, 5])) for _ in range(draw.randint(1, 400))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    places, used = best_fit(counts, capacity), {}
    for i, (length, first, per, sequence, offset) in enumerate(places):
        after = places[i + 1][1] if i + 1 < len(places) and places[i + 1][0] == length else counts[length]
        for at in range(after - first):
            used.setdefault(sequence + at // per, []).append((offset + at % per * length, length))
    assert sum(map(len, used.values())) == len(lengths) and len(used) == one_by_one(lengths, capacity)
    for spans in used.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity


def test_token_ids_equal_the_whole_text(spark):
    """Texts made up to cross every special case of splitting and normalization."""
    texts = [
        "It's 12 o'clock,  don't!! '''s _under_ ÀÉ ſtraße İstanbul ΑΣ Σ", "é café x́́ Å",
        "tab\tnew\nline\x0b\x1c\x85 wide", "a<|endoftext|>b <|startoftext|>", "数学 123 ½ ² \U0001f600\U0001f600 ok", "…'ll—we've ÷×", "",
    ]
    full, fast = Tokenizer.from_str(vocabulary()), WordTokenizer(vocabulary())
    for text in texts + [prose(3, 500)]:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids


def test_round_trip_with_odd_rows(spark):
    texts = [None, "", prose(1, 3000), prose(1, 3000), "one"] + [prose(i, i % 40) for i in range(60)]
    docs = documents(spark, texts, extra="sequence_id")
    rows = pack(token_pieces(docs, vocabulary(), capacity=256), capacity=256).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        assert len(r.ids) == 4 * r.length
    for spans in sequences.values():
        ends = [0] + list(np.cumsum([n for _, n in sorted(spans)]))
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 256
    full = Tokenizer.from_str(vocabulary())
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(p for _, p in sorted(pieces[i])), "<u4").tolist()
        assert ids == full.encode(text or "", add_special_tokens=False).ids + [1]


def test_empty_table(spark):
    assert pack(token_pieces(documents(spark, []), vocabulary())).collect() == []
