"""Small document tables for the operators on training text."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone market quiet window garden letter music bridge winter summer paper light corner yellow engine".split()


def documents(spark, texts, extra: str = ""):
    """Rows of `documents`; with ``extra``, one more column of that name."""
    rows = [(i, t, "en", "src", None if t is None else len(t)) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    return frame.selectExpr("*", f"'mine' AS `{extra}`") if extra else frame


def prose(seed: int, words: int) -> str:
    """Invented text of random words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(f"{draw.choice(WORDS)}{draw.randrange(200)}" for _ in range(words))
