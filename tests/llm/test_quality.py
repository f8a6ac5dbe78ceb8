"""The classifier learns from labels and holds on documents it has not seen."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cabwise.llm.quality import fit_quality, held_out, quality_score

from .helpers import documents, prose


def noisy(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(w + draw.choice(["###", "%%%", "&&&"]) for w in prose(seed, words).split())


def test_held_out_accuracy(spark):
    texts = [noisy(i, 30 + i % 40) if i % 4 == 0 else prose(i, 30 + i % 40) for i in range(600)] + [None, "", prose(9, 50_000)]
    docs = documents(spark, texts, extra="score")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(600)] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels.where(~held_out("doc_id")))
    rows = docs.select("doc_id", held_out("doc_id"), quality_score(spark, model, "text")).collect()
    unseen = [(r.doc_id % 4 != 0) == (r[2] >= 0.5) for r in rows if r[1] and r.doc_id < 600]
    assert len(unseen) > 80 and sum(unseen) / len(unseen) > 0.95
    assert all(0 <= r[2] <= 1 for r in rows)


def test_without_documents_or_labels(spark):
    docs, none = documents(spark, ["some text", None]), spark.createDataFrame([], "doc_id long, quality int")
    scores = docs.select(quality_score(spark, fit_quality(docs, none), "text")).collect()
    assert [round(r[0], 6) for r in scores] == [0.5, 0.5]
    assert docs.limit(0).select(quality_score(spark, fit_quality(docs.limit(0), none), F.col("text"))).collect() == []
