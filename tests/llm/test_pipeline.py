"""The corpus pipeline: every stage keeps clean documents and acts on the others."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, drop_benchmark_text, run

from cabwise.llm.packing import vocabulary

from .helpers import documents, prose
from .test_quality import noisy


def test_stages_take_effect(spark, scratch):
    """Junk, copies, a benchmark passage and a credential, all made up for the test."""
    clean = [prose(i, 60) for i in range(300)]
    item = prose(1000, 25)
    texts = clean + [noisy(i, 60) for i in range(100)] + [clean[5] + " more", clean[6], f"{prose(2000, 50)} {item}", f"{prose(2001, 50)} token = abcdef0123 end", None]
    documents(spark, texts, extra="bytes").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i in range(400)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for n, (_, stage) in enumerate(STAGES[:-1]):
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        out.write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good = set(range(300))
    assert good <= kept[0].keys() and len(kept[0].keys() & set(range(300, 400))) <= 3
    assert good <= kept[1].keys() and not {400, 401} & kept[1].keys()
    assert 402 in kept[1] and kept[1].keys() - kept[2].keys() == {402}
    assert kept[3].keys() == kept[2].keys() and kept[3][403].endswith(" [secret] end")

    rows = run(spark, scratch).collect()
    assert {r.doc_id for r in rows} == kept[3].keys()
    row = next(r for r in rows if r.doc_id == 403)
    ids = Tokenizer.from_str(vocabulary()).encode(kept[3][403], add_special_tokens=False).ids
    assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids + [1]


def test_short_benchmark_items_drop_no_documents(spark, scratch):
    eight, long = prose(1, 8), prose(2, 25)
    items = [(1, "Paris"), (2, "the answer"), (3, prose(3, 7)), (4, eight), (5, long), (6, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ["the answer is Paris", f"so {prose(3, 7)} it is", f"so {eight} it is", " ".join(long.split()[5:15]), " ".join(long.split()[5:14]), None]
    kept = drop_benchmark_text(spark, documents(spark, texts), scratch)
    assert {r.doc_id for r in kept.collect()} == {0, 1, 4, 5}
