"""CSV line jobs and retrieval against brute-force versions."""

from __future__ import annotations

import csv
import io
import os
import re

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cabwise.plans.csv_files import csv_short_row_audit, external_csv_table, external_rows, strict_csv_load, typed_csv_scan
from cabwise.plans.retrieval import answer, chunk_words, contexts, embed, top_k_similar


def _split(line):
    line = line[:-1] if line.endswith("\r") else line
    return next(csv.reader(io.StringIO(line))) if line else []


def test_short_row_audit_matches_python(spark, tables):
    got = {r["file_name"]: (r["expected_fields"], r["short_rows"], r["long_rows"], r["first_short_line"])
           for r in csv_short_row_audit(spark, tables).collect()}
    lines = pq.read_table(os.path.join(tables, "trip_csv_lines.parquet")).to_pandas().sort_values(["file_name", "line_no"])
    expected = {}
    for name, g in lines.groupby("file_name"):
        header = len(_split(g.line.iloc[0]))
        short = long_ = 0
        first = None
        for no, line in zip(g.line_no.iloc[1:], g.line.iloc[1:]):
            n = len(_split(line))
            if n == 0:
                continue
            if n < header:
                short += 1
                first = no if first is None else min(first, no)
            elif n > header:
                long_ += 1
        expected[name] = (header, short, long_, first)
    assert got == expected


def test_typed_scan_binds_by_header_name(spark, tables):
    rows = typed_csv_scan(spark, tables).filter(F.col("line_no") == 2).orderBy("file_name").limit(3).collect()
    lines = pq.read_table(os.path.join(tables, "trip_csv_lines.parquet")).to_pandas()
    for r in rows:
        file_lines = lines[lines.file_name == r["file_name"]].set_index("line_no").line
        header, values = _split(file_lines[1]), _split(file_lines[2])
        raw = dict(zip(header, values))
        assert r["PULocationID"] == (int(raw["PULocationID"]) if raw.get("PULocationID") else None)
        assert r["fare_amount"] == (float(raw["fare_amount"]) if raw.get("fare_amount") else None)


def test_external_rows_reject_short_and_trim_long(spark):
    header = ",".join(f"c{i}" for i in range(18))
    good = "1,2024-01-01 00:00:00,2024-01-01 00:10:00,1,1.5,1,N,1,2,1,5,0,0.5,1,0,1,8.5,2.5"
    lines = [(1, header), (2, good), (3, good + ",9,9"), (4, ",".join(good.split(",")[:14])), (5, "")]
    df = spark.createDataFrame([("yellow_tripdata_2024-01-000.csv", n, line) for n, line in lines], "file_name string, line_no bigint, line string")
    got = external_rows(df).collect()
    assert sorted(r["line_no"] for r in got) == [2, 3]
    assert all(r["congestion_surcharge"] == 2.5 for r in got)


def test_chunks_keep_every_word(spark):
    body = "  alpha beta gamma\n\ndelta epsilon  zeta eta\t"  # Unicode spaces separate words
    docs = spark.createDataFrame([(1, body), (2, "   "), (3, "one")], "doc_id bigint, body string")
    rows = chunk_words(docs, size=3).orderBy("doc_id", "chunk_no").collect()
    assert [(r["doc_id"], r["chunk_no"], r["n_words"]) for r in rows] == [(1, 0, 3), (1, 1, 3), (1, 2, 1), (3, 0, 1)]
    joined = " ".join(r["content"] for r in rows if r["doc_id"] == 1)
    assert joined == " ".join(body.split())


def test_top_k_matches_brute_force(spark):
    rnd = np.random.default_rng(3)
    chunks = [(i, i // 4, [float(x) for x in rnd.normal(size=8).astype(np.float32)]) for i in range(300)]
    chunks[10] = (10, 2, [0.0] * 8)  # a zero vector never matches
    chunks[11] = (11, 2, None)
    chunks[12] = (12, 3, list(chunks[13][2]))  # an exact mirror ties with its twin
    questions = [(q, [float(x) for x in rnd.normal(size=8).astype(np.float32)]) for q in range(20)]
    questions.append((99, [0.0] * 8))
    questions[5] = (5, list(chunks[13][2]))
    cdf = spark.createDataFrame(chunks, "vec_id bigint, doc_id bigint, embedding array<float>").repartition(5)
    qdf = spark.createDataFrame(questions, "question_id bigint, embedding array<float>")
    got = sorted((r["question_id"], r["rank"], r["vec_id"]) for r in top_k_similar(qdf, cdf, k=3, block=7).collect())
    usable = [(v, np.array(e, dtype=np.float64)) for v, _, e in chunks if e is not None and any(e)]
    expected = []
    for q, e in questions:
        qv = np.array(e, dtype=np.float64)
        if not qv.any():
            continue
        scored = sorted(((-(qv @ c) / (np.linalg.norm(qv) * np.linalg.norm(c)), v) for v, c in usable))
        expected += [(q, rank + 1, v) for rank, (_, v) in enumerate(scored[:3])]
    assert got == sorted(expected)


def test_search_runs_one_python_step_on_pairs_of_blocks(spark):
    chunks = spark.createDataFrame([(1, 1, [1.0, 0.0])], "vec_id bigint, doc_id bigint, embedding array<float>")
    questions = spark.createDataFrame([(7, [1.0, 0.0])], "question_id bigint, embedding array<float>")
    plan = top_k_similar(questions, chunks)._jdf.queryExecution().sparkPlan().toString()
    # Rows of a join that carry whole blocks fill a worker's batches; chained Python steps keep several workers for each task.
    assert len(re.findall("InArrow|InPandas|ArrowEvalPython", plan)) == 1
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_contexts_and_model_calls(spark):
    ranked = spark.createDataFrame([(1, 2, 20), (1, 1, 10)], "question_id bigint, rank int, vec_id bigint")
    chunks = spark.createDataFrame([(10, "first"), (20, "second")], "vec_id bigint, content string")
    questions = spark.createDataFrame([(1, "what?"), (2, "none?")], "question_id bigint, question string")
    ctx = contexts(ranked, chunks, questions).collect()
    assert [(r["question_id"], r["context"], r["n_chunks"]) for r in ctx] == [(1, "first\n\nsecond", 2)]

    def model(texts):
        return [t.upper() for t in texts]

    out = answer(spark.createDataFrame([(1, "hi")], "question_id bigint, prompt string"), model).collect()
    assert out[0]["answer"] == "HI"

    def embedder(texts):
        return [[float(len(t)), 1.0] for t in texts]

    vecs = embed(spark.createDataFrame([("abc",), ("de",)], "content string"), "content", embedder).collect()
    assert [list(r["embedding"]) for r in vecs] == [[3.0, 1.0], [2.0, 1.0]]


def test_undefined_scores_rank_last(spark):
    chunks = [(1, 1, [1.0, 0.0]), (2, 1, [float("nan"), 1.0]), (3, 1, [0.0, 1.0]), (4, 1, [-1.0, 0.0])]
    cdf = spark.createDataFrame(chunks, "vec_id bigint, doc_id bigint, embedding array<float>").coalesce(1)
    qdf = spark.createDataFrame([(7, [1.0, 0.0])], "question_id bigint, embedding array<float>")
    assert [r["vec_id"] for r in top_k_similar(qdf, cdf, k=3).orderBy("rank").collect()] == [1, 3, 4]
    assert [r["vec_id"] for r in top_k_similar(qdf, cdf, k=4, block=1).orderBy("rank").collect()] == [1, 3, 4, 2]


def test_strict_load_without_a_valid_file_of_a_service(spark, scratch):
    good = "1,2024-01-01 00:00:00,2024-01-01 00:10:00,1,1.5,1,N,1,2,1,5,0,0.5,1,0,1,8.5,2.5"
    lines = [("yellow_tripdata_2024-01-000.csv", 1, "header"), ("yellow_tripdata_2024-01-000.csv", 2, good),
             ("green_tripdata_2024-01-000.csv", 1, "header"), ("green_tripdata_2024-01-000.csv", 2, "cut")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/trip_csv_lines.parquet")
    rows = {r["file_name"][:5]: (r["status"], r["rows_loaded"]) for r in strict_csv_load(spark, scratch).collect()}
    assert rows == {"yello": ("loaded", 1), "green": ("failed", 0)}
    table = external_csv_table(spark, scratch, "external_test_table")
    assert external_csv_table(spark, scratch, "external_test_table").count() == table.count() == 1
