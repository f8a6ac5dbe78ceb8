"""Retrieval over release notes: chunking, embedding, top-k search, contexts, answers.

Models are supplied by the caller as plain Python functions over batches
(list of texts in, list of vectors or answers out); they run inside
Arrow-batched tasks, never on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.operators.ranking import top_per_group
from cabwise.session import read_table

EmbedFn = Callable[[list[str]], list[list[float]]]
ChatFn = Callable[[list[str]], list[str]]

# Maximal runs of non-white-space; (?U) makes \s match all Unicode white space.
_WORD_GAP = r"(?U)\s+"


def chunk_words(docs: DataFrame, text_col: str = "body", size: int = 200) -> DataFrame:
    """Split each document into chunks of `size` words: doc_id, chunk_no, content, n_words."""
    words = F.filter(F.split(F.col(text_col), _WORD_GAP), lambda w: w != F.lit(""))
    with_words = docs.select("doc_id", words.alias("__w"))
    n_chunks = F.ceil(F.size("__w") / F.lit(size)).cast("int")
    starts = with_words.select(
        "doc_id", "__w", F.posexplode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_no", "__k")
    ).filter(F.size("__w") > 0)
    piece = F.slice("__w", F.col("__k") * F.lit(size) + F.lit(1), F.lit(size))
    return starts.select(
        "doc_id",
        F.col("chunk_no").cast("int").alias("chunk_no"),
        F.array_join(piece, " ").alias("content"),
        F.size(piece).alias("n_words"),
    )


def release_note_chunks(spark: SparkSession, tables: str, size: int = 200) -> DataFrame:
    """Word-window chunks of every release note."""
    return chunk_words(read_table(spark, tables, "kb_documents"), "body", size)


def embed(df: DataFrame, text_col: str, model: EmbedFn, out_col: str = "embedding", batch: int = 256) -> DataFrame:
    """Add `out_col` = model(text) as array<float>, calling the model per Arrow batch."""

    @F.pandas_udf("array<float>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = texts.fillna("").tolist()
            vectors: list = []
            for i in range(0, len(values), batch):
                vectors.extend(model(values[i:i + batch]))
            yield pd.Series([np.asarray(v, dtype=np.float32) for v in vectors])

    return df.withColumn(out_col, run(F.col(text_col)))


def replace_store(chunks: DataFrame, model: EmbedFn, path: str) -> DataFrame:
    """Embed every chunk and replace the embedding store at `path`."""
    spark = chunks.sparkSession
    stored = embed(chunks, "content", model).withColumn(
        "vec_id", F.xxhash64("doc_id", "chunk_no")
    )
    stored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _usable(vec) -> F.Column:
    return vec.isNotNull() & F.exists(vec, lambda x: x != F.lit(0.0))


def _blocks(rows: DataFrame, ids: list[str], name: str, size: int) -> tuple[DataFrame, int]:
    """Rows with usable vectors, dealt by hash into blocks of about `size`, and the number of blocks."""
    n = max(1, -(-rows.count() // size))
    usable = rows.filter(_usable(F.col("embedding"))).select(*ids, "embedding")
    return usable.withColumn(name, F.pmod(F.xxhash64(*ids, "embedding"), F.lit(n)).cast("int")), n


def top_k_similar(questions: DataFrame, chunks: DataFrame, k: int = 3, block: int = 16384) -> DataFrame:
    """Exact top-k chunks per question by cosine similarity.

    Questions and chunks are dealt into blocks of about `block` rows.  Every
    question block meets every chunk block in a group of its own, which keeps
    the k best of each question (ties to the smaller vec_id), so no (question,
    chunk) pair is ever a row and a task's memory depends on `block` alone.
    Undefined scores rank last.
    """
    q_rows, q_blocks = _blocks(questions, ["question_id"], "q_block", block)
    c_rows, c_blocks = _blocks(chunks, ["vec_id", "doc_id"], "c_block", block)
    q_rows = q_rows.withColumn("c_block", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))))
    c_rows = c_rows.withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
    schema = pa.schema([("question_id", pa.int64()), ("vec_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.float64())])

    # Nested, so that it is sent along: workers need not have this library.
    def unit_vectors(rows: pa.Table) -> np.ndarray:
        vectors = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        vectors = vectors.reshape(rows.num_rows, -1)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        return vectors

    def best(asked: pa.Table, stored: pa.Table) -> pa.Table:
        if not asked.num_rows or not stored.num_rows:
            return schema.empty_table()
        stored = stored.sort_by("vec_id")  # the first of equal scores is then the smallest vec_id
        by_dimension = unit_vectors(stored).T
        undefined, taken = -2.0, -3.0  # below every cosine
        found = []
        for start in range(0, asked.num_rows, 32):
            scores = unit_vectors(asked.slice(start, 32)) @ by_dimension
            scores[np.isnan(scores)] = undefined
            row = np.arange(len(scores))
            for _ in range(min(k, stored.num_rows)):
                column = scores.argmax(axis=1)
                found.append((start + row, column, scores[row, column]))
                scores[row, column] = taken
        row, column, score = map(np.concatenate, zip(*found))
        score[score == undefined] = np.nan
        return pa.Table.from_arrays(
            [asked["question_id"].take(row), stored["vec_id"].take(column), stored["doc_id"].take(column), pa.array(score)], schema=schema
        )

    keys = ["q_block", "c_block"]
    results = q_rows.groupBy(*keys).cogroup(c_rows.groupBy(*keys)).applyInArrow(
        best, "question_id bigint, vec_id bigint, doc_id bigint, score double"
    )
    order = [F.isnan("score").asc(), F.col("score").desc(), F.col("vec_id").asc()]
    ranked = top_per_group(results, ["question_id"], order, k, rank_col="rank")
    return ranked.select("question_id", F.col("rank").cast("int").alias("rank"), "vec_id", "doc_id", "score")


def similar_chunks_topk(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """For each question, the k stored chunks most similar to it."""
    return top_k_similar(read_table(spark, tables, "kb_questions"), read_table(spark, tables, "kb_chunks"), k)


def search_quality(judgements: DataFrame, ranked: DataFrame, questions: DataFrame) -> DataFrame:
    """How much of what readers call relevant the search finds, for each question with a relevant note.

    A note counts as found if any of its chunks is ranked.  One verdict that a
    note is relevant is enough, whatever other readers say.
    """
    relevant = judgements.where("relevant").select("question_id", "doc_id").distinct()
    relevant = relevant.join(questions.select("question_id"), "question_id", "left_semi")
    best = ranked.groupBy("question_id", "doc_id").agg(F.min("rank").alias("rank"))
    found = relevant.join(best, ["question_id", "doc_id"], "left").groupBy("question_id").agg(
        F.count(F.lit(1)).alias("relevant"), F.count("rank").alias("found"), F.min("rank").alias("first_rank")
    )
    return found.select("question_id", "relevant", "found", (F.col("found") / F.col("relevant")).alias("recall"), "first_rank")


def retrieval_quality(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Recall and first hit of the k most similar chunks, by readers' judgements."""
    ranked = similar_chunks_topk(spark, tables, k)
    return search_quality(read_table(spark, tables, "kb_judgements"), ranked, read_table(spark, tables, "kb_questions"))


def contexts(ranked: DataFrame, chunks: DataFrame, questions: DataFrame, separator: str = "\n\n") -> DataFrame:
    """Each question's ranked chunk texts joined in rank order."""
    texts = ranked.join(chunks.select("vec_id", "content"), "vec_id")
    grouped = texts.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "content"))).alias("__parts")
    )
    joined = grouped.join(questions.select("question_id", "question"), "question_id")
    return joined.select(
        "question_id",
        "question",
        F.array_join(F.transform("__parts", lambda p: p["content"]), separator).alias("context"),
        F.size("__parts").cast("int").alias("n_chunks"),
    )


def question_contexts(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Retrieval context of every question that has ranked chunks."""
    questions = read_table(spark, tables, "kb_questions")
    chunks = read_table(spark, tables, "kb_chunks")
    return contexts(top_k_similar(questions, chunks, k), chunks, questions)


SYSTEM_PROMPT = "Answer the question about the release notes. Use the context when it is given."


def prompts(question_contexts_df: DataFrame, questions: DataFrame) -> DataFrame:
    """Two prompts per question: without and with its retrieved context."""
    bare = questions.select(
        "question_id", F.lit("without_context").alias("mode"),
        F.concat(F.lit(SYSTEM_PROMPT + "\n\nQuestion: "), F.col("question")).alias("prompt"),
    )
    grounded = question_contexts_df.select(
        "question_id", F.lit("with_context").alias("mode"),
        F.concat(F.lit(SYSTEM_PROMPT + "\n\nContext:\n"), F.col("context"), F.lit("\n\nQuestion: "), F.col("question")).alias("prompt"),
    )
    return bare.unionByName(grounded)


def answer(prompts_df: DataFrame, model: ChatFn, batch: int = 32) -> DataFrame:
    """Call the chat model on prompts in batches inside tasks; adds `answer`."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prompts_df.schema.fields) + ", answer string"
    names = [*prompts_df.columns, "answer"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(0, rows.num_rows, batch):
                asked = rows.slice(i, batch)
                replies = model(asked.column("prompt").to_pylist())
                yield pa.RecordBatch.from_arrays([*asked.columns, pa.array(replies, pa.string())], names)

    return prompts_df.mapInArrow(run, schema)


# Reference SQL (DuckDB) for the deterministic retrieval queries.


SIMILAR_CHUNKS_TOPK_SQL = """
WITH c AS (SELECT vec_id, doc_id, embedding FROM kb_chunks
           WHERE embedding IS NOT NULL AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
q AS (SELECT question_id, embedding FROM kb_questions
      WHERE embedding IS NOT NULL AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
s AS (
  SELECT q.question_id, c.vec_id, c.doc_id,
         list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(c.embedding AS DOUBLE[])) AS score
  FROM q, c
)
SELECT question_id, CAST(rank AS INTEGER) AS rank, vec_id, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, vec_id ASC) AS rank FROM s
) r WHERE rank <= 3
"""

QUESTION_CONTEXTS_SQL = f"""
WITH t AS ({SIMILAR_CHUNKS_TOPK_SQL})
SELECT t.question_id, q.question, string_agg(c.content, chr(10) || chr(10) ORDER BY t.rank) AS context,
       CAST(COUNT(*) AS INTEGER) AS n_chunks
FROM t JOIN kb_chunks c USING (vec_id) JOIN kb_questions q USING (question_id)
GROUP BY t.question_id, q.question
"""

RETRIEVAL_QUALITY_SQL = f"""
WITH relevant AS (
  SELECT DISTINCT question_id, doc_id FROM kb_judgements
  WHERE relevant AND question_id IN (SELECT question_id FROM kb_questions)
), best AS (
  SELECT question_id, doc_id, min(rank) AS rank FROM ({SIMILAR_CHUNKS_TOPK_SQL}) r GROUP BY ALL
)
SELECT question_id, count(*) AS relevant, count(rank) AS found, count(rank) / count(*) AS recall, min(rank) AS first_rank
FROM relevant LEFT JOIN best USING (question_id, doc_id) GROUP BY question_id
"""
