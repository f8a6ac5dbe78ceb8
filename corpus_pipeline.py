"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before it kept, and ``sf_dir`` holds the other tables.  All but the last return
the columns of ``documents``.  ``run`` writes every stage's result to the shared
work folder and reads it again, so a lost executor never repeats earlier stages.

Rows without text count as empty texts, and columns beyond those of
``documents`` pass through unchanged in all but the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.decontamination import exact_words, find_contamination
from cabwise.llm.near_duplicates import near_duplicates
from cabwise.llm.packing import pack, token_pieces, vocabulary
from cabwise.llm.quality import fit_quality, quality_score
from cabwise.llm.secrets import redacted
from cabwise.llm.tables import stored
from cabwise.session import read_table

MIN_QUALITY = 0.3
#: Shorter benchmark items, such as a name or a number, also occur in texts that copy nothing.
MIN_COPIED_WORDS = 8


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text scores below MIN_QUALITY; labels train the classifier."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(spark, model, "text") >= MIN_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row, or a whole item of eight or nine, of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark").where(F.size(exact_words("text")) >= MIN_COPIED_WORDS)
    hits = find_contamination(docs, benchmark)
    return docs.join(hits.select("doc_id").distinct(), "doc_id", "left_anti")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay."""
    clean = docs.withColumn("text", redacted(spark, "text"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096.

    One row for each piece of a document: ``doc_id, piece, start, length, ids,
    sequence_id, offset``.
    """
    return pack(token_pieces(docs, vocabulary()))


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scans", remove_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
