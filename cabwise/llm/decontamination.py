"""Benchmark decontamination by winnowed word fingerprints.

Of every ``KEEP`` neighbouring hashes of ``GRAM`` words only the smallest is
kept, for documents and benchmark items alike.  Two texts that share ``SPAN``
words in a row then share a kept hash, so joining these few hashes finds every
such pair.  Each hit is extended along both texts to the windows of an item
that really occur in the document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.session import read_table

SPAN = 10
GRAM = 5
KEEP = SPAN - GRAM + 1
#: Everything but digits, a-z and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-/:-`{-\x7F]+"


def split_words(lowered: Column) -> Column:
    """Words of a lower-case text; empty for null."""
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def exact_words(text: Column | str) -> Column:
    """Words with only A-Z lower-cased, as they are compared in the end."""
    return split_words(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def rough_words(text: Column | str) -> Column:
    """Words for fingerprints, quicker to find: texts with equal exact words have equal rough words.

    ``lower`` writes the Greek sigma by its neighbours, so both small forms count as one.
    """
    return split_words(F.replace(F.lower(text), F.lit("\u03c2"), F.lit("\u03c3")))


def _grams(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
    rest = lambda i: (F.get(F.col(words), i + k) for k in range(1, size))
    return F.transform(starts, lambda w, i: F.xxhash64(F.lit(size), w, *rest(i)))


def _winnowed(hashes: str) -> Column:
    """The smallest of every KEEP neighbouring hashes, each once."""
    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (KEEP - 1), F.lit(0)))
    rest = lambda i: (F.get(F.col(hashes), i + k) for k in range(1, KEEP))
    return F.array_distinct(F.transform(starts, lambda h, i: F.least(h, *rest(i))))


def fingerprints(texts: DataFrame, text: str, keys: list[str], short: list[int], whole: bool = False) -> DataFrame:
    """``keys, print``: kept hashes of each text.

    Items with fewer than SPAN words are one window each.  Their lengths are
    given in ``short``, and all runs of those lengths are added; with ``whole``,
    as for the items themselves, only a run that is the whole text.
    """
    words = texts.select(*keys, rough_words(text).alias("_words"))
    hashes = words.select(*keys, "_words", _grams("_words", GRAM).alias("_grams"))
    runs = lambda n: F.when(F.lit(not whole) | (F.size("_words") == n), _grams("_words", n)).otherwise(F.array().cast("array<bigint>"))
    kept = F.concat(_winnowed("_grams"), *(F.array_distinct(runs(n)) for n in short))
    return hashes.select(*keys, F.explode(kept).alias("print"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, end``: every benchmark window that occurs in a document.

    ``start`` and ``end`` (exclusive) count the document's words.  A window is
    SPAN words of an item in a row, or a whole shorter item; items without
    words have none.  Rows without doc_id are left out.
    """
    items = benchmark.select("item_id", F.col("text").alias("_text")).distinct()
    items = items.withColumn("_key", F.xxhash64(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "_text"))
    item_words = items.select("_key", "item_id", exact_words("_text").alias("item_words"))
    short = [r[0] for r in item_words.select(F.size("item_words").alias("n")).where(f"n BETWEEN 1 AND {SPAN - 1}").distinct().collect()]

    of_items = fingerprints(items, "_text", ["_key"], short, whole=True)
    of_docs = fingerprints(docs.where("doc_id IS NOT NULL"), "text", ["doc_id"], short)
    pairs = of_docs.join(of_items, "print").select("doc_id", "_key").distinct()

    both = (
        docs.select("doc_id", "text").join(pairs, "doc_id").join(item_words, "_key")
        .select("doc_id", "item_id", "item_words", exact_words("text").alias("doc_words"))
        .withColumn("size", F.least(F.size("item_words"), F.lit(SPAN)))
    )
    # Word runs that agree give the shifts between the two texts.  Every window holds one of the item's
    # runs that start KEEP words apart.
    anchor = F.least("size", F.lit(GRAM))
    run = lambda words, at: F.slice(words, at + 1, anchor)
    shifts = F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(0), F.size("item_words") - anchor, F.lit(KEEP)),
        lambda q: F.transform(
            F.filter(
                F.sequence(F.lit(0), F.greatest(F.size("doc_words") - anchor, F.lit(0))),
                lambda p: (F.get("doc_words", p) == F.get("item_words", q)) & (run("doc_words", p) == run("item_words", q)),
            ),
            lambda p: p - q,
        ),
    )))
    shifted = both.select("*", F.explode(shifts).alias("shift"))
    window = lambda words, at: F.slice(words, at + 1, F.col("size"))
    starts = F.filter(
        F.sequence(F.lit(0), F.size("item_words") - F.col("size")),
        lambda s: (s + F.col("shift") >= 0)
        & (window("doc_words", F.greatest(s + F.col("shift"), F.lit(0))) == window("item_words", s)),
    )
    return shifted.select("doc_id", "item_id", "size", "shift", F.explode(starts).alias("s")).select(
        "doc_id", "item_id", (F.col("s") + F.col("shift")).alias("start"), (F.col("s") + F.col("shift") + F.col("size")).alias("end")
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids, contaminated`` of every document.

    ``n_hit`` counts the words inside any window; ``item_ids`` lists the items
    found, as sorted strings.  Null texts have no words.
    """
    hits = find_contamination(docs, benchmark)
    words = hits.select("doc_id", F.explode(F.sequence("start", F.col("end") - 1)).alias("word")).distinct()
    found = words.groupBy("doc_id").agg(F.count("*").alias("n_hit")).join(
        hits.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")), "doc_id"
    )
    counted = docs.select("doc_id", F.size(rough_words("text")).cast("long").alias("n_words"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark text in every document, with a digest of the items found."""
    report = contamination_report(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
