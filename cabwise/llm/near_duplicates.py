"""Near-duplicate documents by HyperMinHash signatures, confirmed on whole texts.

A signature has one register for each of ``REGISTERS`` hash functions: the
number of leading zeros of the smallest hash and the ten bits after them.
Bands of registers bring likely partners together.  Candidates that share a
band are gathered in work units of bounded size.  There the registers estimate
each pair's similarity, corrected for registers that agree by chance, and the
likely pairs are confirmed on their full shingle sets.  Within a unit only
links that join two groups are kept, so large groups yield few rows and lose
no member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.components import connected
from cabwise.llm.tables import stored
from cabwise.session import read_table

BANDS = 40
ROWS = 6
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: Shingles in one work unit, about the texts of two thousand documents.
UNIT = 1_000_000
#: Standard errors by which an estimate may miss the wanted similarity before a pair is left out.
MARGIN = 5.5

_ODD = np.random.default_rng(5).integers(1 << 20, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """White-space separated words of a text, A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; fewer words make one run."""
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = hashes[: len(words) - size + 1].copy()
    for i in range(1, size):
        total = total * _MIX + hashes[i : len(words) - size + 1 + i]
    total ^= total >> np.uint64(29)
    return np.unique(total * _MIX)


def registers(found: np.ndarray) -> np.ndarray:
    """Compressed minimum of each hash function over a non-empty shingle set."""
    seeds = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, np.uint32(0xFFFFFFFF))
    for start in range(0, len(seeds), 1024):
        np.minimum(least, (seeds[start : start + 1024, None] * _ODD).min(axis=0), out=least)
    bits = (least.astype(np.float64) + 1).view(np.uint64) >> np.uint64(52 - MANTISSA)
    exponent, mantissa = bits >> np.uint64(MANTISSA), bits & np.uint64((1 << MANTISSA) - 1)
    zeros = np.uint64(1023 + 32) - exponent
    return (zeros << np.uint64(MANTISSA) | mantissa).astype(np.uint16)


def bands(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of registers."""
    rows = signature.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        key = (key ^ rows[:, i]) * _MIX
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def similarity(equal: np.ndarray) -> np.ndarray:
    """Jaccard estimate from the share of equal registers.

    Two unrelated minima agree when both fall into one cell of the compressed
    scale, about once in ``2 ** MANTISSA`` times 1.4; the share is corrected for it.
    """
    chance = 1 / (1.4 * (1 << MANTISSA))
    return (equal - chance) / (1 - chance)


def unit_links(ids: list, texts: list, groups: list, sides: list, size: int, percent: int) -> list[tuple]:
    """Links that join the documents of one work unit: confirmed pairs between groups not yet joined.

    Pairs are compared within a group and, where a group is cut into blocks,
    between its two sides.
    """
    sets = [shingles(words_of(t), size) for t in texts]
    signatures = np.array([registers(s) for s in sets]).reshape(len(sets), REGISTERS)
    near = percent / 100
    least = near - MARGIN * (near * (1 - near) / REGISTERS) ** 0.5
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    members: dict = {}
    for i in range(len(ids)):
        members.setdefault(groups[i], []).append(i)
    links = []
    for rows in members.values():
        rows = np.array(rows)
        sizes, side = np.array([len(sets[i]) for i in rows]), np.array([sides[i] for i in rows])
        two_sided = len(set(side.tolist())) > 1
        for at in range(1, len(rows)):
            fits = np.minimum(sizes[:at], sizes[at]) * 100 >= percent * np.maximum(sizes[:at], sizes[at])
            if two_sided:
                fits &= side[:at] != side[at]
            others = np.flatnonzero(fits)
            estimate = similarity((signatures[rows[others]] == signatures[rows[at]]).mean(axis=1))
            order = np.argsort(-estimate, kind="stable")
            for k in order[: int((estimate >= least).sum())]:
                a, b = int(rows[others[k]]), int(rows[at])
                if root(a) == root(b):
                    continue
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    parent[root(a)] = root(b)
                    links.append((ids[a], ids[b]))
    return links


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` of their union; ``component_id`` is the smallest doc_id
    reachable over links, and ``kept`` marks that document.  Null and empty
    texts have no shingles and no links.  Rows without doc_id are kept and
    linked with nothing.
    """
    spark = docs.sparkSession

    @F.arrow_udf("struct<n_shingles:long,words:binary,bands:array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        counts, whole, keys = [], [], []
        for text in texts:
            words = words_of(text.as_py())
            found = shingles(words, size)
            counts.append(len(found))
            whole.append(xxhash.xxh3_128_digest(b" ".join(words)))
            keys.append(bands(registers(found)) if len(found) else None)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(whole, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["n_shingles", "words", "bands"],
        )

    sketches = stored(
        docs.select("doc_id", sketch.asNondeterministic()("text").alias("s")).select("doc_id", "s.*"), "near_duplicates"
    )
    linked = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal word sequences are one class; its smallest id stands for all copies.
    firsts = linked.groupBy("words").agg(F.min("doc_id").alias("first"))
    classes = linked.join(firsts, (linked.words == firsts.words) & (linked.doc_id == firsts["first"])).select(
        "first", "n_shingles", F.explode("bands").alias("band")
    )
    heads = classes.groupBy("band").agg(F.min("first").alias("a"), F.max("first").alias("z")).where("a < z").select("band", "a")
    shared = classes.join(heads, "band").select("a", F.col("first").alias("b"))
    groups = connected(shared)

    # Groups share work units; a group beyond one unit is cut into blocks that meet in pairs.
    sizes = linked.select("doc_id", "n_shingles").dropDuplicates(["doc_id"])
    members = groups.join(sizes, groups.id == sizes.doc_id).select("id", "component", "n_shingles").checkpoint()
    totals = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / UNIT).alias("blocks"))
    units = int(members.agg(F.coalesce(F.ceil(F.sum("n_shingles") / UNIT), F.lit(0))).first()[0]) + 1
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.struct(
        F.least(block, k).alias("i"), F.greatest(block, k).alias("j"), (block > k).cast("int").alias("side")
    ))
    work = members.join(totals, "component").select(
        "id", "component",
        F.explode(F.when(F.col("blocks") > 1, meets).otherwise(F.array(F.struct(
            F.pmod(F.xxhash64("component"), F.lit(units)).alias("i"), F.lit(-1).cast("long").alias("j"), F.lit(0).alias("side")
        )))).alias("u"),
        F.when(F.col("blocks") > 1, F.col("component")).alias("own"),
    )
    texts = docs.select("doc_id", "text").join(work, docs.doc_id == work.id).select("id", "text", "component", "u.*", "own")

    def link(table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_pylist() for c in ("id", "text", "component", "side")]
        found = unit_links(*columns, size, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    links = texts.groupBy("own", "i", "j").applyInArrow(link, "a long, b long")
    components = connected(links)
    named = firsts.join(components, F.col("first") == F.col("id"), "left").select(
        "words", F.coalesce("component", "first").alias("class")
    )
    return sketches.join(named, (sketches.words == named.words) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles."""
    return near_duplicates(read_table(spark, tables, "documents"), size=4)
