"""Document fingerprints that add up: a homomorphic hash of paragraphs.

A text's fingerprint is the sum, modulo 2^32, of one wide vector for each
paragraph.  Sums ignore order, so equal multisets of paragraphs have equal
fingerprints, and a paragraph is inserted or deleted by adding or subtracting
its vector, without the rest of the text.

A paragraph's vector has two parts.  ``EXACT`` lanes come from a
cryptographic hash of the whole paragraph and tell texts apart.  ``WORDS``
lanes count its word pairs in hashed slots with hashed signs; the inner
product of two such sums estimates how much two texts share.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT = 16
WORDS = 128
_MIX = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(text: str | None) -> np.ndarray:
    """EXACT + WORDS unsigned 32-bit sums over the paragraphs (lines) of a text.

    Null counts as the empty text, which is one empty paragraph.
    """
    paragraphs = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    digests = b"".join(hashlib.blake2b(p).digest() for p in paragraphs)
    exact = np.frombuffer(digests, "<u4").reshape(-1, EXACT).sum(axis=0, dtype=np.uint64)
    words = [p.split() for p in paragraphs]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64)
    before = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])[: len(hashes)]
    starts = np.cumsum([0] + [len(w) for w in words])[:-1]
    before[starts[starts < len(hashes)]] = 0  # pairs stay within a paragraph
    pairs = (before * _MIX + hashes) * _MIX
    signs = np.where(pairs >> np.uint64(63), 1.0, -1.0)
    counts = np.bincount((pairs >> np.uint64(40)).astype(np.int64) % WORDS, signs, WORDS).astype(np.int64)
    return np.concatenate([exact.astype("<u4"), counts.astype("<u4")])


def insert(total: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Fingerprint after adding the paragraphs of another text."""
    return total + part


def delete(total: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Fingerprint after taking the paragraphs of another text out."""
    return total - part


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common word pairs, 0 to 1; 1 for equal fingerprints."""
    if np.array_equal(a, b):
        return 1.0
    x, y = (v[EXACT:].astype("<u4").view("<i4").astype(np.float64) for v in (a, b))
    total = x @ x + y @ y
    return float(min(max(2 * (x @ y) / total, 0.0), 1.0)) if total else 0.0


def as_text(value: np.ndarray) -> str:
    return base64.b64encode(value.astype("<u4").tobytes()).decode()


def from_text(value: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(value), "<u4")


def fingerprint_texts(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint a text column and compare it with other text columns of the row.

    ``others`` maps a column to the prefix of its results.  Adds
    ``fingerprint`` and, for each other column, ``<prefix>_fingerprint``
    (base64 text) and ``<prefix>_likeness``.  Columns of those names are
    replaced; all other columns stay.
    """
    kinds = {"fingerprint": "string"}
    for prefix in others.values():
        kinds |= {f"{prefix}_fingerprint": "string", f"{prefix}_likeness": "double"}

    @F.arrow_udf(f"struct<{','.join(f'{n}:{k}' for n, k in kinds.items())}>")
    def compare(texts: pa.Array, *rest: pa.Array) -> pa.Array:
        known = lru_cache(maxsize=4)(fingerprint)  # neighbouring rows often repeat a text
        columns: list[list] = [[] for _ in range(1 + 2 * len(rest))]
        for i in range(len(texts)):
            own = known(texts[i].as_py())
            columns[0].append(as_text(own))
            for k, column in enumerate(rest):
                other = known(column[i].as_py())
                columns[1 + 2 * k].append(as_text(other))
                columns[2 + 2 * k].append(likeness(own, other))
        types = {"string": pa.string(), "double": pa.float64()}
        arrays = [pa.array(c, types[k]) for c, k in zip(columns, kinds.values())]
        return pa.StructArray.from_arrays(arrays, list(kinds))

    found = compare.asNondeterministic()(F.col(text), *(F.col(c) for c in others))
    kept = [F.col(f"`{c}`") for c in df.columns if c not in kinds]
    return df.select(*kept, found.alias("_found")).select(*kept, *(F.col(f"_found.{n}") for n in kinds))
