"""Secret scans: known credential forms and strings that tokenize badly.

A byte-pair vocabulary spends one token on three or four characters of
ordinary words, but almost one on each character of a random string.  Long
runs with few characters for each token are therefore likely keys, unless they
are digests of a standard length, UUIDs or plain numbers.  The words of a path
would hide a key in it, so the parts of a run are also looked at by themselves.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession, DataFrame
from pyspark.sql import functions as F

from cabwise.session import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
#: Parts of a run between its separators; a UUID is one part.
PART = re.compile(rf"{UUID.pattern}(?![A-Za-z0-9])|[A-Za-z0-9]+")
KEYWORDS = ("passw", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")
CHARS_PER_TOKEN = 2.0
CORE = 8
#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPANS = "array<struct<kind:string,start:int,end:int>>"


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """Encoding of a vocabulary file's content (a base64 token and its rank on each line)."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def few_characters(run: str, words: tiktoken.Encoding) -> bool:
    """Whether a run has few characters for each token and is no digest, UUID or number."""
    if DIGEST.fullmatch(run) or UUID.fullmatch(run) or not re.search("[A-Za-z]", run):
        return False
    run = run.lower() if run.isupper() and run.isalpha() else run  # shouted words
    return len(run) / len(words.encode_ordinary(run)) < CHARS_PER_TOKEN


def looks_random(run: str, words: tiktoken.Encoding) -> bool:
    """Whether a run is long enough for a key and has few characters for each token.

    So must one of its parts of CORE characters or more: versions, book numbers and
    moves of a game are made of short parts alone.
    """
    plain = run.strip("=-_/+")
    if len(plain) < 20 or not few_characters(plain, words):
        return False
    return any(len(part) >= CORE and few_characters(part, words) for part in PART.findall(plain))


def random_parts(text: str, parts: list[tuple[int, int]], words: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Spans of a run's parts that look random.

    Keys may hold separators themselves, so neighbouring parts with few
    characters for each token count as one.
    """
    joined: list[tuple[int, int]] = []
    for start, end in parts:
        if few_characters(text[start:end], words):
            follows = joined and joined[-1][1] == start - 1
            joined.append((joined.pop()[0] if follows else start, end))
    return [(a, b) for a, b in joined if looks_random(text[a:b], words)]


def find_secrets(text: str | None, words: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets of a text, by start and then kind.

    Offsets count characters; the end is exclusive.  Random strings that touch a
    span of another kind are part of it and not listed again.
    """
    text = text or ""
    spans = []
    if ("=" in text or ":" in text) and any(k in text.lower() for k in KEYWORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    runs = [m.span() for m in LONG.finditer(text)]
    for start, end in runs:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text, start, end) if m.end() - m.start() >= 20]
        spans += [("hex", *m.span()) for m in HEX.finditer(text, start, end) if m.end() - m.start() >= 24]
    starts, reach = [], []  # of the known spans, and how far those up to each one reach
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        starts.append(start)
        reach.append(max(end, reach[-1] if reach else 0))

    def apart(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        inside_word = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
        return not inside_word and not (before and reach[before - 1] > start)

    for start, end in runs:
        if apart(start, end) and looks_random(text[start:end], words):
            spans.append(("random", start, end))
        else:
            parts = [m.span() for m in PART.finditer(text, start, end) if apart(*m.span())]
            spans += [("random", *s) for s in random_parts(text, parts, words)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str | None:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    if not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def vocabulary(spark: SparkSession, path: str | None = None) -> bytes:
    """Content of a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def secret_spans(spark: SparkSession, text: Column | str, vocabulary_path: str | None = None) -> Column:
    """Array of ``kind, start, end`` for each text; empty without secrets and for null."""
    ranks = spark.sparkContext.broadcast(vocabulary(spark, vocabulary_path))

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        words = encoding(ranks.value)
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py(), words)] for t in texts]
        return pa.array(rows, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})))

    return scan.asNondeterministic()(text)


def redacted(spark: SparkSession, text: Column | str, vocabulary_path: str | None = None) -> Column:
    """Each text without its secrets; null stays null."""
    ranks = spark.sparkContext.broadcast(vocabulary(spark, vocabulary_path))

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        words = encoding(ranks.value)
        values = (t.as_py() for t in texts)
        return pa.array([redact(t, find_secrets(t, words)) for t in values], pa.string())

    return clean.asNondeterministic()(text)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those spans, and all spans."""
    found = read_table(spark, tables, "documents").select("doc_id", secret_spans(spark, "text").alias("found"))
    label = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.transform(F.filter("found", lambda s: s["kind"] != "random"), label)
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.transform("found", label), ",").alias("spans"),
    )
