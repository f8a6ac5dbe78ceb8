"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents are taken from the longest to the shortest and each goes into the
open sequence with the least room that still holds it.  Sequences with equal
room are interchangeable, so the plan needs only how many pieces there are of
each length: at most ``capacity`` numbers, whatever the size of the corpus.  A
segment tree over the room left finds the tightest sequences in logarithmic
time.  Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabwise.llm.tables import stored
from cabwise.session import read_table

CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 400_000
#: Chunks of printable ASCII and accented Latin letters, which normalization only lower-cases.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-įı-ſ]+")
#: How the vocabulary splits such a chunk: contractions, letters, single digits, other marks.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|(?:\W|_)+")


def _byte_letters() -> list[str]:
    """Letter for each byte in byte-level vocabularies: printable ones as they are, the rest from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class WordTokenizer:
    """Token ids of whole texts, from ids kept for each white-space separated chunk.

    For vocabularies that drop white space and end every word, a text's ids are
    those of its chunks in order.  The cache starts anew when it is full.
    """

    def __init__(self, vocabulary: str):
        self.full = Tokenizer.from_str(vocabulary)
        self.model = self.full.model
        self.letters = _byte_letters()
        self.chunks: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            mapped = part if part.isascii() else "".join(self.letters[b] for b in part.encode())
            found = self.parts[part] = np.array([t.id for t in self.model.tokenize(mapped)], "<u4").tobytes()
        return found

    def _chunk(self, chunk: str) -> bytes:
        if PLAIN.fullmatch(chunk) and "<|" not in chunk:
            return b"".join(map(self._part, PARTS.findall(chunk.lower())))
        return self._whole(chunk)

    def _whole(self, text: str) -> bytes:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if len(self.chunks) > CACHED_WORDS or len(self.parts) > CACHED_WORDS:
            self.chunks, self.parts = {}, {}
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # white space to str.split, but not to the vocabulary
            return self._whole(text)
        words, known = text.split(), self.chunks
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            for word in words:
                if word not in known:
                    known[word] = self._chunk(word)
            return b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary_json: str) -> WordTokenizer:
    """The tokenizer that a Python worker keeps between batches."""
    return WordTokenizer(vocabulary_json)


def vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer file, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def token_pieces(docs: DataFrame, vocabulary_json: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's tokens and an end id.

    Only documents of more than ``capacity`` ids are cut.  ``ids`` holds
    little-endian unsigned 32-bit numbers.  A null or empty text is the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<binary>")
    def pieces(texts: pa.Array) -> pa.Array:
        tokenizer = word_tokenizer(shared.value)
        rows = []
        for text in texts:
            ids = tokenizer.encode(text.as_py() or "") + end
            rows.append([ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)])
        return pa.array(rows, pa.list_(pa.binary()))

    cut = docs.select("doc_id", pieces.asNondeterministic()("text").alias("cut"))
    return cut.select("doc_id", F.posexplode("cut").alias("piece", "ids")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids",
    )


class RoomTree:
    """Segment tree over the room left in sequences; finds the least room that suffices."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)

    def change(self, room: int, by: int) -> None:
        node = self.size + room
        while node:
            self.open[node] += by
            node //= 2

    def tightest(self, length: int) -> int | None:
        node = self.size + length
        if self.open[node]:
            return length
        while node > 1:  # the nearest open subtree to the right
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node + (not self.open[2 * node])
                return node - self.size
            node //= 2
        return None


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, longest first.

    Each row ``length, first, per, sequence, offset`` holds for the pieces of
    that length numbered from ``first`` up to the next row: ``per`` of them lie
    side by side from ``offset`` in each sequence, from ``sequence`` on.
    """
    tree, rooms, places, made = RoomTree(capacity), {}, [], 0

    def keep(room: int, sequence: int, number: int) -> None:
        if room and number:
            rooms.setdefault(room, []).append((sequence, number))
            tree.change(room, 1)

    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, sequence, number = capacity, made, -(-left // (capacity // length))
                made += number
            else:
                sequence, number = rooms[room].pop()
                tree.change(room, -1)
            per = room // length
            full = min(number, left // per)
            if full:
                places.append((length, first, per, sequence, capacity - room))
                keep(room - per * length, sequence, full)
                first, left = first + full * per, left - full * per
            if full < number:
                some = left  # fewer than a sequence has room for, or none
                if some:
                    places.append((length, first, some, sequence + full, capacity - room))
                    keep(room - some * length, sequence + full, 1)
                    first, left = first + some, 0
                keep(room, sequence + full + bool(some), number - full - bool(some))
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Every sequence is filled without gaps from offset 0.  All other columns
    stay; columns named like the new ones are replaced.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_row")]
    held = stored(pieces.select(*(F.col(f"`{c}`") for c in names), F.monotonically_increasing_id().alias("_row")), "packing")
    rows = held.select("_row", F.col("length").cast("long").alias("length"), F.shiftright("_row", 33).alias("part"))
    sizes = rows.groupBy("length", "part").count()
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("count")).collect()}  # at most `capacity` rows
    places = pieces.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))

    by_part = Window.partitionBy("length").orderBy("part")
    before = sizes.select("length", "part", (F.sum("count").over(by_part) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("_row"))
    numbered = rows.withColumn("within", within).join(before, ["length", "part"])

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        table, length, number = places.value, lengths.to_numpy(), numbers.to_numpy()
        key = lambda a, b: a * (1 << 48) + b
        row = table[np.searchsorted(key(table[:, 0], table[:, 1]), key(length, number), side="right") - 1]
        at = number - row[:, 1]
        found = row[:, 3] + at // row[:, 2], row[:, 4] + at % row[:, 2] * length
        return pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in found], ["sequence_id", "offset"])

    placed = numbered.select("_row", place("length", F.col("before") + F.col("within") - 1).alias("_place"))
    return held.join(placed, "_row").select(*(F.col(f"`{c}`") for c in names), "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = token_pieces(read_table(spark, tables, "documents"), vocabulary())
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
