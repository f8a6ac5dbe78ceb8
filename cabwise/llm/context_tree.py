"""Language-model scores by context-tree weighting over bytes.

Every byte is eight binary decisions, each made in the context of up to
``DEPTH`` bytes before it.  At each node of the context tree a
Krichevsky-Trofimov estimate of the decision is weighed against the estimates of
longer contexts, by how well either would have coded the training texts.

The work grows with the texts in three steps.  Texts are dealt into bundles of
bounded size, and each bundle asks for its distinct byte sequences and words.
Their training counts are added up, and the tree turns the counts into
probabilities, one part of the contexts at a time: a task holds the distinct
sequences after one pair of bytes.  The answers go back to the bundles that
asked, which add them up for each text.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.tables import stored
from cabwise.session import read_table

DEPTH = 5
BUNDLE = 80 << 20
#: Positions and texts looked at together; they bound the memory of a task.
PART = 1 << 20
TEXTS = 500
#: Ends a text; no UTF-8 text holds this byte.
END = b"\xff"
#: Keys below 0 are words, from 0 byte sequences; this one stands for the end of a text.
END_KEY = -1
TABLE = 1 << 16
HALF = np.log(0.5)
_ODD = np.concatenate([[0.0], np.cumsum(np.log(np.arange(TABLE) + 0.5))])
_ALL = np.concatenate([[0.0], np.cumsum(np.log(np.arange(TABLE) + 1.0))])


def _log_product(count: np.ndarray, first: float, table: np.ndarray) -> np.ndarray:
    """log of ``first * (first + 1) * ...`` with ``count`` factors; by Stirling's series beyond the table."""
    x = count + first
    large = (x - 0.5) * np.log(x) - x + 1 / (12 * x) - 1 / (360 * x**3) + (np.log(2 * np.pi) / 2 if first == 1 else np.log(2) / 2)
    return np.where(count < TABLE, table[np.minimum(count, TABLE).astype(np.int64)], large)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _log_product(zeros, 0.5, _ODD) + _log_product(ones, 0.5, _ODD) - _log_product(zeros + ones, 1.0, _ALL)


def byte_keys(data: np.ndarray, depth: int) -> np.ndarray:
    """Key of each byte after the first ``depth``: the bytes before it, latest first, then itself."""
    size = len(data) - depth
    key = data[depth - 1 : depth - 1 + size].astype(np.int64)
    for back in [*range(2, depth + 1), 0]:
        key = key << 8 | data[depth - back : depth - back + size]
    return key


def joined(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts with end marks between them, and where each starts and ends (its end mark included)."""
    data = np.frombuffer((END * depth).join([b"", *texts, b""]), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = depth + np.cumsum(sizes + depth) - sizes - depth
    return data, starts, starts + sizes + 1


def word_keys(words: Iterable[bytes], count: int) -> np.ndarray:
    """62 bits of each word's hash, below ``END_KEY``."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, count)
    return END_KEY - 1 - (hashes >> np.uint64(2)).astype(np.int64)


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, count = key[order], count[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return key[first], np.add.reduceat(count, first) if len(first) else count


class Counts:
    """Training counts by key; keys of other texts are kept with a count of 0."""

    def __init__(self) -> None:
        self.keys, self.counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.words: Counter = Counter()

    def add(self, texts: list[bytes], learn: bool, depth: int) -> None:
        data, _, ends = joined(texts, depth)
        real = np.ones(len(data), bool)  # all but the end marks behind the first
        for back in range(depth - 1):
            real[ends + back] = False
        for start in range(depth, len(data), PART):
            keys = byte_keys(data[start - depth : start + PART], depth)[real[start : start + PART]]
            self._hold(*np.unique(keys, return_counts=True), learn)
        words: Counter = Counter()
        for text in texts:
            words.update(text.split())
        self.words.update(words if learn else dict.fromkeys(words, 0))
        self._hold(np.array([END_KEY]), np.array([len(texts)]), learn)
        if len(self.words) > PART // 4:
            self._hold_words()

    def _hold(self, keys: np.ndarray, counts: np.ndarray, learn: bool) -> None:
        self.keys.append(keys)
        self.counts.append(counts * learn)
        if sum(map(len, self.keys[1:])) > max(len(self.keys[0]), PART):
            self._merge()

    def _hold_words(self) -> None:
        counts = np.fromiter(self.words.values(), np.int64, len(self.words))
        self._hold(word_keys(self.words, len(counts)), counts, True)
        self.words = Counter()

    def _merge(self) -> None:
        keys, counts = summed(self.keys, self.counts)
        self.keys, self.counts = [keys], [counts]

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys, sorted, and their counts."""
        self._hold_words()
        self._merge()
        return self.keys[0], self.counts[0]


def count_keys(bundles: DataFrame, depth: int) -> DataFrame:
    """``bundle, key, n``: the distinct keys of each bundle of texts with their training counts.

    Every partition of ``bundles`` (``bundle, learn, text``) holds one bundle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, number = Counts(), None
        for batch in batches:
            if not len(batch):
                continue
            number = batch.column(0)[0].as_py()
            for learn in (False, True):
                texts = batch.column(2).filter(pa.compute.equal(batch.column(1), learn))
                for i in range(0, len(texts), TEXTS):
                    found.add([t.lower() for t in texts[i : i + TEXTS].to_pylist()], learn, depth)
        if number is not None:
            keys, counts = found.total()
            for i in range(0, len(keys), PART):
                part = slice(i, i + PART)
                columns = [np.full(len(keys[part]), number, np.int32), keys[part], counts[part]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bundle", "key", "n"])

    return bundles.select("bundle", "learn", "text").mapInArrow(count, "bundle int, key long, n long")


def weigh(keys: np.ndarray, counts: np.ndarray, depth: int):
    """Weigh contexts of 2 to ``depth`` bytes for sorted keys that hold whole subtrees.

    Gives for each of the eight decisions: every key's node among contexts of one
    byte, its probability by the longer contexts, whether these were ever seen in
    training, and the nodes of two-byte contexts as ``node, zeros, ones, weighted``.
    """
    level, up = {depth: (keys, counts.astype(float))}, {}
    for d in range(depth - 1, 1, -1):
        longer, n = level[d + 1]
        shorter, up[d + 1] = np.unique(longer >> 16 << 8 | longer & 255, return_inverse=True)
        level[d] = shorter, np.bincount(up[d + 1], n, len(shorter))
    for decision in range(8):
        chance = seen = first_below = weighted = None
        at = np.arange(len(keys))
        for d in range(depth, 1, -1):
            entries, n = level[d]
            node_keys = entries >> 8 - decision
            first = np.flatnonzero(np.diff(node_keys, prepend=node_keys[:1] - 1))
            node = np.cumsum(np.diff(node_keys, prepend=node_keys[:1]) != 0)
            bit = entries >> 7 - decision & 1
            total, ones = np.add.reduceat(n, first), np.add.reduceat(n * bit, first)
            own = log_kt(total - ones, ones)
            if d == depth:
                weighted_here, share = own, np.ones(len(own))
            else:
                at = up[d + 1][at]
                longer = np.bincount(node[up[d + 1][first_below]], weighted, len(own))
                weighted_here = HALF + np.logaddexp(own, longer)
                share = np.exp(HALF + own - weighted_here)
            here = node[at]
            estimate = (np.where(bit[at], ones[here], total[here] - ones[here]) + 0.5) / (total[here] + 1)
            chance = estimate if chance is None else np.where(seen, share[here] * estimate + (1 - share[here]) * chance, estimate)
            seen, first_below, weighted = total[here] > 0, first, weighted_here
        upper = lambda e: (e >> 16) * 256 + (1 << decision) + ((e & 255) >> 8 - decision)
        last_byte = level[depth][0] >> 8 * depth
        nodes = last_byte * 256 + (1 << decision) + ((keys & 255) >> 8 - decision)
        yield nodes, chance, seen, (upper(entries[first]), total - ones, ones, weighted)


def short_contexts(found: list[tuple[int, float, float, float]]) -> list[np.ndarray]:
    """Zeros, ones and weight of the own estimate for contexts of one byte and of none."""
    zeros, ones, longer = np.zeros((3, 256, 256))
    for node, n0, n1, weighted in found:
        at = divmod(node, 256)
        zeros[at], ones[at], longer[at] = n0, n1, weighted
    result = []
    for _ in range(2):
        own = log_kt(zeros, ones)
        weighted = HALF + np.logaddexp(own, longer)
        result += [zeros.ravel(), ones.ravel(), np.exp(HALF + own - weighted).ravel()]
        zeros, ones, longer = zeros.sum(axis=0, keepdims=True), ones.sum(axis=0, keepdims=True), weighted.sum(axis=0, keepdims=True)
    return result


def subtrees(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys and counts in portions that never part keys with the same two latest bytes."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        counts = np.concatenate([counts, batch.column(1).to_numpy()])
        if len(keys) > PART // 4:
            cut = np.searchsorted(keys, keys[-1] >> 8 * (depth - 1) << 8 * (depth - 1))
            if cut:
                yield keys[:cut], counts[:cut]
                keys, counts = keys[cut:], counts[cut:]
    if len(keys):
        yield keys, counts


def byte_chances(counts: DataFrame, depth: int) -> DataFrame:
    """``key, value``: log10 probability of each byte sequence's last byte after the others."""
    dealt = counts.where("key >= 0").repartition(F.shiftright("key", 8 * (depth - 1))).sortWithinPartitions("key")

    def upper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, 1 << 16))
        used = np.zeros(1 << 16, bool)
        for keys, n in subtrees(batches, depth):
            for _, _, _, (node, *values) in weigh(keys, n, depth):
                used[node] = True
                for row, value in zip(total, values):
                    np.add.at(row, node, value)
        node = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(node, pa.int32()), *(pa.array(row[node]) for row in total)], ["node", "zeros", "ones", "weighted"])

    parts = dealt.mapInArrow(upper, "node int, zeros double, ones double, weighted double")
    sums = parts.groupBy("node").agg(*(F.sum(c) for c in ("zeros", "ones", "weighted")))
    short = short_contexts([tuple(r) for r in sums.collect()])  # at most 255 nodes for each of 256 bytes

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in subtrees(batches, depth):
            value = np.zeros(len(keys))
            for decision, (node, chance, seen, _) in enumerate(weigh(keys, n, depth)):
                bit = keys >> 7 - decision & 1
                for (zeros, ones, share), at in ((short[:3], node), (short[3:], node % 256)):
                    total = zeros[at] + ones[at]
                    estimate = (np.where(bit, ones[at], zeros[at]) + 0.5) / (total + 1)
                    chance = np.where(seen, share[at] * estimate + (1 - share[at]) * chance, estimate)
                    seen = total > 0
                value += np.log10(chance)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(value)], ["key", "value"])

    return dealt.mapInArrow(chances, "key long, value double")


class Answers:
    """What a bundle was told about its keys, to score its texts."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray]], tokens: int, kinds: int, depth: int):
        keys, values = (np.concatenate(part) for part in zip(*parts))
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        words = int(np.searchsorted(keys, 0))
        self.word_keys, self.word_counts = keys[:words], values[:words]
        self.keys, self.values, self.depth = keys[words:], values[words:], depth
        self.size = tokens + 0.5 * (kinds + 1)
        self._forget()

    def _forget(self) -> None:
        #: Words met so far, each with its place in ``counts``.
        self.places: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
        self.counts = np.zeros(0)

    def word_scores(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, known tokens and log10 probability of each text by its words' own frequencies."""
        if len(self.places) > PART // 2:
            self._forget()
        places = [np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)) for words in map(bytes.split, texts)]
        known = len(self.counts)
        new = word_keys(itertools.islice(self.places, known, None), len(self.places) - known)
        self.counts = np.append(self.counts, self.word_counts[np.searchsorted(self.word_keys, new)])
        end = self.word_counts[-1]
        found = [np.append(self.counts[at], end) for at in places]
        scores = [np.log10((counts + 0.5) / self.size).sum() for counts in found]
        return np.array([len(c) for c in found]), np.array([(c > 0).sum() for c in found]), np.array(scores)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Log10 probability of each text and its end."""
        data, starts, ends = joined(texts, self.depth)
        total = np.zeros(len(texts))
        for start in range(self.depth, len(data), PART):
            keys = byte_keys(data[start - self.depth : start + PART], self.depth)
            order = np.argsort(keys)  # searching in order is several times as fast
            values = np.zeros(len(keys) + 1)
            values[order] = self.values[np.minimum(np.searchsorted(self.keys, keys[order]), len(self.keys) - 1)]
            here = slice(np.searchsorted(ends, start, side="right"), np.searchsorted(starts, start + len(keys)))
            edges = np.clip(np.stack([starts[here], ends[here]], axis=1) - start, 0, len(keys))
            if len(edges):
                total[here] += np.add.reduceat(values, edges.ravel())[::2]
        return total


RESULT = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def score_texts(docs: DataFrame, learn: Column, depth: int = DEPTH) -> DataFrame:
    """Score every text of ``docs`` (``doc_id, text``), learning from the rows where ``learn`` holds.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Only A-Z are lower-cased.  ``score`` is the log10 probability of the
    text's bytes and its end under the context tree; contexts of 2 to 6 bytes are
    possible.  ``base_score`` is that of its words, each by its own frequency
    among ``train_tokens``; ``n_known`` of its tokens occur there.  The end of a
    text counts as a token.  Null texts are empty, a null ``learn`` is false, and
    repeated rows are scored, and learnt from, one by one.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    size = texts.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0]
    if size is None:
        return docs.sparkSession.createDataFrame([], RESULT)
    bundles = -(-size // BUNDLE)
    texts = texts.withColumn("bundle", F.pmod(F.xxhash64("doc_id", "text"), F.lit(bundles)).cast("int"))
    asked = stored(count_keys(texts.repartitionById(bundles, F.col("bundle")), depth), "context_tree")
    counts = stored(asked.groupBy("key").agg(F.sum("n").alias("n")), "context_tree")
    is_word = F.col("key") < 0
    tokens, kinds = counts.where(is_word).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()

    words = counts.where(is_word).select("key", F.col("n").cast("double").alias("value"))
    known = byte_chances(counts, depth).unionByName(words)
    answers = asked.select("bundle", "key").join(known, "key").withColumn("asks", F.lit(False))
    rows = texts.withColumnRenamed("doc_id", "key").withColumn("asks", F.lit(True))
    dealt = answers.unionByName(rows, allowMissingColumns=True).repartitionById(bundles, F.col("bundle"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, told = [], None
        for batch in batches:
            asks = batch.column(0).to_numpy(zero_copy_only=False)
            answered = int(np.searchsorted(asks, True))
            if answered:
                waiting.append(tuple(batch.column(c)[:answered].to_numpy().copy() for c in (1, 2)))
            if answered == len(batch):
                continue
            if told is None:
                told, waiting = Answers(waiting, tokens, kinds, depth), []
            for i in range(answered, len(batch), TEXTS):
                ids, learnt, texts = (batch.column(c)[i : i + TEXTS] for c in (1, 3, 4))
                lowered = [t.lower() for t in texts.to_pylist()]
                n_tokens, n_known, base = told.word_scores(lowered)
                columns = [ids, pa.compute.invert(learnt), n_tokens, n_known, [tokens] * len(ids), base, told.scores(lowered)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in RESULT.split(", ")])

    return dealt.sortWithinPartitions("asks").select("asks", "key", "value", "learn", "text").mapInArrow(score, RESULT)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with what four fifths of them teach, chosen by a checksum of the id."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    return score_texts(read_table(spark, tables, "documents"), learn)
