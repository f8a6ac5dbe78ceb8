"""Quality classifier: random-indexing word vectors and a small network.

Every token is hashed to one of ``BUCKETS`` slots.  A pass over the whole
corpus adds, for each token, fixed sparse random vectors of its neighbours to
its slot (random indexing), so tokens used alike get like vectors.  A document
is the mean and spread of its tokens' vectors.  A two-layer network learns the
label from a bounded sample of labelled documents, and a temperature fitted on
rows held back from the training calibrates its probabilities.

The word table has a fixed size, whatever the corpus holds, and is the only
thing broadcast besides the network.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.session import read_table

BUCKETS = 1 << 14
WIDTH = 24
REACH = 2
HIDDEN = 32
TRAINING_ROWS = 20_000
#: Tokens whose neighbours are added up in one go, which bounds a task's memory.
TOKENS_AT_ONCE = 1 << 18
TOKEN = re.compile(r"\w+|[^\w\s]+")


@dataclass
class QualityModel:
    """Word vectors, feature scaling, network weights and temperature."""

    words: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple
    temperature: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        logits = _forward((features - self.centre) / self.scale, self.layers)[1]
        return 1.0 / (1.0 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def token_slots(text: str | None) -> np.ndarray:
    """Slots of a text's tokens (runs of word characters or of punctuation)."""
    tokens = TOKEN.findall(text or "")
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)) % BUCKETS).astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the two non-zero entries of each slot's random vector."""
    rng = np.random.default_rng(7)
    return rng.integers(0, WIDTH, (2, BUCKETS)), rng.choice([-1.0, 1.0], (2, BUCKETS))


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Random-indexing vectors of all slots, gathered from every document.

    Each task adds up its share; Spark sums the shares by slot.  The driver
    receives BUCKETS x WIDTH numbers, each row scaled to length one.
    """

    def share(batches):
        place, sign = index_vectors()
        total = np.zeros(BUCKETS * WIDTH)

        def add(texts: list[np.ndarray]) -> None:
            slots, text_of = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            for step in range(1, REACH + 1):
                together = np.flatnonzero(text_of[:-step] == text_of[step:])
                left, right = slots[together], slots[together + step]
                for word, near in ((left, right), (right, left)):
                    for k in (0, 1):
                        total[:] += np.bincount(word * WIDTH + place[k, near], sign[k, near], len(total))

        texts, held = [], 0
        for batch in batches:
            for value in batch.column(0):
                texts.append(token_slots(value.as_py()))
                held += len(texts[-1])
                if held > TOKENS_AT_ONCE:
                    add(texts)
                    texts, held = [], 0
        if texts:
            add(texts)
        rows = total.reshape(BUCKETS, WIDTH)
        used = np.flatnonzero(rows.any(axis=1))
        if len(used):
            yield pa.RecordBatch.from_pydict({"slot": pa.array(used, pa.int32()), "vector": pa.array(list(rows[used]), pa.list_(pa.float64()))})

    shares = docs.select(F.col(text).cast("string")).mapInArrow(share, "slot int, vector array<double>")
    sums = shares.groupBy("slot").agg(*(F.sum(F.col("vector")[i]).alias(f"v{i}") for i in range(WIDTH)))
    words = np.zeros((BUCKETS, WIDTH), np.float32)
    for row in sums.collect():
        words[row[0]] = row[1:]
    return words / np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-9)


def pooled(text: str | None, words: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of a text's word vectors; zeros without tokens."""
    slots = token_slots(text)
    if not len(slots):
        return np.zeros(2 * WIDTH, np.float32)
    counts = np.unique(slots, return_counts=True)
    vectors, weights = words[counts[0]], (counts[1] / len(slots)).astype(np.float32)
    mean = weights @ vectors
    spread = np.sqrt(np.maximum(weights @ (vectors * vectors) - mean * mean, 0))
    return np.concatenate([mean, spread])


def _forward(x, layers):
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2


def fit_network(features: np.ndarray, labels: np.ndarray, words: np.ndarray) -> QualityModel:
    """Train the two layers on four fifths of the rows, fit the temperature on the rest.

    With fewer than ten rows or a single label the network stays neutral and
    every probability is the share of label 1 (a half without any rows).
    """
    width = features.shape[1]
    centre, scale = np.zeros(width), np.ones(width)
    share = float(labels.mean()) if len(labels) else 0.5
    if len(labels) < 10 or share in (0.0, 1.0):
        share = min(max(share, 0.01), 0.99)
        flat = (np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.log(share / (1 - share)))
        return QualityModel(words, centre, scale, flat, 1.0)
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = (features - centre) / scale
    rng = np.random.default_rng(11)
    order = rng.permutation(len(x))
    held, kept = order[: len(x) // 5], order[len(x) // 5 :]
    layers = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    step = 0
    for _ in range(max(30, min(400, 400_000 // len(kept)))):
        for rows in np.array_split(rng.permutation(kept), max(1, len(kept) // 256)):
            step += 1
            hidden, logits = _forward(x[rows], layers)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - hidden * hidden)
            grads = [x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum()]
            for i, grad in enumerate(grads):
                grad = grad + 1e-4 * layers[i]
                first[i] = 0.9 * first[i] + 0.1 * grad
                second[i] = 0.999 * second[i] + 0.001 * grad * grad
                layers[i] = layers[i] - 0.005 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    logits = _forward(x[held], layers)[1]
    signs = np.where(labels[held] > 0, 1.0, -1.0)
    temperature = min(np.geomspace(0.25, 8, 60), key=lambda t: float(np.logaddexp(0, -signs * logits / t).sum()))
    return QualityModel(words, centre, scale, tuple(layers), float(temperature))


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the classifier: word vectors on all ``docs``, the network on a sample.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); other values and null
    ids are left out.  At most ``training_rows`` labelled documents, picked by
    a hash of their id, train the network.
    """
    words = word_vectors(docs)
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(training_rows)
    )

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([pooled(t.as_py(), words) for t in texts], pa.list_(pa.float32()))

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(features("text"), "label").collect()
    matrix = np.array([r[0] for r in rows], np.float64).reshape(len(rows), 2 * WIDTH)
    return fit_network(matrix, np.array([r[1] for r in rows], np.float64), words)


def quality_score(spark: SparkSession, model: QualityModel, text: Column | str) -> Column:
    """Probability that a text is of good quality, 0 to 1; empty and null texts have one too."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        fitted = shared.value
        rows = [pooled(t.as_py(), fitted.words) for t in texts]
        return pa.array(fitted.probability(np.array(rows).reshape(len(rows), 2 * WIDTH)), pa.float64())

    return score.asNondeterministic()(text)


def held_out(doc_id: Column | str) -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def document_quality(spark: SparkSession, tables: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; labels of the held-out fifth are not used.

    Returns ``doc_id, held_out, score, predicted``; predicted is 1 from
    ``threshold`` on.
    """
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").where(~held_out("doc_id"))
    model = fit_quality(docs, labels)
    return docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), quality_score(spark, model, "text").alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
