"""Hard negatives of anchor vectors by a vertical scan over their dimensions.

Vectors lie in blocks, stored by dimension.  An anchor reads a block's
dimensions in the order of its own largest components.  After some of them,
the least and greatest values of the others bound every score, and vectors that
can't come into any wanted window leave the scan.  What remains at the end is
scored in full, so results are exact.

Blocks hold a bounded number of vectors, and anchors stream past them, so no task
holds more than one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.llm.tables import stored
from cabwise.llm.vectors import matrix, whole_vectors

BLOCK = 32_768
STEP = 8
#: Larger components would make scores that no long holds.
MOST = 2**27
FOUND = "anchor long, row long, vec_id long, score long"
RESULT = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


class Block:
    """Vectors by dimension, with the range of each dimension."""

    def __init__(self, rows: list[tuple[np.ndarray, ...]]):
        self.row, self.vec_id, self.label, x = (np.concatenate(part) for part in zip(*rows))
        self.dims = np.ascontiguousarray(x.T)
        self.most = int(np.abs(x).max(initial=0))
        self.low, self.high = self.dims.min(axis=1).astype(np.int64), self.dims.max(axis=1).astype(np.int64)

    def search(self, anchor: np.ndarray, alive: np.ndarray, windows: list[tuple[int, int]], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the vectors among the ``count`` best of any window of scores.

        ``alive`` are the places to look at.  Higher scores are better, then
        smaller ids.
        """
        small = self.most * int(np.abs(anchor).max(initial=0)) * len(anchor) < 2**31
        dims = self.dims.astype(np.int32, copy=False) if small else self.dims.astype(np.int64, copy=False)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
        score = np.zeros(len(alive), dims.dtype)
        for start in range(0, len(order), STEP):
            whole = len(alive) == dims.shape[1]
            for d in order[start : start + STEP]:
                score += dims.dtype.type(anchor[d]) * (dims[d] if whole else dims[d, alive])
            rest = min(start + STEP, len(order))
            needed = np.zeros(len(alive), bool)
            for low, high in windows:
                open_ = (score >= low - most[rest]) & (score <= high - least[rest])
                sure = score[(score >= low - least[rest]) & (score <= high - most[rest])]
                if len(sure) > count:  # that many vectors are at least as good as this one can become
                    open_ &= score + most[rest] >= np.partition(sure, -count)[-count] + least[rest]
                needed |= open_
            if not needed.all():
                alive, score = alive[needed], score[needed]
            if not len(alive):
                break
        best = []
        for low, high in windows:
            inside = np.flatnonzero((score >= low) & (score <= high))
            best.append(inside[np.lexsort((self.row[alive[inside]], self.vec_id[alive[inside]], -score[inside].astype(np.int64)))[:count]])
        chosen = np.unique(np.concatenate(best)) if best else np.zeros(0, np.int64)
        return alive[chosen], score[chosen].astype(np.int64)


def scan(
    vectors: DataFrame, anchors: DataFrame, blocks: int, dims: int, count: int,
    windows: Callable[[np.ndarray], list[tuple[int, int]]], same_label: bool,
) -> DataFrame:
    """``anchor, row, vec_id, score``: each anchor's best vectors of every block.

    ``anchors`` has a column ``scores`` beside those of ``vectors``;
    ``windows`` turns it into the windows of scores to fill with ``count``
    vectors each.  Only vectors with the anchor's label are looked at, or only
    others.
    """
    columns = ["row", "vec_id", "label", "x"]
    rows = vectors.select(
        F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), *columns,
        F.lit(None).cast("array<long>").alias("scores"),
    )
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), *columns, "scores")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, block = None, [], None
        for batch in batches:
            places, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
            fields = [batch.column(c).to_numpy(zero_copy_only=False) for c in (2, 3, 4)] + [matrix(batch.column(5), dims)]
            scores = batch.column(6)
            turns = np.flatnonzero((np.diff(places) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            out: list[tuple[np.ndarray, ...]] = []
            for start, end in zip([0, *turns], [*turns, len(places)]):
                if start == end:
                    continue
                if places[start] != number:
                    number, waiting, block = places[start], [], None
                if not asks[start]:
                    waiting.append(tuple(f[start:end].copy() for f in fields))
                    continue
                if block is None and waiting:
                    block, waiting = Block(waiting), []
                for i in range(start, end) if block else ():
                    own, _, label, x = (f[i] for f in fields)
                    alive = (block.label == label) & (block.row != own) if same_label else block.label != label
                    at, found = block.search(x, np.flatnonzero(alive), windows(scores[i].as_py()), count)
                    out.append((np.full(len(at), own), block.row[at], block.vec_id[at], found))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], ["anchor", "row", "vec_id", "score"])

    dealt = rows.unionByName(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks")
    return dealt.mapInArrow(search, FOUND)


def _best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` highest scores for each key, ties by smaller id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """Hard negatives for the anchors among ``rows`` (``vec_id, embedding, label``).

    Scores are inner products of vectors in whole numbers (see
    ``whole_vectors``).  An anchor's positives are its ``positives`` best other
    rows of the same label.  For each, the ``negatives`` best rows of other
    labels are returned whose score is ``least`` to ``most`` percent of the
    positive's: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Ties go to the smaller id.

    Rows with a null label or id take no part, nor do vectors with a null,
    non-finite or huge (2^19 or more) component.  Repeated rows are rows of
    their own.
    """
    vectors, dims = whole_vectors(rows.where("vec_id IS NOT NULL AND label IS NOT NULL").withColumn("asks", is_anchor))
    whole = vectors.where(F.forall("x", lambda c: F.abs(c) < MOST)).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"), F.col("x").cast("array<int>").alias("x"), "asks",
    )
    held = stored(whole, "hard_negatives")
    size = held.count()
    if not size or not dims:
        return rows.sparkSession.createDataFrame([], RESULT)
    blocks = max(-(-size // BLOCK), rows.sparkSession.sparkContext.defaultParallelism)
    anchors = held.where("asks")

    everything = (-(2**62), 2**62)
    near = scan(
        held, anchors.withColumn("scores", F.lit(None).cast("array<long>")), blocks, dims, positives, lambda _: [everything], True
    )
    near = stored(_best(near, ["anchor"], positives).select("anchor", "row", "vec_id", "score"), "hard_negatives")
    scores = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_list("score").alias("scores"))
    windows = lambda found: sorted({(-(-least * s // 100), most * s // 100) for s in found if least * s <= most * s})
    far = scan(held, anchors.join(scores, "row"), blocks, dims, negatives, windows, False)

    ids = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    wanted = near.join(ids, "anchor").select(
        "anchor", "anchor_id", F.col("row").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    inside = (F.col("score") * 100 >= F.col("positive_score") * least) & (F.col("score") * 100 <= F.col("positive_score") * most)
    return _best(far.join(wanted, "anchor").where(inside), ["anchor", "positive"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
