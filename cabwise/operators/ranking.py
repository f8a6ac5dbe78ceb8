"""Top-k selection with explicit, deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first `k` rows in `order`.

    Plans as TakeOrderedAndProject: each task keeps its own k best rows and
    only those reach the final merge, so no task ever holds a whole group.
    """
    return df.orderBy(*order).limit(k)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 1, rank_col: str | None = None
) -> DataFrame:
    """The first `k` rows of each group in `order`, optionally numbered 1..k.

    Spark plans ``row_number() <= k`` as a group limit: each partition is
    trimmed to k rows per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    numbered = df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= k)
    if rank_col:
        return numbered.withColumnRenamed("__rank", rank_col)
    return numbered.drop("__rank")
