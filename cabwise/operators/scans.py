"""Running sums and maxima over a long order of rows, without one task for all of them.

Rows are ordered by a block (an hour, say), then by further columns.  One window
runs inside each block, and one row for each block carries the earlier blocks
over, so a task sorts the rows of single blocks and never a whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _in_two_levels(
    df: DataFrame, keys: Sequence[str], block: str, order: Sequence[str], value: str, combine: Callable[[Column], Column], last: int
) -> DataFrame:
    """Add ``__inside``, the value so far in the row's block, and ``__carried``, that of all earlier blocks."""
    grouping = [*keys, block]
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*grouping).agg(combine(F.col(value)).alias("__total"))
    carried = totals.select(*[F.col(c).alias(f"__{c}") for c in grouping], combine(F.col("__total")).over(earlier).alias("__carried"))
    same = F.lit(True)
    for c in grouping:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    inside = Window.partitionBy(*grouping).orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    return df.join(carried, same).drop(*[f"__{c}" for c in grouping]).withColumn("__inside", combine(F.col(value)).over(inside))


def running_sum(df: DataFrame, keys: Sequence[str], block: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over this row and all before it."""
    both = _in_two_levels(df, keys, block, order, value, F.sum, 0)
    total = F.coalesce("__carried", F.lit(0)) + F.coalesce("__inside", F.lit(0))
    return both.withColumn(name, total).drop("__carried", "__inside")


def greatest_before(df: DataFrame, keys: Sequence[str], block: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``, the greatest ``value`` of the rows before this one; null if there is none."""
    both = _in_two_levels(df, keys, block, order, value, F.max, -1)
    return both.withColumn(name, F.greatest("__carried", "__inside")).drop("__carried", "__inside")
