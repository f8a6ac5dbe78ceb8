"""Embedding vectors in whole numbers, so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(rows: DataFrame, embedding: str = "embedding") -> tuple[DataFrame, int]:
    """``rows`` with a column ``x`` of ``floor(256 * component)``, and the number of dimensions.

    Rows whose vector is null, or holds a null, NaN or infinite component, are
    left out.  Vectors shorter than the longest one end in zeros.
    """
    vector = F.col(embedding)
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = rows.where(vector.isNotNull() & sound)
    dims = rows.agg(F.max(F.size(vector))).first()[0] or 0
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size(vector))
    return rows.withColumn("x", F.when(F.size(vector) == dims, x).otherwise(F.concat(x, missing))), dims


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """One row for each vector of a column of ``x``."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
