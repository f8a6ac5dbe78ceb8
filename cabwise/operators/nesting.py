"""Normalize nested JSON records into a parent table and child tables.

Objects are one-to-one with their record, so their fields become prefixed
parent columns (`device__serial`).  Arrays become child tables
(`parent__field`) whose rows point at the parent's `_row_id` and carry
their 0-based position `_list_idx`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snake_case(name: str) -> str:
    """Lower snake case: Trip_Pickup_DateTime gives trip_pickup_date_time."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_")
    return s.lower()


def flatten_columns(record: Column, dtype: T.StructType, prefix: str = "") -> tuple[list[Column], list[tuple[str, Column, T.ArrayType]]]:
    """Parent columns of a record struct, plus the array fields left for child tables."""
    columns: list[Column] = []
    arrays: list[tuple[str, Column, T.ArrayType]] = []
    for field in dtype.fields:
        name = prefix + snake_case(field.name)
        value = record[field.name]
        if isinstance(field.dataType, T.StructType):
            sub_cols, sub_arrays = flatten_columns(value, field.dataType, name + "__")
            columns += sub_cols
            arrays += sub_arrays
        elif isinstance(field.dataType, T.ArrayType):
            arrays.append((name, value, field.dataType))
        else:
            columns.append(value.alias(name))
    return columns, arrays


def child_table(parent: DataFrame, array_col: str, element: T.DataType, extra: list[str]) -> DataFrame:
    """Rows of an array column, pointing at their parent row.

    An absent or empty array gives no rows; `posexplode` keeps positions.
    """
    exploded = parent.select(
        F.col("_row_id").alias("_parent_id"), *extra, F.posexplode(array_col).alias("_list_idx", "__el")
    )
    if isinstance(element, T.StructType):
        fields = [F.col("__el")[f.name].alias(snake_case(f.name)) for f in element.fields]
    else:
        fields = [F.col("__el").alias("value")]
    return exploded.select("_parent_id", F.col("_list_idx").cast("int").alias("_list_idx"), *fields, *extra)


def leaves(dtype: T.StructType, keys: tuple[str, ...] = ()) -> Iterator[tuple[str, tuple[str, ...], T.DataType]]:
    """Column name, keys on the way and type of all plain values and arrays; objects only add a prefix."""
    for field in dtype.fields:
        here = (*keys, field.name)
        if isinstance(field.dataType, T.StructType):
            yield from leaves(field.dataType, here)
        else:
            yield "__".join(here), here, field.dataType


def tree_columns(dtype: T.DataType, name: str) -> dict[str, dict[str, T.DataType]]:
    """Columns and their types of every table that `table_tree` gives for values of this type."""
    fields = dtype if isinstance(dtype, T.StructType) else T.StructType().add("value", dtype)
    plain, below = {}, {}
    for column, _, kind in leaves(fields):
        if isinstance(kind, T.ArrayType):
            below |= tree_columns(kind.elementType, f"{name}__{column}")
        else:
            plain[column] = kind
    return {name: plain, **below}


def table_tree(rows: DataFrame, value: str, name: str, keep: list[str]) -> dict[str, DataFrame]:
    """Tables of the nested column `value`: one for `rows` and one for each array, at any depth.

    `rows` has a unique `_row_id`.  An array's table has one row per element,
    null elements included: the columns `keep`, its own `_row_id`, the
    `_parent_id` of the row that holds the array, and `_list_path`, the
    0-based positions of all enclosing elements and its own.  Objects become
    prefixed columns; an element that is no object is the column `value`.
    """
    kind = rows.schema[value].dataType
    fields = list(leaves(kind)) if isinstance(kind, T.StructType) else [("value", (), kind)]
    own = [c for c in ("_row_id", "_parent_id", "_list_path") if c in rows.columns]
    plain, below = [], {}
    for column, keys, dtype in fields:
        found = F.col(value)
        for key in keys:
            found = found.getField(key)
        if not isinstance(dtype, T.ArrayType):
            plain.append(found.alias(column))
            continue
        above = "_list_path" if "_list_path" in own else F.lit(None).cast("string").alias("_list_path")
        elements = rows.select(*keep, F.col("_row_id").alias("_parent_id"), above, F.posexplode(found).alias("_at", "_element"))
        elements = elements.select(
            *keep, F.md5(F.concat_ws("/", "_parent_id", F.lit(column), "_at")).alias("_row_id"), "_parent_id",
            F.concat_ws("/", "_list_path", "_at").alias("_list_path"), "_element",
        )
        below |= table_tree(elements, "_element", f"{name}__{column}", keep)
    return {name: rows.select(*keep, *own, *plain), **below}
