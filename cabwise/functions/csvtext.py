"""CSV line splitting and typed field parsing as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabwise.functions.timefn import parse_local_time

# A comma and the field after it: plain characters and quoted parts, which may hold commas.
# A quote that is never closed runs to the end of the line.
FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_line_end(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: split on commas outside quotes, quotes removed."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(parts, lambda x: F.regexp_replace(x, r'^"(.*)"$', "$1"))


def typed_value(text: Column, dtype: str) -> Column:
    """Parse one field; empty or unparseable text gives null."""
    if dtype == "bigint":
        return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))
    if dtype == "int":
        return F.when(text.rlike(_INTEGER), text.try_cast("int"))
    if dtype == "double":
        return F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    if dtype == "timestamp_ntz":
        return parse_local_time(text)
    if dtype == "string":
        return F.when(text != F.lit(""), text)
    raise ValueError(f"unsupported field type {dtype}")


def parse_failed(text: Column, dtype: str) -> Column:
    """True when a non-empty field does not parse as `dtype`."""
    return (F.coalesce(text, F.lit("")) != F.lit("")) & typed_value(text, dtype).isNull()
