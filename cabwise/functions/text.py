"""Text forms of values, and the row fingerprints of the merge loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabwise.functions.timefn import local_text

_INTEGRAL = {"tinyint", "smallint", "int", "bigint", "byte", "short", "long", "integer"}


def plain_decimal_text(c: Column) -> Column:
    """A double as plain decimal text: no exponent, no trailing zeros.

    7.0 gives '7', 0.50 gives '0.5', 1.0E7 gives '10000000', 1.5E-4 gives
    '0.00015'.  The digits are Spark's own text of the double; scientific
    notation is rewritten by moving the decimal point, so no digit is lost
    at any magnitude.  NaN and infinities keep their names.
    """
    text = c.cast("string")
    absolute = F.abs(c).cast("string")
    # Common case, no exponent: Spark's text only ever ends in a lone ".0".
    simple = F.when(
        F.endswith(absolute, F.lit(".0")), F.substring(absolute, F.lit(1), F.length(absolute) - F.lit(2))
    ).otherwise(absolute)
    sci = r"^([0-9])\.([0-9]+)E(-?[0-9]+)$"
    # Digits and point position are bound once (one-element transform), so
    # the generated code stays small however often the branch uses them.
    parts = F.array(
        F.struct(
            F.regexp_replace(
                F.concat(F.regexp_extract(absolute, sci, 1), F.regexp_extract(absolute, sci, 2)), "(?<=.)0+$", ""
            ).alias("d"),
            (F.regexp_extract(absolute, sci, 3).cast("int") + F.lit(1)).alias("p"),
        )
    )

    def shift(part: Column) -> Column:
        digits, point = part["d"], part["p"]
        size = F.length(digits)
        return (
            F.when(point >= size, F.concat(digits, F.repeat(F.lit("0"), point - size)))
            .when(point > 0, F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, size)))
            .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        )

    shifted = F.element_at(F.transform(parts, shift), 1)
    plain = F.when(F.contains(absolute, F.lit("E")), shifted).otherwise(simple)
    plain = F.concat(F.when(c < F.lit(0.0), F.lit("-")).otherwise(F.lit("")), plain)
    return F.when(F.isnan(c), text).otherwise(plain)


def value_text(c: Column, dtype: str) -> Column:
    """The text a value contributes to a fingerprint; null stays null."""
    dtype = dtype.lower()
    if dtype in _INTEGRAL or dtype == "string":
        return c.cast("string")
    if dtype.startswith("timestamp"):
        return local_text(c)
    if dtype in ("double", "float"):
        return plain_decimal_text(c.cast("double"))
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def fingerprint_text(columns: list[tuple[Column, str]], separator: str = "") -> Column:
    """Concatenated value texts; null becomes ''.

    With the default empty separator, (1, 23) and (12, 3) give the same
    text, as the loaders this reproduces do; pass a separator to avoid it.
    """
    parts = [F.coalesce(value_text(c, t), F.lit("")) for c, t in columns]
    if separator:
        return F.concat_ws(separator, *parts)
    return F.concat(*parts)


def md5_hex(columns: list[tuple[Column, str]], separator: str = "") -> Column:
    """Lower-case hex MD5 of the fingerprint text."""
    return F.md5(fingerprint_text(columns, separator))


def md5_bytes(columns: list[tuple[Column, str]], separator: str = "") -> Column:
    """16-byte MD5 of the fingerprint text."""
    return F.unhex(md5_hex(columns, separator))
