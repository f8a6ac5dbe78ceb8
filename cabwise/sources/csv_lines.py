"""Monthly CSV exports held as one row per line: (file_name, line_no, line).

Every job here works on all lines of all files in one pass.  A file's
header is a single row that joins back to the file's lines; Spark picks the
join by size, and adaptive execution splits a hot file in a shuffle join, so
no file's lines are gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.csvtext import split_fields, strip_line_end
from cabwise.session import read_table


def csv_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "trip_csv_lines")


def service_of(file_name) -> F.Column:
    return F.regexp_extract(file_name, r"^(yellow|green)_", 1)


def prepared(lines: DataFrame) -> DataFrame:
    """Lines with the line ending removed, field list and field count (0 for an empty line)."""
    text = lines.select("file_name", "line_no", strip_line_end(F.col("line")).alias("text"))
    fields = F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(split_fields(F.col("text")))
    return text.withColumn("fields", fields).select("*", F.size("fields").alias("n_fields"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header fields and their count (line 1)."""
    return (
        prepared(lines.filter(F.col("line_no") == F.lit(1)))
        .select("file_name", F.col("fields").alias("header"), F.col("n_fields").alias("expected_fields"))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, each with its file's header."""
    body = prepared(lines.filter(F.col("line_no") > F.lit(1))).filter(F.col("text") != F.lit(""))
    return body.join(headers(lines), "file_name", "left")
