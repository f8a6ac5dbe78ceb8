"""Jobs over raw monthly CSV lines: typed, strict and external-table reads,
row-shape audits and line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.csvtext import parse_failed, typed_value
from cabwise.schemas import GREEN_LAYOUT, YELLOW_LAYOUT, ddl
from cabwise.session import ensure_checkpoint_dir, run_folder
from cabwise.sources.csv_lines import csv_lines, data_lines, headers, prepared, service_of

LAYOUT_BY_SERVICE = {"yellow": YELLOW_LAYOUT, "green": GREEN_LAYOUT}


def _by_name(layout) -> list:
    cols = []
    for name, dtype in layout:
        idx = F.array_position(F.col("header"), F.lit(name))
        raw = F.when((idx > 0) & (idx <= F.size("fields")), F.element_at(F.col("fields"), idx.cast("int")))
        cols.append(typed_value(raw, dtype).alias(name))
    return cols


def _by_position(layout) -> list:
    return [
        typed_value(F.when(F.size("fields") > F.lit(i), F.col("fields")[i]), dtype).alias(name)
        for i, (name, dtype) in enumerate(layout)
    ]


def typed_csv_scan(spark: SparkSession, tables: str, service: str = "yellow") -> DataFrame:
    """Typed rows of a service's CSV exports, fields bound by header name."""
    lines = csv_lines(spark, tables).filter(F.col("file_name").startswith(f"{service}_"))
    rows = data_lines(lines)
    return rows.select("file_name", "line_no", *_by_name(LAYOUT_BY_SERVICE[service]))


def external_rows(lines: DataFrame, service: str = "yellow") -> DataFrame:
    """Positional rows of the files: header skipped, short rows rejected,
    surplus fields dropped."""
    layout = LAYOUT_BY_SERVICE[service]
    body = prepared(lines.filter(F.col("line_no") > F.lit(1))).filter(
        (F.col("text") != F.lit("")) & (F.col("n_fields") >= F.lit(len(layout)))
    )
    return body.select("file_name", "line_no", *_by_position(layout))


def external_csv_table(
    spark: SparkSession, tables: str, name: str = "yellow_tripdata_ext", service: str = "yellow"
) -> DataFrame:
    """Drop and recreate an external table named `name` over the service's raw files.

    The files' typed rows are laid out in a new folder, which the table names
    as its location; dropping the table leaves earlier folders alone.
    """
    lines = csv_lines(spark, tables).filter(F.col("file_name").startswith(f"{service}_"))
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    external_rows(lines, service).write.option("path", run_folder(spark, name)).saveAsTable(name)
    return spark.table(name)


def file_checks(lines: DataFrame) -> DataFrame:
    """Per file: bad lines under a strict positional load with its layout."""
    rows = prepared(lines.filter(F.col("line_no") > F.lit(1))).filter(F.col("text") != F.lit(""))
    rows = rows.withColumn("service", service_of(F.col("file_name")))
    bad = F.lit(False)
    for service, layout in LAYOUT_BY_SERVICE.items():
        shape_bad = F.col("n_fields") != F.lit(len(layout))
        value_bad = F.lit(False)
        for i, (_, dtype) in enumerate(layout):
            value_bad = value_bad | F.coalesce(parse_failed(F.col("fields")[i], dtype), F.lit(False))
        bad = F.when(F.col("service") == F.lit(service), shape_bad | value_bad).otherwise(bad)
    return rows.groupBy("file_name").agg(F.count_if(bad).alias("bad_lines"), F.count(F.lit(1)).alias("data_lines"))


def checked_rows(lines: DataFrame, service: str) -> DataFrame:
    """Every non-empty data line of a service's files, typed by position.

    `rejected` marks lines with a wrong field count or a value that does not
    parse; `text` is the line itself.
    """
    layout = LAYOUT_BY_SERVICE[service]
    body = prepared(lines.filter((F.col("line_no") > F.lit(1)) & F.col("file_name").startswith(f"{service}_")))
    typed = body.filter(F.col("text") != F.lit("")).select("*", *_by_position(layout))
    rejected = F.col("n_fields") != F.lit(len(layout))
    for i, (name, _) in enumerate(layout):
        rejected = rejected | (F.col(name).isNull() & (F.coalesce(F.get("fields", F.lit(i)), F.lit("")) != F.lit("")))
    return typed.withColumn("rejected", rejected).drop("fields", "n_fields")


def strict_csv_load(spark: SparkSession, tables: str, staging: str | None = None) -> DataFrame:
    """Load every file strictly by position; a file with any bad line loads nothing.

    Validity is decided for all files in one aggregate before anything is
    written; the staging table is partitioned by file and each load replaces
    the file's partition, so a file is stored whole or not at all.
    """
    staging = staging or run_folder(spark, "strict_csv_staging")
    lines = csv_lines(spark, tables)
    files = lines.select("file_name").distinct()
    ensure_checkpoint_dir(spark)
    # One row per file, decided once and reused by both writes and the report.
    checks = files.join(file_checks(lines), "file_name", "left").select(
        "file_name", (F.coalesce(F.col("bad_lines"), F.lit(0)) == F.lit(0)).alias("ok")
    ).checkpoint(eager=True)
    good_lines = lines.join(checks.filter("ok").select("file_name"), "file_name", "left_semi")
    for service, layout in LAYOUT_BY_SERVICE.items():
        body = prepared(
            good_lines.filter((F.col("line_no") > F.lit(1)) & F.col("file_name").startswith(f"{service}_"))
        ).filter(F.col("text") != F.lit(""))
        (
            body.select("file_name", "line_no", *_by_position(layout))
            .hint("rebalance", "file_name")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name")
            .parquet(f"{staging}/{service}")
        )
    stored = None
    for service in LAYOUT_BY_SERVICE:
        part = spark.read.schema(f"file_name string, line_no bigint, {ddl(LAYOUT_BY_SERVICE[service])}").parquet(f"{staging}/{service}").groupBy("file_name").agg(
            F.count(F.lit(1)).alias("rows_loaded")
        )
        stored = part if stored is None else stored.unionByName(part)
    out = checks.join(stored, "file_name", "left")
    return out.select(
        "file_name",
        F.when(F.col("ok"), F.lit("loaded")).otherwise(F.lit("failed")).alias("status"),
        F.when(F.col("ok"), F.coalesce(F.col("rows_loaded"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def short_row_lines(lines: DataFrame) -> DataFrame:
    """Offending lines: non-empty data lines whose field count differs from the header's."""
    rows = data_lines(lines)
    return rows.filter(F.col("n_fields") != F.col("expected_fields")).select(
        "file_name", "line_no", "n_fields", "expected_fields",
        F.when(F.col("n_fields") < F.col("expected_fields"), F.lit("short")).otherwise(F.lit("long")).alias("kind"),
        "text",
    )


def csv_short_row_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: rows cut short and rows with surplus fields."""
    lines = csv_lines(spark, tables)
    rows = data_lines(lines)
    short = F.col("n_fields") < F.col("expected_fields")
    per_file = rows.groupBy("file_name").agg(
        F.count_if(short).alias("short_rows"),
        F.count_if(F.col("n_fields") > F.col("expected_fields")).alias("long_rows"),
        F.min(F.when(short, F.col("line_no"))).alias("first_short_line"),
    )
    out = headers(lines).join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        F.col("expected_fields").cast("int").alias("expected_fields"),
        F.coalesce("short_rows", F.lit(0)).cast("bigint").alias("short_rows"),
        F.coalesce("long_rows", F.lit(0)).cast("bigint").alias("long_rows"),
        "first_short_line",
    )


def file_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines and data rows per file, plus a yearly total per service.

    Lines are read and counted once; the totals add up the counts of the files.
    """
    per_file = csv_lines(spark, tables).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")).select(
        service_of(F.col("file_name")).alias("service"),
        F.regexp_extract("file_name", r"_(\d{4})-\d{2}", 1).cast("int").alias("year"),
        "file_name",
        "lines",
    )
    totals = per_file.groupingSets([["service", "year", "file_name"], ["service", "year"]], "service", "year", "file_name")
    return totals.agg(F.sum("lines").alias("lines"), F.sum(F.col("lines") - F.lit(1)).alias("data_rows"))


FILE_ROW_COUNTS_SQL = """
WITH f AS (
  SELECT regexp_extract(file_name, '^(yellow|green)_', 1) AS service,
         CAST(regexp_extract(file_name, '_(\\d{4})-\\d{2}', 1) AS INTEGER) AS year,
         file_name, COUNT(*) AS lines, COUNT(*) - 1 AS data_rows
  FROM trip_csv_lines GROUP BY file_name
)
SELECT * FROM f
UNION ALL
SELECT service, year, NULL, SUM(lines), SUM(data_rows) FROM f GROUP BY service, year
"""
