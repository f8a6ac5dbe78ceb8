"""Readers for monthly trip files as they arrive: CSV (gzip or plain) and Parquet.

All readers take a list of paths and scan them in one job, so many months
load in parallel even though a gzip file cannot be split.  The source file
name comes from Spark's file metadata, not from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.csvtext import FIELD, typed_value
from cabwise.schemas import LAYOUTS, ddl, names


def with_source_file(df: DataFrame) -> DataFrame:
    """Add `source_file`, the base name of the file each row came from."""
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_csv_typed(spark: SparkSession, paths: list[str], service: str) -> DataFrame:
    """Header-bound typed scan: columns bind by each file's own header, bad values become null.

    Every field is read as text and typed with the same rules as the
    in-table CSV jobs, so a stray value never fails the load.  Files with the
    same header are read in one scan.
    """
    reader = lambda: spark.read.option("header", True).option("mode", "PERMISSIVE")
    by_header: dict[tuple, list[str]] = {}
    for path in paths:
        by_header.setdefault(tuple(reader().csv(path).columns), []).append(path)
    out = None
    for header, same in by_header.items():
        cols = [
            (typed_value(F.col(f"`{name}`"), dtype) if name in header else F.lit(None).cast(dtype)).alias(name)
            for name, dtype in LAYOUTS[service]
        ]
        rows = with_source_file(reader().csv(same)).select(*cols, "source_file")
        out = rows if out is None else out.unionByName(rows)
    return out


def read_csv_strict(spark: SparkSession, paths: list[str], service: str) -> DataFrame:
    """Positional scan with the service layout that fails on any malformed row.

    Call `validate` on the result (or write it): Spark only raises when the
    malformed row's columns are actually parsed.
    """
    return (
        spark.read.schema(ddl(LAYOUTS[service]))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(paths)
    )


def read_csv_untyped(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every column as text; only empty fields are null, so 'NA' and 'N/A' stay."""
    return spark.read.option("header", True).csv(paths)


def create_external_csv_table(spark: SparkSession, name: str, location: str, service: str) -> DataFrame:
    """Lay the table `name` over the CSV files in `location`, with the service layout.

    The files are read where they are, through the table `<name>_files`; `name`
    is a view of it that leaves out rows with too few fields.  Surplus fields are
    ignored, and values that do not parse are null.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}_files")
    # A row's own text is kept where it does not fit the layout; pruned columns would hide that.
    spark.sql(
        f"CREATE TABLE {name}_files ({ddl(LAYOUTS[service])}, _text string) USING csv OPTIONS ("
        "header 'true', mode 'PERMISSIVE', columnNameOfCorruptRecord '_text', columnPruning 'false', "
        f"timestampNTZFormat 'yyyy-MM-dd HH:mm:ss') LOCATION '{location}'"
    )
    columns = [f"`{c}`" for c in names(LAYOUTS[service])]
    n_fields = f"size(regexp_extract_all(concat(',', _text), r'{FIELD}', 1))"
    spark.sql(  # a row with a value in the last column is not short
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM {name}_files "
        f"WHERE _text IS NULL OR {columns[-1]} IS NOT NULL OR {n_fields} >= {len(columns)}"
    )
    return spark.table(name)


def read_parquet_months(spark: SparkSession, paths: list[str], columns: list[str] | None = None) -> DataFrame:
    """Parquet monthly files in one scan, optionally pruned to `columns`."""
    df = with_source_file(spark.read.parquet(*paths))
    return df.select(*columns, "source_file") if columns else df


def monthly_paths(root: str, service: str, months: list[str], suffix: str = ".csv.gz") -> list[str]:
    """Paths of the monthly files `{service}_tripdata_{YYYY-MM}` below `root`."""
    return [f"{root.rstrip('/')}/{service}_tripdata_{month}{suffix}" for month in months]


def read_json_documents(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Whole JSON documents (one per file), schema inferred from all of them."""
    return spark.read.option("multiLine", True).json(paths)


def file_line_counts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines per file and data rows without the header, counted in one scan."""
    lines = spark.read.text(paths).select(F.col("_metadata.file_name").alias("file_name"))
    counted = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    return counted.withColumn("data_rows", F.col("lines") - F.lit(1))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """Read a loaded database table back; split on `column` into `partitions` ranges."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
