"""Writing trips out: raw lake landing, Parquet rewrites, relational tables,
and the zone lookup read back as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.timefn import file_month
from cabwise.session import run_folder
from cabwise.sources.files import read_csv_untyped
from cabwise.sources.trips import from_months, trips, zones


#: CSV options that keep white space at either end of a value, and line breaks inside it.
AS_IS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True}


def zone_lookup_load(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The zone lookup as published (CSV with a header), read back untyped."""
    folder = folder or run_folder(spark, "zone_lookup")
    zones(spark, tables).coalesce(1).write.mode("overwrite").options(**AS_IS).csv(folder)
    return read_csv_untyped(spark, [folder]).select("LocationID", "Borough", "Zone", "service_zone")


def land_raw(df: DataFrame, root: str, service: str) -> None:
    """Write one service's rows as text CSV under `root/<service>/month=YYYY-MM/`.

    Rows are rebalanced by month before the write, so each task writes few
    folders and adaptive execution splits a month that holds a third of the
    data across several writers.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns if c != "source_file"],
                        file_month(F.col("source_file")).alias("month"))
    as_text.hint("rebalance", "month").write.mode("overwrite").options(**AS_IS).partitionBy("month").csv(f"{root}/{service}")


def raw_lake_landing(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Land yellow, green and for-hire rows as CSV by service and file month."""
    root = root or run_folder(spark, "raw_lake")
    counts = None
    for service in ("yellow", "green", "fhv"):
        rows = trips(spark, tables, service)
        land_raw(rows, root, service)
        columns = [c for c in rows.columns if c != "source_file"]
        landed = spark.read.schema(", ".join(f"`{c}` string" for c in [*columns, "month"])).options(**AS_IS).csv(f"{root}/{service}")
        part = landed.groupBy(F.col("month").cast("string").alias("month")).agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(service).alias("service"), "month", "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def parquet_rewrite(spark: SparkSession, tables: str, month: str = "2024-11", output: str | None = None, files: int = 4) -> DataFrame:
    """Rewrite one month of yellow trips as exactly `files` Parquet files."""
    output = output or run_folder(spark, "parquet_rewrite")
    rows = from_months(trips(spark, tables, "yellow"), "yellow", [month])
    rows.repartition(files).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def replace_table_in_batches(
    df: DataFrame,
    table: str,
    batch_size: int = 100_000,
    jdbc_url: str | None = None,
    properties: dict | None = None,
) -> None:
    """Replace `table` with `df`'s schema and rows, sent in batches.

    With a JDBC URL the database table is recreated and rows are inserted
    in JDBC batches of `batch_size`; otherwise a Spark table is replaced and
    written in files of at most `batch_size` rows.
    """
    if jdbc_url:
        (
            df.write.mode("overwrite")
            .option("batchsize", batch_size)
            .option("truncate", "false")
            .jdbc(jdbc_url, table, properties=properties or {})
        )
        return
    df.write.mode("overwrite").option("maxRecordsPerFile", batch_size).format("parquet").saveAsTable(table)


def trips_to_database(
    spark: SparkSession, tables: str, month: str = "2024-01", table: str = "yellow_taxi_data",
    jdbc_url: str | None = None, location: str | None = None,
) -> DataFrame:
    """Replace a relational table with one month of yellow trips."""
    rows = from_months(trips(spark, tables, "yellow"), "yellow", [month]).drop("source_file")
    if jdbc_url:
        replace_table_in_batches(rows, table, jdbc_url=jdbc_url)
        return spark.read.jdbc(jdbc_url, table)
    location = location or run_folder(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    rows.write.mode("overwrite").option("maxRecordsPerFile", 100_000).format("parquet").option(
        "path", location
    ).saveAsTable(table)
    return spark.table(table)


ZONE_LOOKUP_LOAD_SQL = """
SELECT CAST(LocationID AS VARCHAR) AS LocationID, Borough, Zone, service_zone FROM taxi_zones
"""

RAW_LAKE_LANDING_SQL = """
SELECT 'yellow' AS service, regexp_extract(source_file, '_(\\d{4}-\\d{2})', 1) AS month, COUNT(*) AS rows FROM yellow_trips GROUP BY 2
UNION ALL SELECT 'green', regexp_extract(source_file, '_(\\d{4}-\\d{2})', 1), COUNT(*) FROM green_trips GROUP BY 2
UNION ALL SELECT 'fhv', regexp_extract(source_file, '_(\\d{4}-\\d{2})', 1), COUNT(*) FROM fhv_trips GROUP BY 2
"""

PARQUET_REWRITE_SQL = """
SELECT * FROM yellow_trips WHERE regexp_extract(source_file, '_(\\d{4}-\\d{2})', 1) = '2024-11'
"""

TRIPS_TO_DATABASE_SQL = """
SELECT * EXCLUDE (source_file) FROM yellow_trips WHERE regexp_extract(source_file, '_(\\d{4}-\\d{2})', 1) = '2024-01'
"""
