"""Idempotent monthly loading of trip files.

A monthly file is the set of trip rows whose `source_file` names it.  Each
row gets a fingerprint (`unique_row_id`) and the file name it came from;
the merged table inserts a row only if no earlier file brought its
fingerprint.  Loads are reruns-safe: loading a month twice adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.text import md5_bytes, md5_hex
from cabwise.functions.timefn import file_month, in_range, local_as_utc, local_text
from cabwise.operators.merge import (
    earliest_batch_rows,
    ensure_table,
    new_rows,
    partitions_to_probe,
    probe_filter,
)
from cabwise.schemas import LAYOUTS, TIME_COLUMNS, ddl
from cabwise.session import run_folder
from cabwise.sources.trips import from_months, trips

MONTH_PART = "pickup_month"


def fingerprint_fields(service: str) -> list[tuple[Column, str]]:
    """The seven fingerprinted fields, in order: vendor, pickup, dropoff,
    pickup zone, dropoff zone, fare, distance."""
    pickup, dropoff = TIME_COLUMNS[service]
    return [
        (F.col("VendorID"), "bigint"),
        (F.col(pickup), "timestamp"),
        (F.col(dropoff), "timestamp"),
        (F.col("PULocationID"), "bigint"),
        (F.col("DOLocationID"), "bigint"),
        (F.col("fare_amount"), "double"),
        (F.col("trip_distance"), "double"),
    ]


def stamp(rows: DataFrame, service: str, separator: str = "") -> DataFrame:
    """Add `unique_row_id` and `filename` (source file without .gz) in front."""
    layout_cols = [name for name, _ in LAYOUTS[service]]
    return rows.select(
        md5_hex(fingerprint_fields(service), separator).alias("unique_row_id"),
        F.regexp_replace("source_file", r"\.gz$", "").alias("filename"),
        *layout_cols,
    )


def _month_of(c: Column) -> Column:
    return local_text(c, 7)


def merged_schema(service: str) -> str:
    return "unique_row_id string, filename string, " + ddl(LAYOUTS[service]) + f", {MONTH_PART} string"


def load_month(
    spark: SparkSession, source: DataFrame, service: str, month: str, target: str, staging: str
) -> None:
    """Load one monthly file into the merged table at `target`.

    Creates the target and staging tables if missing, replaces the staging
    table with the file's stamped rows, then appends the rows whose
    fingerprint the target does not hold.
    """
    pickup, dropoff = TIME_COLUMNS[service]
    ensure_table(spark, target, merged_schema(service), MONTH_PART)
    stamped = stamp(from_months(source, service, [month]), service).withColumn(MONTH_PART, _month_of(F.col(pickup)))
    # The staging table holds exactly one file: it is replaced, never appended.
    stamped.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    probe = partitions_to_probe(staged, MONTH_PART, _month_of(F.col(dropoff)))
    existing = spark.read.schema(merged_schema(service)).parquet(target).filter(probe_filter(MONTH_PART, probe))
    inserted = new_rows(staged, existing)
    inserted.hint("rebalance", MONTH_PART).write.mode("append").partitionBy(MONTH_PART).parquet(target)


def file_months(source: DataFrame) -> list[str]:
    """Months named by the source files, oldest first (one entry per file)."""
    rows = source.select(file_month(F.col("source_file")).alias("m")).distinct().collect()
    return sorted(r["m"] for r in rows)


def read_merged(spark: SparkSession, target: str, service: str) -> DataFrame:
    cols = ["unique_row_id", "filename"] + [name for name, _ in LAYOUTS[service]]
    return spark.read.schema(merged_schema(service)).parquet(target).select(*cols)


def monthly_trip_merge(
    spark: SparkSession,
    tables: str,
    service: str = "yellow",
    months: list[str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Load a service's monthly files one by one, oldest first, into a merged table."""
    source = trips(spark, tables, service)
    folder = run_folder(spark, f"merge_{service}")
    target = target or f"{folder}/target"
    staging = f"{folder}/staging"
    for month in sorted(months or file_months(source)):
        load_month(spark, source, service, month, target, staging)
    return read_merged(spark, target, service)


def merge_staged(spark: SparkSession, staged: DataFrame, service: str, target: str, order_col: str) -> None:
    """Insert the stamped rows of many files, read from a table, in a single job.

    Equal to loading the files one by one in the order of `order_col`: for each
    fingerprint not yet in the target, all rows of its earliest file are inserted.
    """
    ensure_table(spark, target, merged_schema(service), MONTH_PART)
    earliest = earliest_batch_rows(staged, order_col)
    probe = partitions_to_probe(staged, MONTH_PART, _month_of(F.col(TIME_COLUMNS[service][1])))
    existing = spark.read.schema(merged_schema(service)).parquet(target).filter(probe_filter(MONTH_PART, probe))
    columns = existing.columns
    new_rows(earliest, existing).select(columns).hint("rebalance", MONTH_PART).write.mode("append").partitionBy(MONTH_PART).parquet(target)


def backfill_service(
    spark: SparkSession, source: DataFrame, service: str, months: list[str], target: str
) -> None:
    """Load many months of one service in a single job, as if one by one in order."""
    stamped = (
        stamp(from_months(source, service, months), service)
        .withColumn(MONTH_PART, _month_of(F.col(TIME_COLUMNS[service][0])))
        .withColumn("__file_month", file_month(F.col("filename")))
    )
    # Stage the stamped batch once; fingerprints are never computed twice.
    staged_path = run_folder(spark, f"backfill_{service}_staging")
    stamped.write.parquet(staged_path)
    merge_staged(spark, spark.read.parquet(staged_path), service, target, "__file_month")


def _months_between(first: str, last: str) -> list[str]:
    y, m = (int(p) for p in first.split("-"))
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def trip_backfill(
    spark: SparkSession,
    tables: str,
    services: tuple[str, ...] = ("yellow", "green"),
    first_month: str | None = None,
    last_month: str | None = None,
    targets: dict[str, str] | None = None,
) -> DataFrame:
    """Backfill services over an inclusive month range, one job per service."""
    out = None
    for service in services:
        source = trips(spark, tables, service)
        months = file_months(source)
        if first_month or last_month:
            chosen = set(_months_between(first_month or months[0], last_month or months[-1]))
            months = [m for m in months if m in chosen]
        target = (targets or {}).get(service) or f"{run_folder(spark, f'backfill_{service}')}/target"
        backfill_service(spark, source, service, months, target)
        pickup, dropoff = TIME_COLUMNS[service]
        merged = spark.read.schema(merged_schema(service)).parquet(target).select(
            F.lit(service).alias("service_type"),
            "unique_row_id",
            "filename",
            "VendorID",
            F.col(pickup).alias("pickup_datetime"),
            F.col(dropoff).alias("dropoff_datetime"),
            "PULocationID",
            "DOLocationID",
            "trip_distance",
            "fare_amount",
            "total_amount",
        )
        out = merged if out is None else out.unionByName(merged)
    return out


def file_load_reconciliation(spark: SparkSession, tables: str, service: str = "yellow") -> DataFrame:
    """Per monthly file: rows offered, rows the merge inserts, rows skipped.

    Computed in one pass with the same earliest-file rule the merge uses,
    so the inserted counts add up to the merged table's size.
    """
    stamped = stamp(trips(spark, tables, service), service).withColumn(
        "__file_month", file_month(F.col("filename"))
    )
    # One line of aggregates: rows per fingerprint and file, then each fingerprint's files side by side.
    per_file = stamped.groupBy("unique_row_id", "filename").agg(F.min("__file_month").alias("m"), F.count(F.lit(1)).alias("n"))
    per_id = per_file.groupBy("unique_row_id").agg(
        F.min("m").alias("first"), F.collect_list(F.struct("filename", "m", "n")).alias("files")
    )
    out = per_id.select("first", F.inline("files")).groupBy("filename").agg(
        F.sum("n").alias("source_rows"),
        F.sum(F.when(F.col("m") == F.col("first"), F.col("n")).otherwise(F.lit(0))).alias("inserted_rows"),
    )
    return out.select(
        "filename",
        F.col("source_rows").cast("bigint").alias("source_rows"),
        F.col("inserted_rows").cast("bigint").alias("inserted_rows"),
        (F.col("source_rows") - F.col("inserted_rows")).cast("bigint").alias("skipped_rows"),
    )


def fingerprint_collisions(spark: SparkSession, tables: str, service: str = "yellow") -> DataFrame:
    """Fingerprints shared by rows whose fingerprinted values differ."""
    source = trips(spark, tables, service)
    fields = [c for c, _ in fingerprint_fields(service)]
    keyed = source.select(md5_hex(fingerprint_fields(service)).alias("unique_row_id"), *fields)
    variants = keyed.groupBy("unique_row_id", *[c for c in keyed.columns[1:]]).agg(F.count(F.lit(1)).alias("n"))
    out = variants.groupBy("unique_row_id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows")
    )
    return out.filter(F.col("variants") >= 2)


def staging_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Yellow staging rows with exact duplicates (all columns) collapsed."""
    return trips(spark, tables, "yellow").dropDuplicates()


# ---------------------------------------------------------------- warehouse

MONEY = "decimal(38,9)"

#: Rows in each part of a monthly file, about a second's work for the task that reads it.
FILE_ROWS = 50_000

#: Columns that the warehouse takes from each service's files, with their types there.
WAREHOUSE_LAYOUTS = {
    "yellow": [
        ("VendorID", "string"), ("tpep_pickup_datetime", "timestamp"), ("tpep_dropoff_datetime", "timestamp"),
        ("passenger_count", "bigint"), ("trip_distance", MONEY), ("PULocationID", "string"), ("DOLocationID", "string"),
        ("payment_type", "bigint"), ("fare_amount", MONEY), ("tip_amount", MONEY), ("total_amount", MONEY),
    ],
    "green": [
        ("VendorID", "string"), ("lpep_pickup_datetime", "timestamp"), ("lpep_dropoff_datetime", "timestamp"),
        ("store_and_fwd_flag", "string"), ("RatecodeID", "string"), ("PULocationID", "string"), ("DOLocationID", "string"),
        ("passenger_count", "bigint"), ("trip_distance", MONEY), ("fare_amount", MONEY), ("extra", MONEY), ("mta_tax", MONEY),
        ("tip_amount", MONEY), ("tolls_amount", MONEY), ("ehail_fee", MONEY), ("improvement_surcharge", MONEY),
        ("total_amount", MONEY), ("payment_type", "bigint"), ("trip_type", "string"), ("congestion_surcharge", MONEY),
    ],
}


def warehouse_columns(service: str) -> list[tuple[str, str, str]]:
    """Name, type and description of the target's columns: how this load makes each value."""
    in_id = {"VendorID", "PULocationID", "DOLocationID", *TIME_COLUMNS[service]}
    made = {
        "string": "text as in the file, codes as digits", "bigint": "whole number, fractions cut off",
        "timestamp": "the file's local time, read as UTC", MONEY: "exact decimal, rounded to 9 places; not-a-number is null",
    }
    return [
        ("unique_row_id", "binary", "MD5 of five columns; the merge skips rows whose id an earlier file brought"),
        ("filename", "string", "file that brought the row, without .gz"),
        *((name, kind, made[kind] + ("; part of unique_row_id" if name in in_id else "")) for name, kind in WAREHOUSE_LAYOUTS[service]),
        ("pickup_date", "date", "partition of the table: the pickup's date"),
    ]


def warehouse_rows(month_rows: DataFrame, service: str = "yellow") -> DataFrame:
    """Warehouse typing of a service's rows, with the five-field binary fingerprint."""
    pickup, dropoff = TIME_COLUMNS[service]
    typed = lambda name, kind: local_as_utc(F.col(name)) if kind == "timestamp" else F.col(name).try_cast(kind)
    return month_rows.select(
        md5_bytes(fingerprint_fields(service)[:5]).alias("unique_row_id"),
        F.regexp_replace("source_file", r"\.gz$", "").alias("filename"),
        *(typed(name, kind).alias(name) for name, kind in WAREHOUSE_LAYOUTS[service]),
        F.to_date(pickup).alias("pickup_date"),
        F.to_date(dropoff).alias("__dropoff_date"),
    )


def _sql_text(text: str) -> str:
    """Escape text for a single-quoted SQL literal."""
    return text.replace("\\", "\\\\").replace("'", "\\'")


def create_warehouse_target(spark: SparkSession, name: str, location: str, service: str = "yellow") -> None:
    cols = ", ".join(f"`{c}` {t} COMMENT '{_sql_text(d)}'" for c, t, d in warehouse_columns(service))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY (pickup_date) LOCATION '{location}'"
    )


def warehouse_load_month(spark: SparkSession, service: str, file_name: str, files: str, target: str, folder: str) -> None:
    """Load one monthly file: external table over it, monthly table replaced from that, merge.

    `files` holds a folder `source_file=<name>` for each file.
    """
    spark.sql(f"DROP TABLE IF EXISTS {target}_ext")
    spark.sql(f"CREATE TABLE {target}_ext ({ddl(LAYOUTS[service])}) USING parquet LOCATION '{files}/source_file={file_name}'")
    rows = warehouse_rows(spark.table(f"{target}_ext").withColumn("source_file", F.lit(file_name)), service)
    spark.sql(f"DROP TABLE IF EXISTS {target}_month")
    rows.write.option("path", f"{folder}/monthly/{file_name}").mode("overwrite").saveAsTable(f"{target}_month")
    monthly = spark.table(f"{target}_month")
    probe = partitions_to_probe(
        monthly.withColumnRenamed("pickup_date", "__p"), "__p", F.col("__dropoff_date")
    )
    existing = spark.table(target).filter(probe_filter("pickup_date", probe))
    inserted = new_rows(monthly, existing).select(*[c for c, _, _ in warehouse_columns(service)])
    inserted.hint("rebalance", "pickup_date").write.insertInto(target)


def warehouse_merge(spark: SparkSession, source: DataFrame, service: str, name: str, months: list[str] | None = None) -> DataFrame:
    """Load a service's monthly files, in order, into the day-partitioned table `name`.

    The table is created if missing; months it already holds add nothing.
    """
    folder = run_folder(spark, f"warehouse_{service}")
    create_warehouse_target(spark, name, f"{folder}/target", service)
    if months:
        source = from_months(source, service, months)
    layout = [c for c, _ in LAYOUTS[service]]
    # A month in one file would be typed and fingerprinted by one task, while the other months wait.
    (
        source.select(*layout, "source_file").hint("rebalance", "source_file")
        .write.option("maxRecordsPerFile", FILE_ROWS).partitionBy("source_file").parquet(f"{folder}/files")
    )
    names = [r[0] for r in source.select("source_file").distinct().collect()]
    for file_name in sorted(names):
        warehouse_load_month(spark, service, file_name, f"{folder}/files", name, folder)
    return spark.table(name)


def warehouse_trip_merge(
    spark: SparkSession, tables: str, months: list[str] | None = None, name: str = "yellow_tripdata_wh"
) -> DataFrame:
    """Warehouse load of yellow months into a new table."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return warehouse_merge(spark, trips(spark, tables, "yellow"), "yellow", name, months)


def green_warehouse_merge(
    spark: SparkSession, tables: str, months: list[str] | None = None, name: str = "green_tripdata_wh"
) -> DataFrame:
    """Warehouse load of green months into a new table."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return warehouse_merge(spark, trips(spark, tables, "green"), "green", name, months)


# ---------------------------------------------------------- interval refresh


def _distinct_rows(source: DataFrame) -> DataFrame:
    return source.dropDuplicates()


def refresh_interval(
    spark: SparkSession,
    rows: DataFrame,
    name: str,
    lower: dt.datetime,
    upper: dt.datetime,
    scratch: str,
    full_refresh: bool = False,
) -> None:
    """Replace the rows of [lower, upper) in a day-partitioned table.

    Only the days the interval touches are rewritten: rows of those days
    that fall outside the interval are kept, and days left without rows are
    overwritten with nothing.  `full_refresh` rebuilds the whole table.
    """
    pickup = F.col("tpep_pickup_datetime")
    dated = rows.withColumn("pickup_date", F.to_date(pickup))
    if full_refresh:
        dated.hint("rebalance", "pickup_date").write.mode("overwrite").format("parquet").partitionBy("pickup_date").saveAsTable(name)
        return
    first_day, last_day = lower.date(), (upper - dt.timedelta(microseconds=1)).date()
    days = (F.col("pickup_date") >= F.lit(first_day)) & (F.col("pickup_date") <= F.lit(last_day))
    current = spark.table(name).filter(days)
    kept = current.filter(~in_range(pickup, lower, upper))
    fresh = dated.filter(in_range(pickup, lower, upper))
    # Materialize first: the table cannot be read and overwritten in one job.
    kept.unionByName(fresh).write.mode("overwrite").parquet(scratch)
    replacement = spark.read.parquet(scratch)
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key)
    spark.conf.set(mode_key, "dynamic")
    try:
        replacement.select(*spark.table(name).columns).hint("rebalance", "pickup_date").write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set(mode_key, previous)
    written = {r["pickup_date"] for r in replacement.select("pickup_date").distinct().collect()}
    before = {r["pickup_date"] for r in current.select("pickup_date").distinct().collect()}
    nothing = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in spark.table(name).schema.fields
        if f.name != "pickup_date"
    )
    for day in sorted(before - written):
        # Overwriting a day's partition with no rows clears it.
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (pickup_date = DATE'{day.isoformat()}') "
            f"SELECT * FROM (SELECT {nothing}) WHERE false"
        )


def interval_refresh(
    spark: SparkSession,
    tables: str,
    cutoff: str = "2024-06",
    start: str = "2024-05-01",
    end: str = "2024-07-01",
    name: str = "yellow_trips_by_day",
) -> DataFrame:
    """Build a day-partitioned table from files up to `cutoff`, then refresh [start, end)."""
    folder = run_folder(spark, "interval_refresh")
    source = trips(spark, tables, "yellow")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    early = _distinct_rows(source.filter(F.col("source_file") < F.lit(f"yellow_tripdata_{cutoff}~")))
    (
        early.withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
        .hint("rebalance", "pickup_date")
        .write.format("parquet")
        .partitionBy("pickup_date")
        .option("path", f"{folder}/target")
        .saveAsTable(name)
    )
    lower, upper = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end)
    refresh_interval(spark, _distinct_rows(source), name, lower, upper, f"{folder}/scratch")
    return spark.table(name).drop("pickup_date")


# Reference SQL (DuckDB).  Number text: plain decimal without trailing zeros.

def _num_text(c: str) -> str:
    return (
        f"CASE WHEN isnan({c}) THEN 'NaN' ELSE "
        f"rtrim(rtrim(CAST(CAST({c} AS DECIMAL(38,10)) AS VARCHAR), '0'), '.') END"
    )


def _ts_text(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"


def _fingerprint_sql(prefix: str, seven: bool = True) -> str:
    parts = [
        "CAST(VendorID AS VARCHAR)",
        _ts_text(f"{prefix}_pickup_datetime"),
        _ts_text(f"{prefix}_dropoff_datetime"),
        "CAST(PULocationID AS VARCHAR)",
        "CAST(DOLocationID AS VARCHAR)",
    ]
    if seven:
        parts += [_num_text("fare_amount"), _num_text("trip_distance")]
    return "md5(" + " || ".join(f"coalesce({p}, '')" for p in parts) + ")"


_YELLOW_STAMPED = f"""
SELECT {_fingerprint_sql('tpep')} AS unique_row_id, regexp_replace(source_file, '\\.gz$', '') AS filename,
       regexp_extract(source_file, '_(\\d{{4}}-\\d{{2}})', 1) AS fm, *
FROM yellow_trips
"""

_GREEN_STAMPED = f"""
SELECT {_fingerprint_sql('lpep')} AS unique_row_id, regexp_replace(source_file, '\\.gz$', '') AS filename,
       regexp_extract(source_file, '_(\\d{{4}}-\\d{{2}})', 1) AS fm, *
FROM green_trips
"""

MONTHLY_TRIP_MERGE_SQL = f"""
WITH s AS ({_YELLOW_STAMPED}), k AS (
  SELECT *, min(fm) OVER (PARTITION BY unique_row_id) AS first_fm FROM s
)
SELECT unique_row_id, filename, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge
FROM k WHERE fm = first_fm
"""

TRIP_BACKFILL_SQL = f"""
WITH y AS ({_YELLOW_STAMPED}), g AS ({_GREEN_STAMPED}),
ky AS (SELECT *, min(fm) OVER (PARTITION BY unique_row_id) AS first_fm FROM y),
kg AS (SELECT *, min(fm) OVER (PARTITION BY unique_row_id) AS first_fm FROM g)
SELECT 'yellow' AS service_type, unique_row_id, filename, VendorID, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID, trip_distance, fare_amount,
       total_amount
FROM ky WHERE fm = first_fm
UNION ALL
SELECT 'green', unique_row_id, filename, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       PULocationID, DOLocationID, trip_distance, fare_amount, total_amount
FROM kg WHERE fm = first_fm
"""

FILE_LOAD_RECONCILIATION_SQL = f"""
WITH s AS ({_YELLOW_STAMPED}), k AS (
  SELECT *, min(fm) OVER (PARTITION BY unique_row_id) AS first_fm FROM s
)
SELECT filename, COUNT(*) AS source_rows, COUNT(*) FILTER (WHERE fm = first_fm) AS inserted_rows,
       COUNT(*) FILTER (WHERE fm <> first_fm) AS skipped_rows
FROM k GROUP BY filename
"""

FINGERPRINT_COLLISIONS_SQL = f"""
WITH s AS ({_YELLOW_STAMPED}), v AS (
  SELECT unique_row_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
         DOLocationID, fare_amount, trip_distance, COUNT(*) AS n
  FROM s GROUP BY ALL
)
SELECT unique_row_id, COUNT(*) AS variants, SUM(n) AS rows FROM v
GROUP BY unique_row_id HAVING COUNT(*) >= 2
"""

STAGING_DEDUP_SQL = "SELECT DISTINCT * FROM yellow_trips"

INTERVAL_REFRESH_SQL = """
WITH d AS (SELECT DISTINCT * FROM yellow_trips),
early AS (
  SELECT DISTINCT * FROM yellow_trips
  WHERE regexp_extract(source_file, '_(\\d{4}-\\d{2})', 1) <= '2024-06'
)
SELECT * FROM early
WHERE tpep_pickup_datetime IS NULL OR tpep_pickup_datetime < TIMESTAMP '2024-05-01'
   OR tpep_pickup_datetime >= TIMESTAMP '2024-07-01'
UNION ALL
SELECT * FROM d
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-05-01' AND tpep_pickup_datetime < TIMESTAMP '2024-07-01'
"""

WAREHOUSE_TRIP_MERGE_SQL = f"""
WITH s AS (
  SELECT unhex({_fingerprint_sql('tpep', seven=False)}) AS unique_row_id,
         regexp_replace(source_file, '\\.gz$', '') AS filename,
         regexp_extract(source_file, '_(\\d{{4}}-\\d{{2}})', 1) AS fm, *
  FROM yellow_trips
), k AS (SELECT *, min(fm) OVER (PARTITION BY unique_row_id) AS first_fm FROM s)
SELECT unique_row_id, filename, CAST(VendorID AS VARCHAR) AS VendorID,
       timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
       timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime, passenger_count,
       CAST(trip_distance AS DECIMAL(38,9)) AS trip_distance, CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(DOLocationID AS VARCHAR) AS DOLocationID, payment_type,
       CAST(fare_amount AS DECIMAL(38,9)) AS fare_amount, CAST(tip_amount AS DECIMAL(38,9)) AS tip_amount,
       CAST(total_amount AS DECIMAL(38,9)) AS total_amount, CAST(tpep_pickup_datetime AS DATE) AS pickup_date
FROM k WHERE fm = first_fm
"""

GREEN_WAREHOUSE_MERGE_SQL = f"""
WITH s AS (
  SELECT unhex({_fingerprint_sql('lpep', seven=False)}) AS unique_row_id,
         regexp_replace(source_file, '\\.gz$', '') AS filename,
         regexp_extract(source_file, '_(\\d{{4}}-\\d{{2}})', 1) AS fm, *
  FROM green_trips
), k AS (SELECT *, min(fm) OVER (PARTITION BY unique_row_id) AS first_fm FROM s)
SELECT unique_row_id, filename, CAST(VendorID AS VARCHAR), timezone('UTC', lpep_pickup_datetime),
       timezone('UTC', lpep_dropoff_datetime), store_and_fwd_flag, CAST(RatecodeID AS VARCHAR),
       CAST(PULocationID AS VARCHAR), CAST(DOLocationID AS VARCHAR),
       CASE WHEN NOT isnan(passenger_count) THEN CAST(trunc(passenger_count) AS BIGINT) END,
       {", ".join(f"TRY_CAST({c} AS DECIMAL(38,9))" for c in ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount"))},
       payment_type, CAST(trip_type AS VARCHAR), TRY_CAST(congestion_surcharge AS DECIMAL(38,9)),
       CAST(lpep_pickup_datetime AS DATE)
FROM k WHERE fm = first_fm
"""


def empty_table(spark: SparkSession, name: str) -> None:
    """Remove every row of a catalog table and keep its schema."""
    spark.sql(f"TRUNCATE TABLE {name}")
