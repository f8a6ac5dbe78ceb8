"""For-hire vehicle trips: staging model, per-base statistics, yearly table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.timefn import file_month_start, month_start, parse_local_time
from cabwise.session import run_folder
from cabwise.sources.trips import from_months, trips

RAW_COLUMNS = [
    "dispatching_base_num", "pickup_datetime", "dropoff_datetime", "PUlocationID",
    "DOlocationID", "SR_Flag", "Affiliated_base_number",
]


def base_key(c: Column) -> Column:
    """A dispatching base with case and surrounding white space ignored."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def stage_fhv(raw: DataFrame) -> DataFrame:
    """The staging model: drop rows without a base, type the times, rename."""
    return raw.filter(F.col("dispatching_base_num").isNotNull()).select(
        "dispatching_base_num",
        parse_local_time(F.col("pickup_datetime")).alias("pickup_datetime"),
        parse_local_time(F.col("dropoff_datetime")).alias("dropoff_datetime"),
        F.col("PUlocationID").alias("pickup_location_id"),
        F.col("DOlocationID").alias("dropoff_location_id"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_num"),
    )


def null_base_rows(staged: DataFrame) -> DataFrame:
    """Validation query: staged rows with a null base (must be 0)."""
    return staged.agg(F.count_if(F.col("dispatching_base_num").isNull()).alias("null_bases"))


def fhv_staging(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the staging table, validate it, and return it read back."""
    output = output or run_folder(spark, "fhv_staging")
    stage_fhv(trips(spark, tables, "fhv")).write.mode("overwrite").parquet(output)
    staged = spark.read.parquet(output)
    bad = null_base_rows(staged).first()["null_bases"]
    if bad:
        raise ValueError(f"staging holds {bad} rows without a dispatching base")
    return staged


def fhv_base_month_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per base and pickup month, with the share that has a pickup zone.

    A base that dispatches a fifth of all trips is still one small row per
    month: the count is combined inside each task before the exchange.
    """
    staged = stage_fhv(trips(spark, tables, "fhv")).filter(F.col("pickup_datetime").isNotNull())
    out = staged.groupBy(
        base_key(F.col("dispatching_base_num")).alias("base"),
        month_start(F.col("pickup_datetime")).alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("pickup_location_id").alias("located_trips"),
    )
    return out.withColumn("located_share", F.col("located_trips") / F.col("trips"))


def approx_distinct_bases(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct bases per file month (HyperLogLog++, error `rsd`)."""
    raw = trips(spark, tables, "fhv")
    base = base_key(F.col("dispatching_base_num"))
    base = F.when(base != F.lit(""), base)
    out = raw.groupBy(file_month_start(F.col("source_file")).alias("month")).agg(
        F.approx_count_distinct(base, rsd).alias("bases"),
        F.count(F.lit(1)).alias("trips"),
        F.count(base).alias("named"),
    )
    return out.filter(F.col("named") > 0).select("month", "bases", "trips")


def fhv_year_to_parquet(
    spark: SparkSession, tables: str, year: int = 2023, location: str | None = None
) -> DataFrame:
    """Write one year of for-hire files to Parquet as table fhv_tripdata_{year}."""
    location = location or run_folder(spark, f"fhv_tripdata_{year}")
    raw = trips(spark, tables, "fhv")
    rows = from_months(raw, "fhv", [f"{year}-{month:02d}" for month in range(1, 13)]).select(*RAW_COLUMNS)
    name = f"fhv_tripdata_{year}"
    rows.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


FHV_STAGING_SQL = """
SELECT dispatching_base_num,
       try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       PUlocationID AS pickup_location_id, DOlocationID AS dropoff_location_id,
       SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_num
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

FHV_BASE_MONTH_TRIPS_SQL = f"""
WITH s AS ({FHV_STAGING_SQL})
SELECT upper(trim(dispatching_base_num)) AS base,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       COUNT(*) AS trips, COUNT(pickup_location_id) AS located_trips,
       COUNT(pickup_location_id) / COUNT(*) AS located_share
FROM s WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""

FHV_YEAR_TO_PARQUET_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, PUlocationID, DOlocationID,
       SR_Flag, Affiliated_base_number
FROM fhv_trips WHERE regexp_extract(source_file, '_(\\d{4})-\\d{2}', 1) = '2023'
"""
