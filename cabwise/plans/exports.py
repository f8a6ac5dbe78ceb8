"""The zone revenue mart built straight from the raw CSV exports.

One run checks every line, sets the bad ones aside, merges the files of each
service without loading a trip twice, and replaces the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.text import md5_hex
from cabwise.functions.timefn import local_text, month_start
from cabwise.plans.csv_files import LAYOUT_BY_SERVICE, checked_rows
from cabwise.plans.loading import MONEY, MONTH_PART, fingerprint_fields, merge_staged, read_merged
from cabwise.schemas import TIME_COLUMNS, names
from cabwise.session import run_folder
from cabwise.sources.csv_lines import csv_lines
from cabwise.sources.trips import zone_names, zones


def stage_exports(spark: SparkSession, lines: DataFrame, service: str) -> DataFrame:
    """Parse a service's lines once, into a table split in accepted and rejected ones."""
    rows = checked_rows(lines, service)
    staged = rows.select(
        md5_hex(fingerprint_fields(service)).alias("unique_row_id"),
        F.col("file_name").alias("filename"),
        "line_no",
        F.when(F.col("rejected"), F.col("text")).alias("text"),
        *names(LAYOUT_BY_SERVICE[service]),
        local_text(F.col(TIME_COLUMNS[service][0]), 7).alias(MONTH_PART),
        "rejected",
    )
    path = run_folder(spark, f"exports_{service}_staging")
    staged.write.partitionBy("rejected").parquet(path)
    return spark.read.schema(staged.schema).parquet(path)


def exact_zone_revenue(fact: DataFrame, zone_df: DataFrame) -> DataFrame:
    """Trips and exact revenue per service, pickup month and pickup zone name.

    Trips are summed per zone ID first, so only these sums meet the zone lookup.
    """
    per_id = (
        fact.filter(F.col("pickup").isNotNull())
        .groupBy("service_type", month_start(F.col("pickup")).alias("revenue_month"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("total_amount").try_cast(MONEY)).alias("revenue"))
    )
    named = per_id.join(zone_names(zone_df, "pu", ("Zone",)), F.col("PULocationID") == F.col("pu_id"), "left")
    return named.groupBy("service_type", "revenue_month", F.col("pu_zone").alias("pickup_zone")).agg(
        F.sum("trips").alias("trips"), F.sum("revenue").cast(MONEY).alias("revenue")
    )


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder, then let the catalog table `name` point there."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    return spark.table(name)


def revenue_mart_from_exports(
    spark: SparkSession, tables: str, folder: str | None = None, name: str = "zone_revenue_from_exports"
) -> DataFrame:
    """Monthly revenue per service and pickup zone, from the raw CSV exports.

    `folder` holds the merged trips of each service; run again with the same
    one, files already loaded add nothing.  Bad lines go to the table
    `<name>_rejected` with their file and line number.
    """
    folder = folder or run_folder(spark, name)
    lines = csv_lines(spark, tables)
    fact = rejected = None
    for service in LAYOUT_BY_SERVICE:
        staged = stage_exports(spark, lines, service)
        merge_staged(spark, staged.filter(~F.col("rejected")), service, f"{folder}/{service}", "filename")
        merged = read_merged(spark, f"{folder}/{service}", service).select(
            F.lit(service.capitalize()).alias("service_type"),
            F.col(TIME_COLUMNS[service][0]).alias("pickup"), "PULocationID", "total_amount",
        )
        bad = staged.filter("rejected").select(F.col("filename").alias("file_name"), "line_no", "text")
        fact = merged if fact is None else fact.unionByName(merged)
        rejected = bad if rejected is None else rejected.unionByName(bad)
    replace_table(rejected, f"{name}_rejected")
    return replace_table(exact_zone_revenue(fact, zones(spark, tables)), name)


# Reference SQL (DuckDB): fields by position, typed as in the layouts.

_SQL_VALUES = {
    "bigint": "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS BIGINT) END",
    "double": "CASE WHEN regexp_full_match({0}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({0} AS DOUBLE) END",
    "timestamp_ntz": "CASE WHEN length({0}) = 19 THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END",
    "string": "nullif({0}, '')",
}


def _loaded_sql(service: str) -> str:
    layout, (pickup, dropoff) = LAYOUT_BY_SERVICE[service], TIME_COLUMNS[service]
    values = ", ".join(f"{_SQL_VALUES[kind].format(f'f[{i}]')} AS {name}" for i, (name, kind) in enumerate(layout, 1))
    lost = " OR ".join(f"(f[{i}] <> '' AND {name} IS NULL)" for i, (name, _) in enumerate(layout, 1))
    number = "rtrim(rtrim(CAST(CAST({0} AS DECIMAL(38,10)) AS VARCHAR), '0'), '.')"
    parts = [
        "CAST(VendorID AS VARCHAR)", f"strftime({pickup}, '%Y-%m-%d %H:%M:%S')", f"strftime({dropoff}, '%Y-%m-%d %H:%M:%S')",
        "CAST(PULocationID AS VARCHAR)", "CAST(DOLocationID AS VARCHAR)", number.format("fare_amount"), number.format("trip_distance"),
    ]
    key = " || ".join(f"coalesce({p}, '')" for p in parts)
    return f"""
    SELECT '{service.capitalize()}' AS service_type, {pickup} AS pickup, PULocationID, total_amount
    FROM (SELECT *, {values} FROM fields WHERE starts_with(file_name, '{service}_') AND len(f) = {len(layout)})
    WHERE NOT ({lost})
    QUALIFY file_name = min(file_name) OVER (PARTITION BY {key})"""


REVENUE_MART_FROM_EXPORTS_SQL = f"""
WITH texts AS (
  SELECT file_name, regexp_replace(line, '\\r$', '') AS text FROM trip_csv_lines WHERE line_no > 1
), fields AS (
  SELECT file_name, list_transform(
    regexp_extract_all(',' || text, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1), lambda x: regexp_replace(x, '^"(.*)"$', '\\1')
  ) AS f FROM texts WHERE text <> ''
), loaded AS ({_loaded_sql("yellow")}
    UNION ALL {_loaded_sql("green")}
)
SELECT service_type, CAST(date_trunc('month', pickup) AS DATE) AS revenue_month, Zone AS pickup_zone,
       count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS revenue
FROM loaded LEFT JOIN taxi_zones ON PULocationID = LocationID
WHERE pickup IS NOT NULL GROUP BY ALL
"""
