"""The unified trip fact table and the revenue marts built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.functions.timefn import in_range, month_bounds, month_start
from cabwise.operators.ranking import top_rows
from cabwise.plans.fhv import stage_fhv
from cabwise.session import run_folder
from cabwise.sources.trips import trips, zone_names, zones

UNIONED_COLUMNS = [
    "service_type", "VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID",
    "DOLocationID", "passenger_count", "trip_distance", "payment_type", "fare_amount",
    "tip_amount", "total_amount", "source_file",
]


def _service_frame(df: DataFrame, service_type: str, pickup: str, dropoff: str) -> DataFrame:
    return df.select(
        F.lit(service_type).alias("service_type"),
        "VendorID",
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        "PULocationID",
        "DOLocationID",
        F.col("passenger_count").cast("double").alias("passenger_count"),
        "trip_distance",
        "payment_type",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "source_file",
    )


def unify_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Yellow and green trips as one fact table with `service_type`.

    A filter on `service_type` downstream removes the other branch at plan
    time, and pickup filters reach each service's Parquet scan.
    """
    return _service_frame(yellow, "Yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime").unionByName(
        _service_frame(green, "Green", "lpep_pickup_datetime", "lpep_dropoff_datetime")
    )


def load_unioned(spark: SparkSession, tables: str) -> DataFrame:
    return unify_trips(trips(spark, tables, "yellow"), trips(spark, tables, "green"))


def trips_unioned(spark: SparkSession, tables: str) -> DataFrame:
    """Every yellow and green trip, nothing filtered or deduplicated."""
    return load_unioned(spark, tables)


def zone_revenue_by_month(fact: DataFrame, zone_df: DataFrame, where: Column | None = None) -> DataFrame:
    """Total amount per pickup zone name, calendar month and service.

    Trips are first summed per zone ID (a partial aggregate that shrinks
    the data before any exchange), then joined to the small zone lookup
    and summed again per zone name, since names repeat across IDs.
    """
    rows = fact.filter(F.col("pickup_datetime").isNotNull())
    if where is not None:
        rows = rows.filter(where)
    per_id = rows.groupBy(
        "PULocationID",
        month_start(F.col("pickup_datetime")).alias("revenue_month"),
        "service_type",
    ).agg(F.sum("total_amount").alias("amount"))
    named = per_id.join(
        zone_names(zone_df, "pu", ("Zone",)), F.col("PULocationID") == F.col("pu_id"), "left"
    )
    return named.groupBy(
        F.col("pu_zone").alias("pickup_zone"), "revenue_month", "service_type"
    ).agg(F.sum("amount").alias("revenue_monthly_total_amount"))


def monthly_zone_revenue(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The monthly zone revenue mart, rebuilt in full and stored as a table.

    Each run replaces the stored mart (a full refresh from the trips, never
    an increment); the result is the stored table read back.
    """
    output = output or f"{run_folder(spark, 'fct_monthly_zone_revenue')}/table"
    mart = zone_revenue_by_month(load_unioned(spark, tables), zones(spark, tables))
    mart.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def top_zone_for_year(fact: DataFrame, zone_df: DataFrame, service_type: str, year: int) -> DataFrame:
    """The pickup zone name with the highest revenue for a service and year."""
    lower, upper = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    # A revenue month lies in the year exactly when the pickup does, so the
    # year becomes a pickup range that the Parquet scan can skip row groups on.
    where = (F.col("service_type") == F.lit(service_type)) & in_range(F.col("pickup_datetime"), lower, upper)
    # Summing the mart's monthly totals over the year equals summing the
    # year's trips directly, so the month grain is skipped: trips are summed
    # per zone ID, named, and summed again per zone name.
    per_id = fact.filter(where).groupBy("PULocationID").agg(F.sum("total_amount").alias("amount"))
    named = per_id.join(zone_names(zone_df, "pu", ("Zone",)), F.col("PULocationID") == F.col("pu_id"), "left")
    totals = named.groupBy(F.col("pu_zone").alias("pickup_zone")).agg(F.sum("amount").alias("total_revenue"))
    return top_rows(totals, [F.col("total_revenue").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last()])


def top_revenue_zone_year(
    spark: SparkSession, tables: str, service_type: str = "Green", year: int = 2024
) -> DataFrame:
    """Which pickup zone earned the most for one service in one year."""
    return top_zone_for_year(load_unioned(spark, tables), zones(spark, tables), service_type, year)


def service_month_trip_count(
    spark: SparkSession, tables: str, service_type: str = "Green", month: str = "2024-10"
) -> DataFrame:
    """Trips of one service that start in one calendar month."""
    lower, upper = month_bounds(month)
    fact = load_unioned(spark, tables)
    return fact.filter(
        (F.col("service_type") == F.lit(service_type)) & in_range(F.col("pickup_datetime"), lower, upper)
    ).agg(F.count(F.lit(1)).alias("total_trips"))


def zone_daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Trips, revenue and tips per service, pickup day and pickup zone."""
    fact = load_unioned(spark, tables).filter(F.col("pickup_datetime").isNotNull())
    return fact.groupBy(
        "service_type", F.to_date("pickup_datetime").alias("pickup_date"), "PULocationID"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
    )


def borough_flows_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly trips and mean distance between pickup and dropoff boroughs.

    Trips are reduced to zone pairs per month first; only that bounded
    table (months x zones x zones) meets the zone lookup.
    """
    fact = load_unioned(spark, tables).filter(F.col("pickup_datetime").isNotNull())
    distance = F.when(~F.isnan("trip_distance"), F.col("trip_distance"))
    pairs = fact.groupBy(
        month_start(F.col("pickup_datetime")).alias("month"), "PULocationID", "DOLocationID"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(distance).alias("dist_sum"),
        F.count(distance).alias("dist_n"),
    )
    zone_df = zones(spark, tables)
    named = pairs.join(
        zone_names(zone_df, "pu", ("Borough",)), F.col("PULocationID") == F.col("pu_id"), "left"
    ).join(zone_names(zone_df, "do", ("Borough",)), F.col("DOLocationID") == F.col("do_id"), "left")
    return named.groupBy(
        "month",
        F.col("pu_borough").alias("pickup_borough"),
        F.col("do_borough").alias("dropoff_borough"),
    ).agg(
        F.sum("n").alias("trips"),
        (F.sum("dist_sum") / F.sum("dist_n")).alias("avg_distance"),
    )


def credit_share_monthly(spark: SparkSession, tables: str, credit_code: int = 1) -> DataFrame:
    """Share of trips paid by credit card per service and month."""
    fact = load_unioned(spark, tables).filter(F.col("pickup_datetime").isNotNull())
    out = fact.groupBy("service_type", month_start(F.col("pickup_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("payment_type") == F.lit(credit_code)).alias("credit_trips"),
    )
    return out.withColumn("credit_share", F.col("credit_trips") / F.col("trips"))


def trip_distance_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of distance per service and month.

    `percentile_approx` keeps a bounded sketch per group and merges sketches
    across tasks, so a hot month never gathers its rows in one place.  Its
    rank error is at most trips / accuracy.
    """
    fact = load_unioned(spark, tables).filter(
        F.col("pickup_datetime").isNotNull()
        & F.col("trip_distance").isNotNull()
        & ~F.isnan("trip_distance")
    )
    q = F.percentile_approx("trip_distance", [0.5, 0.95], accuracy)
    out = fact.groupBy("service_type", month_start(F.col("pickup_datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q")
    )
    return out.select("service_type", "month", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# Reference SQL (DuckDB) for the queries above, over tables registered as
# views under their own names.

TRIPS_UNIONED_SQL = """
SELECT 'Yellow' AS service_type, VendorID, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, payment_type,
       fare_amount, tip_amount, total_amount, source_file
FROM yellow_trips
UNION ALL
SELECT 'Green', VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, payment_type, fare_amount, tip_amount, total_amount, source_file
FROM green_trips
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
WITH t AS ({TRIPS_UNIONED_SQL})
SELECT z.Zone AS pickup_zone, CAST(date_trunc('month', t.pickup_datetime) AS DATE) AS revenue_month,
       t.service_type, SUM(t.total_amount) AS revenue_monthly_total_amount
FROM t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
WHERE t.pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_REVENUE_ZONE_YEAR_SQL = f"""
WITH m AS ({MONTHLY_ZONE_REVENUE_SQL})
SELECT pickup_zone, SUM(revenue_monthly_total_amount) AS total_revenue
FROM m
WHERE service_type = 'Green' AND revenue_month >= DATE '2024-01-01' AND revenue_month < DATE '2025-01-01'
GROUP BY pickup_zone
ORDER BY total_revenue DESC NULLS LAST, pickup_zone ASC NULLS LAST
LIMIT 1
"""

SERVICE_MONTH_TRIP_COUNT_SQL = f"""
WITH t AS ({TRIPS_UNIONED_SQL})
SELECT COUNT(*) AS total_trips FROM t
WHERE service_type = 'Green' AND pickup_datetime >= TIMESTAMP '2024-10-01'
  AND pickup_datetime < TIMESTAMP '2024-11-01'
"""

ZONE_DAILY_REVENUE_SQL = f"""
WITH t AS ({TRIPS_UNIONED_SQL})
SELECT service_type, CAST(pickup_datetime AS DATE) AS pickup_date, PULocationID,
       COUNT(*) AS trips, SUM(total_amount) AS revenue, SUM(tip_amount) AS tips
FROM t WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

BOROUGH_FLOWS_MONTH_SQL = f"""
WITH t AS ({TRIPS_UNIONED_SQL})
SELECT CAST(date_trunc('month', t.pickup_datetime) AS DATE) AS month,
       pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, COUNT(*) AS trips,
       AVG(CASE WHEN NOT isnan(t.trip_distance) THEN t.trip_distance END) AS avg_distance
FROM t
LEFT JOIN taxi_zones pz ON pz.LocationID = t.PULocationID
LEFT JOIN taxi_zones dz ON dz.LocationID = t.DOLocationID
WHERE t.pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3
"""

CREDIT_SHARE_MONTHLY_SQL = f"""
WITH t AS ({TRIPS_UNIONED_SQL})
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
       COUNT(*) AS trips, COUNT(*) FILTER (WHERE payment_type = 1) AS credit_trips,
       (COUNT(*) FILTER (WHERE payment_type = 1)) / COUNT(*) AS credit_share
FROM t WHERE pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""


def materialize(df: DataFrame, name: str, how: str = "replace", path: str | None = None) -> DataFrame:
    """Store a mart as a table (`replace` or `append`) or expose it as a view.

    `replace` is a full refresh: the table is rebuilt from `df` alone.
    """
    if how == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if how not in ("replace", "append"):
        raise ValueError(f"unknown materialization {how!r}")
    writer = df.write.mode("overwrite" if how == "replace" else "append").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def demand_share(fact: DataFrame, fhv: DataFrame) -> DataFrame:
    """Trips of each service per pickup zone and month, and their share of all three.

    `fact` holds yellow and green trips, `fhv` staged for-hire trips.  Trips are
    counted first, so the window sees one row per service, zone and month.
    """
    zone = F.col("pickup_location_id")
    whole = zone.try_cast("bigint")
    parts = [
        fact.select("service_type", "pickup_datetime", F.col("PULocationID").cast("bigint").alias("PULocationID")),
        fhv.select(F.lit("FHV").alias("service_type"), "pickup_datetime", F.when(whole == zone, whole).alias("PULocationID")),
    ]
    counts = parts[0].unionByName(parts[1]).dropna(subset=["pickup_datetime", "PULocationID"]).groupBy(
        month_start(F.col("pickup_datetime")).alias("month"), "PULocationID", "service_type"
    ).agg(F.count("*").alias("trips"))
    together = F.sum("trips").over(Window.partitionBy("month", "PULocationID"))
    return counts.withColumn("share", F.col("trips") / together)


def zone_service_share(spark: SparkSession, tables: str) -> DataFrame:
    """How yellow, green and for-hire trips share each pickup zone's monthly demand."""
    return demand_share(load_unioned(spark, tables), stage_fhv(trips(spark, tables, "fhv")))


ZONE_SERVICE_SHARE_SQL = """
WITH a AS (
  SELECT 'Yellow' AS service_type, tpep_pickup_datetime AS t, PULocationID AS z FROM yellow_trips
  UNION ALL SELECT 'Green', lpep_pickup_datetime, PULocationID FROM green_trips
  UNION ALL SELECT 'FHV', try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                   CASE WHEN NOT isnan(PUlocationID) AND PUlocationID = trunc(PUlocationID) THEN CAST(PUlocationID AS BIGINT) END
  FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
), c AS (
  SELECT CAST(date_trunc('month', t) AS DATE) AS month, z, service_type, COUNT(*) AS trips
  FROM a WHERE t IS NOT NULL AND z IS NOT NULL GROUP BY ALL
)
SELECT month, z AS PULocationID, service_type, trips, trips / SUM(trips) OVER (PARTITION BY month, z) AS share FROM c
"""
