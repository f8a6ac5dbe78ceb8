"""Single-question trip queries: counts, extremes and top zones.

Every threshold, day and zone is a parameter.  Top-1 answers break ties on
the group key and rank null measures last, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.functions.timefn import day_bounds, in_range, month_bounds, whole_seconds_between
from cabwise.operators.ranking import top_rows
from cabwise.sources.trips import trips, zone_names, zones


def count_short_trips(green: DataFrame, month: str, threshold: float) -> DataFrame:
    lower, upper = month_bounds(month)
    rows = green.filter(
        in_range(F.col("lpep_pickup_datetime"), lower, upper)
        & (F.col("trip_distance") <= F.lit(float(threshold)))
        & ~F.isnan("trip_distance")
    )
    return rows.agg(F.count(F.lit(1)).alias("short_trips"))


def short_trips_month(spark: SparkSession, tables: str, month: str = "2024-11", threshold: float = 1.0) -> DataFrame:
    """Green trips in a month with a distance of at most `threshold` miles."""
    return count_short_trips(trips(spark, tables, "green"), month, threshold)


def latest_pickup(spark: SparkSession, tables: str) -> DataFrame:
    """Latest yellow pickup time, with no filter."""
    return trips(spark, tables, "yellow").agg(F.max("tpep_pickup_datetime").alias("latest_pickup"))


def longest_trip_day(spark: SparkSession, tables: str, limit: float = 100.0) -> DataFrame:
    """Pickup day of the longest green trip shorter than `limit` miles."""
    green = trips(spark, tables, "green")
    rows = green.filter(
        (F.col("trip_distance") < F.lit(float(limit)))
        & ~F.isnan("trip_distance")
        & F.col("lpep_pickup_datetime").isNotNull()
    )
    per_day = rows.groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_day")).agg(
        F.max("trip_distance").alias("max_distance")
    )
    return top_rows(per_day, [F.col("max_distance").desc(), F.col("pickup_day").asc()])


def top_zone_revenue_day(spark: SparkSession, tables: str, day: str = "2024-11-18") -> DataFrame:
    """Green pickup zone with the highest total amount on one day."""
    lower, upper = day_bounds(day)
    green = trips(spark, tables, "green").filter(in_range(F.col("lpep_pickup_datetime"), lower, upper))
    per_zone = green.groupBy("PULocationID").agg(
        F.sum("total_amount").alias("total_amount_sum"), F.count(F.lit(1)).alias("trip_count")
    )
    return top_rows(per_zone, [F.col("total_amount_sum").desc_nulls_last(), F.col("PULocationID").asc_nulls_last()])


def top_tip_dropoff_zone(spark: SparkSession, tables: str, pickup_zone: int = 74) -> DataFrame:
    """Dropoff zone with the single largest tip on trips from one pickup zone.

    The measure is a maximum, although it keeps the name `tip_amount_sum`.
    """
    green = trips(spark, tables, "green").filter(F.col("PULocationID") == F.lit(pickup_zone))
    per_zone = green.groupBy("DOLocationID").agg(F.max("tip_amount").alias("tip_amount_sum"))
    return top_rows(per_zone, [F.col("tip_amount_sum").desc_nulls_last(), F.col("DOLocationID").asc_nulls_last()])


def trips_on_day(spark: SparkSession, tables: str, day: str = "2024-11-15") -> DataFrame:
    """Yellow trips that start on one day."""
    lower, upper = day_bounds(day)
    yellow = trips(spark, tables, "yellow").filter(in_range(F.col("tpep_pickup_datetime"), lower, upper))
    return yellow.agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Length in hours of the longest yellow trip, outliers included."""
    yellow = trips(spark, tables, "yellow")
    hours = whole_seconds_between(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")) / F.lit(3600.0)
    return yellow.agg(F.max(hours).alias("longest_trip_hours"))


def least_frequent_pickup_zone(spark: SparkSession, tables: str) -> DataFrame:
    """The pickup zone with the fewest yellow trips, and its name.

    The count and the top-1 run before the join, so only one row meets the
    zone lookup.
    """
    yellow = trips(spark, tables, "yellow").filter(F.col("PULocationID").isNotNull())
    counts = yellow.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("count"))
    winner = top_rows(counts, [F.col("count").asc(), F.col("PULocationID").asc()])
    named = winner.join(
        zone_names(zones(spark, tables), "pu", ("Zone",)), F.col("PULocationID") == F.col("pu_id"), "left"
    )
    return named.select("PULocationID", F.col("pu_zone").alias("Zone"), "count")


def trip_zone_names(spark: SparkSession, tables: str) -> DataFrame:
    """Yellow trips with pickup and dropoff borough and zone names."""
    yellow = trips(spark, tables, "yellow").select(
        "tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount"
    )
    zone_df = zones(spark, tables)
    out = yellow.join(
        zone_names(zone_df, "pickup"), F.col("PULocationID") == F.col("pickup_id"), "left"
    ).join(zone_names(zone_df, "dropoff"), F.col("DOLocationID") == F.col("dropoff_id"), "left")
    return out.select(
        "tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount",
        "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
    )


def table_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Row count of each trip table."""
    parts = [
        trips(spark, tables, service).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(f"{service}_trips").alias("table_name"), "row_count"
        )
        for service in ("yellow", "green", "fhv")
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def trip_preview(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """The first `n` yellow trips, for inspection; which rows is unspecified."""
    return trips(spark, tables, "yellow").limit(n)


def late_row_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per monthly file: rows outside the file's month, missing pickups, odd durations."""
    frames = []
    for service in ("yellow", "green"):
        pickup, dropoff = ("tpep" if service == "yellow" else "lpep") + "_pickup_datetime", (
            "tpep" if service == "yellow" else "lpep"
        ) + "_dropoff_datetime"
        frames.append(
            trips(spark, tables, service).select(
                "source_file", F.col(pickup).alias("pickup"), F.col(dropoff).alias("dropoff")
            )
        )
    rows = frames[0].unionByName(frames[1])
    first = F.to_date(F.concat(F.regexp_extract("source_file", r"_(\d{4}-\d{2})", 1), F.lit("-01")))
    lower = first.cast("timestamp_ntz")
    upper = F.add_months(first, 1).cast("timestamp_ntz")
    seconds = whole_seconds_between(F.col("pickup"), F.col("dropoff"))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pickup") < lower).alias("early_rows"),
        F.count_if(F.col("pickup") >= upper).alias("after_rows"),
        F.count_if(F.col("pickup").isNull()).alias("null_pickups"),
        F.count_if(F.col("dropoff") < F.col("pickup")).alias("negative_durations"),
        F.count_if(seconds > F.lit(86400)).alias("long_durations"),
    )


# Reference SQL (DuckDB) for the queries above.

SHORT_TRIPS_MONTH_SQL = """
SELECT COUNT(*) AS short_trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND trip_distance <= 1 AND NOT isnan(trip_distance)
"""

LATEST_PICKUP_SQL = "SELECT MAX(tpep_pickup_datetime) AS latest_pickup FROM yellow_trips"

LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, MAX(trip_distance) AS max_distance
FROM green_trips
WHERE trip_distance < 100 AND NOT isnan(trip_distance) AND lpep_pickup_datetime IS NOT NULL
GROUP BY 1 ORDER BY max_distance DESC, pickup_day ASC LIMIT 1
"""

TOP_ZONE_REVENUE_DAY_SQL = """
SELECT PULocationID, SUM(total_amount) AS total_amount_sum, COUNT(*) AS trip_count
FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-18' AND lpep_pickup_datetime < TIMESTAMP '2024-11-19'
GROUP BY PULocationID
ORDER BY total_amount_sum DESC NULLS LAST, PULocationID ASC NULLS LAST LIMIT 1
"""

TOP_TIP_DROPOFF_ZONE_SQL = """
SELECT DOLocationID, MAX(tip_amount) AS tip_amount_sum
FROM green_trips WHERE PULocationID = 74
GROUP BY DOLocationID
ORDER BY tip_amount_sum DESC NULLS LAST, DOLocationID ASC NULLS LAST LIMIT 1
"""

TRIPS_ON_DAY_SQL = """
SELECT COUNT(*) AS trips FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-11-15' AND tpep_pickup_datetime < TIMESTAMP '2024-11-16'
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT MAX((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0) AS longest_trip_hours
FROM yellow_trips
"""

LEAST_FREQUENT_PICKUP_ZONE_SQL = """
WITH c AS (
  SELECT PULocationID, COUNT(*) AS count FROM yellow_trips
  WHERE PULocationID IS NOT NULL GROUP BY PULocationID
  ORDER BY count ASC, PULocationID ASC LIMIT 1
)
SELECT c.PULocationID, z.Zone, c.count FROM c LEFT JOIN taxi_zones z ON z.LocationID = c.PULocationID
"""

TRIP_ZONE_NAMES_SQL = """
SELECT t.tpep_pickup_datetime, t.PULocationID, t.DOLocationID, t.total_amount,
       pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM yellow_trips t
LEFT JOIN taxi_zones pz ON pz.LocationID = t.PULocationID
LEFT JOIN taxi_zones dz ON dz.LocationID = t.DOLocationID
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'yellow_trips' AS table_name, COUNT(*) AS row_count FROM yellow_trips
UNION ALL SELECT 'green_trips', COUNT(*) FROM green_trips
UNION ALL SELECT 'fhv_trips', COUNT(*) FROM fhv_trips
"""

LATE_ROW_AUDIT_SQL = """
WITH r AS (
  SELECT source_file, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM yellow_trips
  UNION ALL
  SELECT source_file, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
), b AS (
  SELECT *, CAST(regexp_extract(source_file, '_(\\d{4}-\\d{2})', 1) || '-01' AS TIMESTAMP) AS lo FROM r
)
SELECT source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE pickup < lo) AS early_rows,
       COUNT(*) FILTER (WHERE pickup >= lo + INTERVAL 1 MONTH) AS after_rows,
       COUNT(*) FILTER (WHERE pickup IS NULL) AS null_pickups,
       COUNT(*) FILTER (WHERE dropoff < pickup) AS negative_durations,
       COUNT(*) FILTER (WHERE epoch(dropoff) - epoch(pickup) > 86400) AS long_durations
FROM b GROUP BY source_file
"""
