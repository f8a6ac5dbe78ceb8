"""How many cabs are on the road at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.operators.ranking import top_per_group
from cabwise.operators.scans import running_sum
from cabwise.plans.trips import TRIPS_UNIONED_SQL, load_unioned


def peak_traffic(trips: DataFrame) -> DataFrame:
    """For each service and hour with a new trip: the most trips under way at once, and when first.

    A trip is under way from its pickup until just before its dropoff; rows
    without both, in this order, are left out.  Rows that are equal but for their
    source file are one trip.  Pickups and dropoffs are first counted by moment,
    and a running sum over these counts gives the trips under way, so a long trip
    costs no more than a short one.
    """
    once = trips.where("pickup_datetime < dropoff_datetime").drop("source_file").distinct()
    moments = F.explode(
        F.array(
            F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
            F.struct(F.col("dropoff_datetime").alias("at"), F.lit(0).alias("starts"), F.lit(-1).alias("change")),
        )
    )
    changes = once.select("service_type", moments.alias("m")).groupBy("service_type", F.col("m.at").alias("peak_at")).agg(
        F.sum("m.starts").alias("starts"), F.sum("m.change").alias("change")
    )
    hour = F.expr("peak_at - make_dt_interval(0, 0, minute(peak_at), extract(SECOND FROM peak_at))")
    under_way = running_sum(changes.withColumn("hour", hour), ["service_type"], "hour", ["peak_at"], "change", "peak_trips")
    order = [F.col("peak_trips").desc(), F.col("peak_at").asc()]
    return top_per_group(under_way.where("starts > 0"), ["service_type", "hour"], order).select("service_type", "hour", "peak_trips", "peak_at")


def trips_under_way(spark: SparkSession, tables: str) -> DataFrame:
    """Peak number of simultaneous yellow and of green trips in every hour."""
    return peak_traffic(load_unioned(spark, tables))


TRIPS_UNDER_WAY_SQL = f"""
WITH once AS (
  SELECT DISTINCT * EXCLUDE (source_file) FROM ({TRIPS_UNIONED_SQL}) u WHERE pickup_datetime < dropoff_datetime
), changes AS (
  SELECT service_type, peak_at, sum(starts) AS starts, sum(change) AS change FROM (
    SELECT service_type, pickup_datetime AS peak_at, 1 AS starts, 1 AS change FROM once
    UNION ALL SELECT service_type, dropoff_datetime, 0, -1 FROM once
  ) c GROUP BY ALL
), under_way AS (
  SELECT *, sum(change) OVER (PARTITION BY service_type ORDER BY peak_at) AS trips FROM changes
)
SELECT service_type, date_trunc('hour', peak_at) AS hour, trips AS peak_trips, peak_at FROM under_way WHERE starts > 0
QUALIFY row_number() OVER (PARTITION BY service_type, date_trunc('hour', peak_at) ORDER BY trips DESC, peak_at) = 1
"""
