"""Quality reports and quarantines over the trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.operators.quality import Check, run_checks
from cabwise.session import run_folder
from cabwise.sources.trips import trips

DEFAULT_CHECKS = [
    Check("not_null", "tpep_pickup_datetime"),
    Check("not_null", "VendorID"),
    Check("not_null", "passenger_count"),
    Check("accepted_values", "payment_type", (1, 2, 3, 4, 5)),
    Check("positive", "trip_distance"),
    Check("positive", "total_amount"),
    Check("unique", "tpep_pickup_datetime"),
]


def trip_quality_report(spark: SparkSession, tables: str, checks: list[Check] | None = None) -> DataFrame:
    """Violations per declared check on yellow trips."""
    return run_checks(trips(spark, tables, "yellow"), checks or DEFAULT_CHECKS)


def payment_rows(spark: SparkSession, tables: str) -> DataFrame:
    parts = []
    for service, prefix in (("Yellow", "tpep"), ("Green", "lpep")):
        parts.append(
            trips(spark, tables, service.lower()).select(
                F.lit(service).alias("service_type"),
                "source_file",
                F.col(f"{prefix}_pickup_datetime").alias("pickup_datetime"),
                "payment_type",
            )
        )
    return parts[0].unionByName(parts[1])


def quarantine_payments(rows: DataFrame, accepted: tuple[int, ...], output: str) -> DataFrame:
    """Write rows into `output/quarantined=true|false` in one pass; return the quarantined.

    Null payment types pass.  Raising on a failed check is left to the
    caller, who decides whether quarantined rows stop the pipeline.
    """
    flag = F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(list(accepted))
    rows.withColumn("quarantined", flag).write.mode("overwrite").partitionBy("quarantined").parquet(output)
    stored = rows.sparkSession.read.parquet(output)
    return stored.filter(F.col("quarantined").cast("string") == F.lit("true")).drop("quarantined")


def payment_type_check(
    spark: SparkSession, tables: str, accepted: tuple[int, ...] = (1, 2, 3, 4, 5)
) -> tuple[DataFrame, bool]:
    """Quarantine bad payment types; the check passes only when none is found."""
    quarantined = payment_type_violations(spark, tables, accepted)
    return quarantined, quarantined.isEmpty()


def payment_type_violations(spark: SparkSession, tables: str, accepted: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Trips whose payment type is not accepted (code 6 fails by default)."""
    return quarantine_payments(payment_rows(spark, tables), accepted, run_folder(spark, "payment_quarantine")).select(
        "service_type", "source_file", "pickup_datetime", "payment_type"
    )


TRIP_QUALITY_REPORT_SQL = """
SELECT 'not_null' AS "check", 'tpep_pickup_datetime' AS "column", COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS violations FROM yellow_trips
UNION ALL SELECT 'not_null', 'VendorID', COUNT(*) FILTER (WHERE VendorID IS NULL) FROM yellow_trips
UNION ALL SELECT 'not_null', 'passenger_count', COUNT(*) FILTER (WHERE passenger_count IS NULL) FROM yellow_trips
UNION ALL SELECT 'accepted_values', 'payment_type', COUNT(*) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5)) FROM yellow_trips
UNION ALL SELECT 'positive', 'trip_distance', COUNT(*) FILTER (WHERE trip_distance <= 0) FROM yellow_trips
UNION ALL SELECT 'positive', 'total_amount', COUNT(*) FILTER (WHERE total_amount <= 0) FROM yellow_trips
UNION ALL SELECT 'unique', 'tpep_pickup_datetime', COUNT(*) FROM (
  SELECT tpep_pickup_datetime FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL
  GROUP BY 1 HAVING COUNT(*) > 1)
"""

TRIP_QUALITY_REPORT_SQL = f"SELECT *, violations = 0 AS passed FROM ({TRIP_QUALITY_REPORT_SQL}) q"

PAYMENT_TYPE_VIOLATIONS_SQL = """
SELECT 'Yellow' AS service_type, source_file, tpep_pickup_datetime AS pickup_datetime, payment_type
FROM yellow_trips WHERE payment_type NOT IN (1, 2, 3, 4, 5)
UNION ALL
SELECT 'Green', source_file, lpep_pickup_datetime, payment_type
FROM green_trips WHERE payment_type NOT IN (1, 2, 3, 4, 5)
"""
