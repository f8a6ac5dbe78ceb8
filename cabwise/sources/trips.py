"""Trip tables as the monthly files deliver them, and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.session import read_table

SERVICES = ("yellow", "green", "fhv")


def trips(spark: SparkSession, tables: str, service: str) -> DataFrame:
    """Rows of one service's monthly files, with their `source_file`."""
    if service not in SERVICES:
        raise ValueError(f"unknown service {service!r}")
    return read_table(spark, tables, f"{service}_trips")


def from_months(rows: DataFrame, service: str, months: list[str]) -> DataFrame:
    """Rows of the monthly files named for `months` ('YYYY-MM').

    Whole file names are compared, so the filter reaches the Parquet scan and
    skips the row groups of all other months.
    """
    names = [f"{service}_tripdata_{month}{ending}" for month in months for ending in (".csv.gz", ".csv", ".parquet")]
    return rows.filter(F.col("source_file").isin(names))


def zones(spark: SparkSession, tables: str) -> DataFrame:
    """The zone lookup: LocationID, Borough, Zone, service_zone.

    A fixed dimension of a few hundred rows; joins against it are planned
    as broadcast hash joins by Spark's size estimate.
    """
    return read_table(spark, tables, "taxi_zones")


def zone_names(zone_df: DataFrame, prefix: str, fields: tuple[str, ...] = ("Borough", "Zone")) -> DataFrame:
    """Zone lookup renamed for a join: `{prefix}_id` plus `{prefix}_{field}`."""
    cols = [F.col("LocationID").cast("bigint").alias(f"{prefix}_id")]
    cols += [F.col(f).alias(f"{prefix}_{f.lower()}") for f in fields]
    return zone_df.select(*cols)
