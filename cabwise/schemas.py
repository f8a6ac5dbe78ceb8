"""Column layouts of the trip services, the ride message and the zone lookup.

Each trip layout lists the columns of a monthly file in file order, with
the Spark type the `frame` typing gives them (nullable integers as bigint,
money and distance as double, zone-less local times as timestamp_ntz).
"""

from __future__ import annotations

# Yellow monthly file, in file order.
YELLOW_LAYOUT: list[tuple[str, str]] = [
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]

# Green monthly file, in file order.
GREEN_LAYOUT: list[tuple[str, str]] = [
    ("VendorID", "bigint"),
    ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "bigint"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "bigint"),
    ("trip_type", "bigint"),
    ("congestion_surcharge", "double"),
]

# For-hire monthly file: every field arrives as text or double.
FHV_LAYOUT: list[tuple[str, str]] = [
    ("dispatching_base_num", "string"),
    ("pickup_datetime", "string"),
    ("dropoff_datetime", "string"),
    ("PUlocationID", "double"),
    ("DOlocationID", "double"),
    ("SR_Flag", "double"),
    ("Affiliated_base_number", "string"),
]

LAYOUTS = {"yellow": YELLOW_LAYOUT, "green": GREEN_LAYOUT, "fhv": FHV_LAYOUT}

# Pickup and dropoff column names per service.
TIME_COLUMNS = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropoff_datetime"),
}

# The eight fields of a ride message, in message order.
RIDE_FIELDS: list[tuple[str, str]] = [
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("tip_amount", "double"),
    ("total_amount", "double"),
    ("lpep_pickup_datetime", "string"),
    ("lpep_dropoff_datetime", "string"),
]

ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]


def ddl(layout: list[tuple[str, str]]) -> str:
    """A layout as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in layout)


def names(layout: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in layout]
