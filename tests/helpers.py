"""Builders for small hand-made trip rows."""

from __future__ import annotations

import datetime as dt

from cabwise.schemas import YELLOW_LAYOUT, ddl

YELLOW_DDL = ddl(YELLOW_LAYOUT) + ", `source_file` string"


def yellow_row(**values):
    row = {name: None for name, _ in YELLOW_LAYOUT}
    row.update({"VendorID": 1, "PULocationID": 1, "DOLocationID": 2, "fare_amount": 10.0, "trip_distance": 1.0,
                "tpep_pickup_datetime": dt.datetime(2024, 1, 5, 10, 0), "tpep_dropoff_datetime": dt.datetime(2024, 1, 5, 10, 20),
                "source_file": "yellow_tripdata_2024-01.csv.gz"})
    row.update(values)
    return tuple(row[name] for name, _ in YELLOW_LAYOUT) + (row["source_file"],)


def yellow_frame(spark, rows):
    return spark.createDataFrame(rows, YELLOW_DDL)
