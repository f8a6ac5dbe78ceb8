"""The revenue mart from raw CSV lines, on small made-up files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cabwise.plans.exports import revenue_mart_from_exports

FIELDS = "1,{time},2024-02-01 00:10:00,1,1.5,1,N,{zone},2,1,5,0,0.5,1,0,1,{total},2.5"


def _trip(time="2024-01-31 23:55:00", zone=1, total="8.1"):
    return FIELDS.format(time=time, zone=zone, total=total)


def test_bad_lines_repeats_and_rerun(spark, scratch):
    files = {
        "yellow_tripdata_2024-01-000.csv": [
            "header", _trip() + "\r", _trip(), _trip(zone=2, total="0.2"), "", _trip(zone=9, total=""),
            "1,2", _trip(total="ten"), _trip(time=""),
        ],
        # The first trip is known from the file before, whatever its total; the zone is new.
        "yellow_tripdata_2024-01-001.csv": ["header", _trip(total="99"), _trip(zone=3, total="-1e1"), _trip() + ",7"],
    }
    lines = [(name, n, text) for name, texts in files.items() for n, text in enumerate(texts, 1)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/trip_csv_lines.parquet")
    zones = [(1, "A", "Here", "x"), (2, "A", "Here", "x"), (3, "N/A", "NA", "N/A")]
    spark.createDataFrame(zones, "LocationID bigint, Borough string, Zone string, service_zone string").write.parquet(
        f"{scratch}/taxi_zones.parquet"
    )
    month = dt.date(2024, 1, 1)
    expected = {
        ("Yellow", month, "Here", 3, Decimal("16.400000000")),
        ("Yellow", month, "NA", 1, Decimal("-10.000000000")),
        ("Yellow", month, None, 1, None),
    }
    for _ in range(2):  # the second run finds every trip loaded
        rows = revenue_mart_from_exports(spark, scratch, folder=f"{scratch}/merged", name="exports_test").collect()
        assert len(rows) == 3 and {tuple(r) for r in rows} == expected
        rejected = spark.table("exports_test_rejected").collect()
        assert {(r["file_name"][-7:-4], r["line_no"]) for r in rejected} == {("000", 7), ("000", 8), ("001", 4)}
