"""Insert-only merge, backfill and refresh on hand-made trip rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cabwise.plans.loading import (
    backfill_service,
    empty_table,
    load_month,
    monthly_trip_merge,
    read_merged,
    refresh_interval,
    warehouse_merge,
)
from cabwise.plans.trips import materialize
from cabwise.session import run_folder
from tests.helpers import yellow_frame, yellow_row

JAN = "yellow_tripdata_2024-01.csv.gz"
FEB = "yellow_tripdata_2024-02.csv.gz"


def test_warehouse_load_is_rerun_safe_and_described(spark):
    name = "warehouse_test_table"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    source = yellow_frame(spark, [yellow_row(VendorID=1, source_file=JAN), yellow_row(VendorID=1, source_file=FEB),
                                  yellow_row(VendorID=2, trip_distance=float("nan"), source_file=FEB)])
    for _ in range(2):
        rows = warehouse_merge(spark, source, "yellow", name).collect()
        assert sorted((r["VendorID"], r["filename"][-6:-4], r["trip_distance"] is None) for r in rows) == [("1", "01", False), ("2", "02", True)]
    assert all(c.description for c in spark.catalog.listColumns(name))


def test_large_month_is_loaded_by_many_tasks(spark):
    name = "warehouse_large_month"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    one = yellow_frame(spark, [yellow_row(source_file=JAN)])
    month = one.drop("VendorID").crossJoin(spark.range(150_000).withColumnRenamed("id", "VendorID")).select(one.columns)
    assert warehouse_merge(spark, month, "yellow", name).count() == 150_000
    assert len(spark.table(f"{name}_month").inputFiles()) > 1


def _ids(df):
    return sorted(r["VendorID"] for r in df.collect())


def test_merge_keeps_duplicates_inside_a_file_and_is_rerun_safe(spark):
    folder = run_folder(spark, "test_merge")
    target, staging = f"{folder}/t", f"{folder}/s"
    seed = yellow_frame(spark, [yellow_row(VendorID=1, source_file="yellow_tripdata_2023-12.csv.gz")])
    load_month(spark, seed, "yellow", "2023-12", target, staging)
    rows = [yellow_row(VendorID=1, source_file=JAN), yellow_row(VendorID=2, source_file=JAN),
            yellow_row(VendorID=2, source_file=JAN)]
    source = yellow_frame(spark, rows)
    load_month(spark, source, "yellow", "2024-01", target, staging)
    load_month(spark, source, "yellow", "2024-01", target, staging)
    assert _ids(read_merged(spark, target, "yellow")) == [1, 2, 2]


def test_late_and_null_pickups_are_stored_once(spark):
    folder = run_folder(spark, "test_merge_late")
    rows = [yellow_row(VendorID=5, tpep_pickup_datetime=dt.datetime(2023, 11, 30, 23, 0), source_file=JAN),
            yellow_row(VendorID=6, tpep_pickup_datetime=None, source_file=JAN)]
    source = yellow_frame(spark, rows)
    for _ in range(2):
        load_month(spark, source, "yellow", "2024-01", f"{folder}/t", f"{folder}/s")
    assert _ids(read_merged(spark, f"{folder}/t", "yellow")) == [5, 6]


def test_backfill_keeps_the_earliest_file(spark):
    folder = run_folder(spark, "test_backfill")
    rows = [yellow_row(VendorID=1, fare_amount=5.0, source_file=JAN),
            yellow_row(VendorID=1, fare_amount=5.0, source_file=FEB),
            yellow_row(VendorID=2, source_file=FEB)]
    source = yellow_frame(spark, rows)
    backfill_service(spark, source, "yellow", ["2024-01", "2024-02"], f"{folder}/t")
    merged = read_merged(spark, f"{folder}/t", "yellow")
    assert sorted((r["VendorID"], r["filename"]) for r in merged.collect()) == [
        (1, "yellow_tripdata_2024-01.csv"), (2, "yellow_tripdata_2024-02.csv")]
    backfill_service(spark, source, "yellow", ["2024-01", "2024-02"], f"{folder}/t")
    assert read_merged(spark, f"{folder}/t", "yellow").count() == 2


def test_backfill_equals_monthly_loads(spark, small_tables):
    monthly = monthly_trip_merge(spark, small_tables, months=["2023-01", "2023-02", "2023-03"])
    folder = run_folder(spark, "test_backfill_eq")
    source = spark.read.parquet(os.path.join(small_tables, "yellow_trips.parquet"))
    backfill_service(spark, source, "yellow", ["2023-01", "2023-02", "2023-03"], f"{folder}/t")
    once = read_merged(spark, f"{folder}/t", "yellow")
    assert monthly.exceptAll(once).count() == 0 and once.exceptAll(monthly).count() == 0


def test_refresh_clears_emptied_days_and_keeps_the_rest(spark):
    name = "refresh_test_table"
    folder = run_folder(spark, "test_refresh")
    spark.sql(f"DROP TABLE IF EXISTS {name}")

    def day(d, h=10):
        return dt.datetime(2024, 5, d, h)

    before = yellow_frame(spark, [yellow_row(VendorID=1, tpep_pickup_datetime=day(1)),
                                  yellow_row(VendorID=2, tpep_pickup_datetime=day(2)),
                                  yellow_row(VendorID=3, tpep_pickup_datetime=day(3, 23))])
    before.withColumn("pickup_date", F.to_date("tpep_pickup_datetime")).write.format("parquet").partitionBy(
        "pickup_date").option("path", f"{folder}/t").saveAsTable(name)
    fresh = yellow_frame(spark, [yellow_row(VendorID=9, tpep_pickup_datetime=day(3, 1))])
    # Refresh [May 2 00:00, May 3 12:00): day 2 empties, day 3 keeps its late-evening row.
    refresh_interval(spark, fresh, name, day(2, 0), day(3, 12), f"{folder}/scratch")
    got = sorted(r["VendorID"] for r in spark.table(name).collect())
    assert got == [1, 3, 9]


def test_materialize_modes_and_truncate(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    name = "materialize_test_table"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert materialize(df, name, "replace").count() == 2
    assert materialize(df, name, "append").count() == 4
    assert materialize(df, name, "replace").count() == 2
    assert materialize(df, "materialize_test_view", "view").count() == 2
    empty_table(spark, name)
    assert spark.table(name).count() == 0 and spark.table(name).columns == ["id", "v"]
