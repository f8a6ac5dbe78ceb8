"""REST pages, nested records, product projection and quality checks on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cabwise.operators.nesting import snake_case
from cabwise.operators.quality import Check, offending_rows, run_checks
from cabwise.plans.rest import STATE, read_table_of_load, row_metrics, run_load, trip_summary
from cabwise.session import run_folder
from cabwise.sources.rest import RESPONSE_SCHEMA, pages_to_load

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def _record(i, **extra):
    return {"vendor_name": "VNA", "Trip_Pickup_DateTime": "2024-06-01 00:00:00", "Trip_Dropoff_DateTime": "2024-06-01 00:10:00",
            "Passenger_Count": 1, "Trip_Distance": 1.5, "Rate_Code": None, "Payment_Type": "Credit", "Tip_Amt": float(i), **extra}


def test_pages_stop_at_the_first_empty_page(spark):
    full = json.dumps([_record(1)])
    rows = [("r", 1, 200, T0, full), ("r", 2, 503, T0, None), ("r", 2, 200, T0 + dt.timedelta(seconds=5), full),
            ("r", 3, 200, T0, "[]"), ("r", 4, 200, T0, full)]
    got = sorted(r["page"] for r in pages_to_load(_responses(spark, rows)).collect())
    assert got == [1, 2]


def test_normalize_children_and_row_ids(spark):
    same = _record(1, fare_adjustments=[{"code": "WAIT", "amount": 0.5}, {"code": "RND", "amount": 0.1}],
                   device={"serial": "T-1", "firmware": "1.0"})
    body = json.dumps([same, same, _record(2, fare_adjustments=[]), _record(3)])
    root = run_folder(spark, "test_rest")
    result = run_load(spark, _responses(spark, [("r", 1, 200, T0, body)]), root, "load-a")
    parent = spark.read.parquet(result.tables["yellow_trips"])
    child = spark.read.parquet(result.tables["yellow_trips__fare_adjustments"])
    assert parent.count() == 4
    assert parent.select("_row_id").distinct().count() == 4
    assert "rate_code" not in parent.columns  # a key that is always null gets no column
    assert {"device__serial", "device__firmware", "trip_pickup_date_time"} <= set(parent.columns)
    assert child.count() == 4
    orphans = child.join(parent, child["_parent_id"] == parent["_row_id"], "left_anti").count()
    assert orphans == 0
    assert sorted(r["_list_idx"] for r in child.collect()) == [0, 0, 1, 1]
    again = run_load(spark, _responses(spark, [("r", 1, 200, T0, body)]), root, "load-b")
    assert again.schema_version == result.schema_version
    counted = {r["table_name"]: r["items_count"] for r in row_metrics(spark, again, [*again.tables, "no_such_table"]).collect()}
    assert counted == {"yellow_trips": 4, "yellow_trips__fare_adjustments": 4, "no_such_table": 0}
    assert row_metrics(spark, run_load(spark, _responses(spark, [("r", 1, 200, T0, "[]")]), root, "load-c"), ["yellow_trips"]).first()["items_count"] == 0


def test_later_loads_keep_new_columns_and_the_page_where_fetching_ended(spark):
    root = run_folder(spark, "test_rest")
    run_load(spark, _responses(spark, [("r", 1, 200, T0, json.dumps([_record(1)]))]), root, "load-a")
    pages = [("r", 1, 200, T0, json.dumps([_record(2, toll_zone="N", device={"serial": "T-2"})])), ("r", 2, 200, T0, "[]"), ("r", 3, 200, T0, json.dumps([_record(3)]))]
    later = run_load(spark, _responses(spark, pages), root, "load-b")
    row = read_table_of_load(spark, later, "yellow_trips").first()
    assert (row["toll_zone"], row["device__serial"], row["tip_amt"]) == ("N", "T-2", 2.0)
    state = {r["load_id"]: r["last_page"] for r in spark.read.parquet(f"{root}/{STATE}").collect()}
    assert state == {"load-a": 1, "load-b": 2}


def test_snake_case():
    assert snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert snake_case("vendor_name") == "vendor_name"
    assert snake_case("Start_Lon") == "start_lon"


def test_summary_on_no_rows(spark):
    empty = spark.createDataFrame([], "trip_pickup_date_time timestamp_ntz, trip_dropoff_date_time timestamp_ntz, payment_type string, tip_amt double")
    row = trip_summary(empty).first()
    assert row["credit_share"] is None and row["total_tips"] == 0.0 and row["total_tips_text"] == "0.00"


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, 6, 1.0), (2, 1, 0.0), (2, None, -1.0), (None, 2, None)], "a bigint, p bigint, d double")
    checks = [Check("not_null", "a"), Check("accepted_values", "p", (1, 2, 3, 4, 5)), Check("positive", "d"), Check("unique", "a")]
    got = {(r["check"], r["column"]): (r["violations"], r["passed"]) for r in run_checks(df, checks).collect()}
    assert got == {("not_null", "a"): (1, False), ("accepted_values", "p"): (1, False), ("positive", "d"): (2, False),
                   ("unique", "a"): (1, False)}
    assert offending_rows(df, checks[1]).count() == 1
    assert offending_rows(df, checks[3]).count() == 2


def test_schema_version_and_failed_runs(spark, monkeypatch):
    root = run_folder(spark, "test_history")
    load = lambda name, **extra: run_load(spark, _responses(spark, [("r", 1, 200, T0, json.dumps([_record(1, **extra)])), ("r", 2, 200, T0, "[]")]), root, name)
    versions = [load("a").schema_version, load("b", device={"serial": "x"}).schema_version, load("c").schema_version,
                load("d").schema_version, load("e", device={"serial": "x"}).schema_version]
    assert versions == [1, 2, 2, 2, 3]  # a column that only disappears keeps the version
    with monkeypatch.context() as patch:
        patch.setattr("cabwise.plans.rest.normalize", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load("broken")
    history = {r["load_id"]: (r["status"], r["tables"], r["schema_version"]) for r in spark.read.parquet(f"{root}/_loads").collect()}
    assert history["broken"] == ("failed", 0, 3) and history["a"] == ("loaded", 1, 1) and load("f").schema_version == 3
    assert {r["last_page"] for r in spark.read.parquet(f"{root}/_pipeline_state").collect()} == {2}
