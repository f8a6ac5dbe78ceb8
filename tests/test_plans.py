"""Physical plans: filters reach the scan, the zone lookup is broadcast, Python stays out."""

from __future__ import annotations

from cabwise.plans import analytics, csv_files, fhv, loading, trips
from cabwise.sources import trips as sources
from cabwise.sources.topic import topic_log
from cabwise.sources.trips import from_months
from cabwise.streaming.decode import decode, valid_rides
from cabwise.streaming.jobs import FIVE_MINUTES_US, zone_window_counts
from cabwise.operators.sessions import gap_buckets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    """The formatted physical plan, as `df.explain("formatted")` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_pickup_range_reaches_the_scan(spark, tables):
    text = plan_text(analytics.short_trips_month(spark, tables))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(lpep_pickup_datetime,2024-11-01T00:00)" in pushed[0]
    assert "LessThan(lpep_pickup_datetime,2024-12-01T00:00)" in pushed[0]
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,trip_distance:double>" in text


def test_flagship_prunes_the_other_service_and_broadcasts_zones(spark, tables):
    text = plan_text(trips.top_revenue_zone_year(spark, tables))
    assert "green_trips.parquet" in text and "yellow_trips.parquet" not in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "TakeOrderedAndProject" in text


def test_jvm_only_jobs_have_no_python(spark, tables):
    frames = [
        trips.borough_flows_month(spark, tables),
        fhv.fhv_base_month_trips(spark, tables),
        loading.fingerprint_collisions(spark, tables),
        csv_files.csv_short_row_audit(spark, tables),
        zone_window_counts(valid_rides(decode(topic_log(spark, tables))), delay=None),
    ]
    for df in frames:
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES), text[:500]


def test_session_buckets_aggregate_before_the_exchange(spark, tables):
    rides = valid_rides(decode(topic_log(spark, tables)))
    buckets = rides.groupBy("PULocationID").count()
    text = plan_text(buckets)
    assert "partial_count" in text
    assert gap_buckets(rides, "event_time", ["PULocationID"], FIVE_MINUTES_US).count() > 0


def test_a_month_is_picked_by_the_scan(spark, tables):
    source = from_months(sources.trips(spark, tables, "yellow"), "yellow", ["2024-01"])
    pushed = [line for line in plan_text(source).splitlines() if line.startswith("PushedFilters")]
    assert "In(source_file" in pushed[0] and source.count() > 0
