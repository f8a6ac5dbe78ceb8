"""Ride messages: validation, windows, sessions, streams and keyed sinks."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from cabwise.operators.sessions import sessions, shared_sessions
from cabwise.session import run_folder
from cabwise.sources.topic import topic_stream
from cabwise.streaming import jobs
from cabwise.streaming.decode import decode, encode, ride_struct, valid_rides
from cabwise.streaming.jobs import FIVE_MINUTES_US, stream_zone_counts, stream_zone_sessions, zone_window_counts
from cabwise.streaming.late import LateRides, late_ride_report, late_rides
from cabwise.streaming.sinks import KeyedTable

GOOD = {"PULocationID": 74, "DOLocationID": 29, "passenger_count": 1, "trip_distance": 1.5, "tip_amount": 0.0,
        "total_amount": 9.5, "lpep_pickup_datetime": "2024-10-01 00:04:59", "lpep_dropoff_datetime": "2024-10-01 00:10:00"}


def _message(value, offset, when=None):
    return ("rides", 0, offset, None, value, when or dt.datetime(2024, 10, 1, 0, 0, tzinfo=dt.timezone.utc))


def _topic(spark, values):
    rows = [_message(v, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value string, broker_time timestamp")


def test_decode_validates_each_rule(spark):
    # Messages made up for the test, including deliberately broken ones.
    cases = [
        json.dumps(GOOD),
        json.dumps(GOOD)[:40],
        json.dumps({k: v for k, v in GOOD.items() if k != "total_amount"}),
        json.dumps({**GOOD, "store_and_fwd_flag": "N"}),
        json.dumps(GOOD).replace('"trip_distance": 1.5', '"trip_distance": NaN'),
        json.dumps({**GOOD, "trip_distance": "1.5"}),
        json.dumps({**GOOD, "PULocationID": 7.5}),
        json.dumps({**GOOD, "lpep_pickup_datetime": "2024-10-01T00:04:59.250"}),
        json.dumps({**GOOD, "passenger_count": None, "tip_amount": None}),
        "null",
    ]
    rows = decode(_topic(spark, cases)).orderBy("offset").collect()
    assert [r["status"] for r in rows] == ["ok", "quarantined", "quarantined", "quarantined", "ok", "quarantined",
                                           "quarantined", "quarantined", "ok", "quarantined"]
    assert rows[0]["event_time"].replace(tzinfo=None) == dt.datetime(2024, 10, 1, 0, 4, 59)
    assert rows[4]["trip_distance"] != rows[4]["trip_distance"]  # NaN survives decoding
    assert rows[8]["passenger_count"] is None and rows[8]["PULocationID"] == 74
    assert all(r["reason"] for r in rows if r["status"] == "quarantined")
    assert all(r["PULocationID"] is None for r in rows if r["status"] == "quarantined")


def test_ride_struct_passenger_counts(spark):
    df = spark.createDataFrame(
        [(1, 2, None, 1.0, 0.0, 1.0, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 5)),
         (1, 2, float("nan"), 1.0, 0.0, 1.0, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 5)),
         (1, 2, 2.7, 1.0, 0.0, 1.0, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 5))],
        "PULocationID bigint, DOLocationID bigint, passenger_count double, trip_distance double, tip_amount double, "
        "total_amount double, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz",
    )
    assert [r["passenger_count"] for r in ride_struct(df).collect()] == [0, 0, 2]


def _events(spark, rows):
    return spark.createDataFrame(
        [(z, dt.datetime(2024, 10, 1, *t, tzinfo=dt.timezone.utc)) for z, t in rows],
        "PULocationID int, event_time timestamp",
    )


def test_window_edges(spark):
    ev = _events(spark, [(1, (0, 4, 59)), (1, (0, 5, 0))])
    got = sorted(r["window_start"].minute for r in zone_window_counts(ev, delay=None).collect())
    assert got == [0, 5]


def test_sessions_merge_at_exactly_one_gap(spark):
    ev = _events(spark, [(1, (0, 0, 0)), (1, (0, 5, 0)), (1, (0, 10, 1))])
    got = sorted((r["session_start"].minute, r["session_start"].second, r["session_end"].minute,
                  r["session_end"].second, r["num_trips"]) for r in sessions(ev, "event_time", ["PULocationID"], FIVE_MINUTES_US).collect())
    assert got == [(0, 0, 10, 0, 2), (10, 1, 15, 1, 1)]


def test_key_and_global_scope(spark):
    ev = _events(spark, [(1, (0, 0, 0)), (1, (0, 8, 0)), (2, (0, 4, 0))])
    per_key = sessions(ev, "event_time", ["PULocationID"], FIVE_MINUTES_US).collect()
    assert sorted(r["num_trips"] for r in per_key) == [1, 1, 1]
    shared = shared_sessions(ev, "event_time", "PULocationID", FIVE_MINUTES_US).collect()
    assert sorted((r["PULocationID"], r["num_trips"], r["session_end"].minute) for r in shared) == [(1, 2, 13), (2, 1, 13)]


def _brute_sessions(rows, gap):
    out = []
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((k, start, prev + gap, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((k, start, prev + gap, n))
    return sorted(out, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_sessions_match_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(3000):
        zone = rnd.choice([1, 2, 3, None])
        rows.append((zone, base + dt.timedelta(seconds=rnd.randrange(0, 7 * 86400 // 20) * rnd.choice([1, 1, 7]))))
    rows += rows[:50]  # repeated events
    df = spark.createDataFrame(rows, "PULocationID int, event_time timestamp")
    got = sorted(((r["PULocationID"], r["session_start"], r["session_end"], r["num_trips"])
                  for r in sessions(df, "event_time", ["PULocationID"], FIVE_MINUTES_US).collect()),
                 key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    gap = dt.timedelta(minutes=5)
    naive = [(k, t.replace(tzinfo=None)) for k, t in rows]
    assert got == _brute_sessions(naive, gap)


def test_stream_equals_batch_and_replay_keeps_keys_unique(spark):
    folder = run_folder(spark, "test_stream")
    values = []
    for i in range(60):
        msg = {**GOOD, "PULocationID": 1 + i % 3,
               "lpep_pickup_datetime": (dt.datetime(2024, 10, 1) + dt.timedelta(minutes=2 * i)).strftime("%Y-%m-%d %H:%M:%S")}
        values.append(json.dumps(msg))
    topic = _topic(spark, values)
    topic.write.parquet(f"{folder}/topic.parquet")
    table = KeyedTable(f"{folder}/table", ["window_start", "PULocationID"], "window_start",
                       "window_start timestamp, PULocationID int, num_trips bigint").create(spark)
    stream_zone_counts(topic_stream(spark, folder, "topic"), table, f"{folder}/ckpt")
    stored = table.read(spark)
    expected = zone_window_counts(valid_rides(decode(topic)), delay=None)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    n_stored = stored.count()
    # Replaying a batch (same epoch) must not duplicate keys.
    batch = expected.limit(5)
    table.upsert(batch, 0)
    table.upsert(batch, 0)
    again = table.read(spark)
    assert again.groupBy("window_start", "PULocationID").count().filter("count > 1").count() == 0
    assert again.count() == n_stored


def test_session_stream_equals_batch_after_flush(spark):
    folder = run_folder(spark, "test_session_stream")
    minutes = [0, 3, 9, 20, 24, 31, 33, 60]
    values = [json.dumps({**GOOD, "PULocationID": 1 + i % 2,
                          "lpep_pickup_datetime": (dt.datetime(2024, 10, 1) + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S")})
              for i, m in enumerate(minutes)]
    topic = _topic(spark, values)
    topic.write.parquet(f"{folder}/topic.parquet")
    table = KeyedTable(f"{folder}/table", ["session_start", "session_end", "PULocationID"], "session_start",
                       "session_start timestamp, session_end timestamp, PULocationID int, num_trips bigint").create(spark)
    stream_zone_sessions(topic_stream(spark, folder, "topic"), table, f"{folder}/ckpt")
    # A far-future sentinel ride (made up for the test) closes every open session.
    flush = {**GOOD, "PULocationID": 99, "lpep_pickup_datetime": "2030-01-01 00:00:00"}
    spark.createDataFrame([_message(json.dumps(flush), 100)],
                          "topic string, partition int, offset bigint, key binary, value string, broker_time timestamp"
                          ).write.mode("append").parquet(f"{folder}/topic.parquet")
    stream_zone_sessions(topic_stream(spark, folder, "topic"), table, f"{folder}/ckpt")
    stored = table.read(spark).filter("PULocationID <> 99")
    expected = sessions(valid_rides(decode(topic)), "event_time", ["PULocationID"], FIVE_MINUTES_US)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def _at(minute, arrival, offset, zone=1):
    value = json.dumps({**GOOD, "PULocationID": zone, "lpep_pickup_datetime": f"2024-10-01 00:{minute:02d}:00"})
    return _message(value, offset, dt.datetime(2024, 10, 1, 1, arrival, tzinfo=dt.timezone.utc))


TOPIC = "topic string, partition int, offset bigint, key binary, value string, broker_time timestamp"


def _arrivals(spark, folder, rows):
    spark.createDataFrame(rows, TOPIC).coalesce(1).write.mode("append").parquet(f"{folder}/ride_arrivals.parquet")


def test_late_rides_do_not_depend_on_batches(spark):
    # Made up: the pickup minutes of ten rides; one arrives each minute from 01:00 on.
    log = [_at(minute, i, i) for i, minute in enumerate([1, 4, 2, 5, 3, 6, 4, 20, 4, 21])]
    expected = [(6, 0, 62 * 60.0), (8, 0, 64 * 60.0)]  # the first one just misses its window
    for cuts in ([10], [6, 4], [2, 1, 5, 2]):
        tables, state = run_folder(spark, "test_late"), run_folder(spark, "test_late_state")
        start = 0
        for size in cuts:
            _arrivals(spark, tables, log[start : start + size])
            start += size
            rows = late_rides(spark, tables, state).collect()
        assert sorted((r["offset"], r["window_start"].minute, r["delay_seconds"]) for r in rows) == expected
    report = {r["window_start"].minute: tuple(r)[1:] for r in late_ride_report(spark, tables, state).collect()}
    assert report == {0: (6, 4, 2), 5: (2, 2, 0), 20: (2, 2, 0)}


def test_a_repeated_batch_counts_no_ride_twice(spark):
    tables = LateRides(run_folder(spark, "test_late_repeat")).create(spark)
    rides = lambda *rows: decode(spark.createDataFrame(rows, TOPIC), keep=("broker_time",))
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "made-up-stream")
    tables.take(rides(_at(1, 0, 0), _at(20, 0, 1)), 0)
    for _ in range(2):
        tables.take(rides(_at(2, 30, 2), _at(22, 11, 3), _at(40, 45, 4)), 1)
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert sorted(r["num_trips"] for r in tables.counts.read(spark).collect()) == [1, 1, 2]
    assert [r["offset"] for r in tables.late.read(spark).collect()] == [2]


def test_jobs_resume_from_their_folder(spark):
    """Every stream job is stopped, gets new messages in a folder table, and goes on."""
    tables, folder = run_folder(spark, "test_resume"), run_folder(spark, "test_resume_state")
    add = lambda rows: spark.createDataFrame(rows, TOPIC).write.mode("append").parquet(f"{tables}/ride_messages.parquet")
    run = lambda job: sorted(map(tuple, job(spark, tables, f"{folder}/{job.__name__}").collect()), key=str)
    all_jobs = (jobs.zone_trips_5min, jobs.hourly_tips, jobs.ride_archive, jobs.long_trip_running_count, jobs.zone_sessions)
    add([_at(minute, 0, minute) for minute in (1, 2, 9, 30)])
    for job in all_jobs:
        run(job)
    add([_at(33, 1, 100), _at(50, 1, 101, zone=2)])
    for job in all_jobs:
        once = sorted(map(tuple, job(spark, tables).collect()), key=str)
        assert run(job) == once and once, job.__name__
    assert jobs.longest_session(spark, tables, f"{folder}/zone_sessions").first()["num_trips"] == 2


def test_a_replayed_batch_finishes_its_swap(spark, monkeypatch):
    folder = run_folder(spark, "test_swap")
    table = KeyedTable(f"{folder}/table", ["k"], "t", "t timestamp, k int, n bigint").create(spark)
    day = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    rows = lambda *pairs: spark.createDataFrame([(day, k, n) for k, n in pairs], "t timestamp, k int, n bigint")
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "made-up-stream")
    table.upsert(rows((1, 1), (2, 1)), 0)

    def crash(self, spark, merged_path):
        spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self.path)  # the old rows are gone
        raise OSError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_swap", crash)
        with pytest.raises(OSError):
            table.upsert(rows((2, 5)), 1)
    table.upsert(rows((2, 5)), 1)
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert sorted((r["k"], r["n"]) for r in table.read(spark).collect()) == [(1, 1), (2, 5)]


def test_published_rides_decode_to_the_same_values(spark):
    # Wall times in a daylight-saving gap of the session zone, and a NaN distance.
    gap = dt.datetime(2024, 3, 10, 2, 30)
    df = spark.createDataFrame([(1, 2, 1.0, float("nan"), 0.5, 12.0, gap, gap)],
                               "PULocationID bigint, DOLocationID bigint, passenger_count double, trip_distance double, tip_amount double, "
                               "total_amount double, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rides = ride_struct(df)
        sent = rides.select(encode(rides).alias("value")).first()["value"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert '"trip_distance":NaN' in sent
    row = decode(_topic(spark, [sent])).first()
    assert row["status"] == "ok" and row["lpep_pickup_datetime"] == "2024-03-10 02:30:00" and row["trip_distance"] != row["trip_distance"]
