"""Queries without reference SQL, checked against plain-Python versions on the test tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import os
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from cabwise.plans import csv_files, fhv, rest, retrieval, trips
from cabwise.streaming import jobs
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def _fields(line):
    line = line[:-1] if line.endswith("\r") else line
    return next(csv.reader(io.StringIO(line))) if line else []


@pytest.mark.parametrize("sf", FOLDERS)
def test_quantiles_within_one_percent_of_rank(spark, sf):
    folder = os.path.join(data_root(), sf)
    got = trips.trip_distance_quantiles(spark, folder).collect()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("yellow_trips", "green_trips"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    rows = con.execute(f"""
        WITH t AS ({trips.TRIPS_UNIONED_SQL})
        SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE), list(trip_distance ORDER BY trip_distance)
        FROM t WHERE pickup_datetime IS NOT NULL AND trip_distance IS NOT NULL AND NOT isnan(trip_distance)
        GROUP BY 1, 2""").fetchall()
    exact = {(s, m): d for s, m, d in rows}
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["service_type"], r["month"])]
        n = len(values)
        assert r["trips"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("sf", FOLDERS)
def test_distinct_bases_within_five_percent(spark, sf):
    folder = os.path.join(data_root(), sf)
    raw = _table(folder, "fhv_trips")
    exact, counts = {}, {}
    for base, source in zip(raw.dispatching_base_num, raw.source_file):
        month = re.search(r"_(\d{4}-\d{2})", source).group(1)
        counts[month] = counts.get(month, 0) + 1
        if isinstance(base, str) and base.strip():
            exact.setdefault(month, set()).add(base.strip().upper())
    got = {r["month"].strftime("%Y-%m"): (r["bases"], r["trips"]) for r in fhv.approx_distinct_bases(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, (bases, n) in got.items():
        assert abs(bases - len(exact[month])) <= 0.05 * len(exact[month])
        assert n == counts[month]


@pytest.mark.parametrize("sf", FOLDERS)
def test_strict_load_matches_python(spark, sf):
    folder = os.path.join(data_root(), sf)
    lines = _table(folder, "trip_csv_lines").sort_values(["file_name", "line_no"])
    layouts = {"yellow": csv_files.LAYOUT_BY_SERVICE["yellow"], "green": csv_files.LAYOUT_BY_SERVICE["green"]}

    def parses(value, dtype):
        if value == "":
            return True
        if dtype == "bigint":
            return re.fullmatch(r"[+-]?[0-9]+", value) is not None
        if dtype == "double":
            return re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value) is not None
        if dtype == "timestamp_ntz":
            try:
                dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
                return re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", value) is not None
            except ValueError:
                return False
        return True

    expected = {}
    for name, g in lines.groupby("file_name"):
        layout = layouts[name.split("_")[0]]
        ok, n = True, 0
        for line in g.line.iloc[1:]:
            fields = _fields(line)
            if not fields:
                continue
            n += 1
            if len(fields) != len(layout) or not all(parses(v, t) for v, (_, t) in zip(fields, layout)):
                ok = False
        expected[name] = ("loaded", n) if ok else ("failed", 0)
    got = {r["file_name"]: (r["status"], r["rows_loaded"]) for r in csv_files.strict_csv_load(spark, folder).collect()}
    assert got == expected


def test_typed_scan_matches_python(spark, tables):
    lines = _table(tables, "trip_csv_lines").sort_values(["file_name", "line_no"])
    layout = csv_files.LAYOUT_BY_SERVICE["yellow"]
    expected = {}
    for name, g in lines.groupby("file_name"):
        if not name.startswith("yellow_"):
            continue
        header = _fields(g.line.iloc[0])
        for no, line in zip(g.line_no.iloc[1:], g.line.iloc[1:]):
            fields = _fields(line)
            if not fields:
                continue
            raw = dict(zip(header, fields))
            row = []
            for col, dtype in layout:
                v = raw.get(col, "")
                if v == "":
                    row.append(None)
                elif dtype == "bigint":
                    row.append(int(v) if re.fullmatch(r"[+-]?[0-9]+", v) else None)
                elif dtype == "double":
                    try:
                        row.append(float(v) if re.fullmatch(r"[+-]?[0-9.eE+-]+", v) else None)
                    except ValueError:
                        row.append(None)
                elif dtype == "timestamp_ntz":
                    try:
                        row.append(dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S"))
                    except ValueError:
                        row.append(None)
                else:
                    row.append(v)
            expected[(name, int(no))] = tuple(row)
    got = {(r["file_name"], r["line_no"]): tuple(r[c] for c, _ in layout) for r in csv_files.typed_csv_scan(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", FOLDERS)
def test_rest_load_and_summary_match_python(spark, sf):
    folder = os.path.join(data_root(), sf)
    pages = _table(folder, "trip_pages")
    latest = {}
    for r in pages.itertuples():
        if r.http_status == 200:
            key = (r.resource, r.page)
            if key not in latest or r.fetched_at > latest[key][0]:
                latest[key] = (r.fetched_at, r.body)
    ends = {}
    for (res, page), (_, body) in latest.items():
        if json.loads(body) == []:
            ends[res] = min(page, ends.get(res, page))
    records = [rec for (res, page), (_, body) in latest.items() if page < ends.get(res, math.inf) for rec in json.loads(body)]
    loaded = rest.rest_trip_load(spark, folder)
    assert loaded.count() == len(records)
    assert loaded.select("_row_id").distinct().count() == len(records)
    children = rest.rest_nested_children(spark, folder)
    assert children.count() == sum(len(r.get("fare_adjustments") or []) for r in records)
    summary = rest.rest_trip_summary(spark, folder).first()
    tips = sum(r["Tip_Amt"] or 0 for r in records)
    assert math.isclose(summary["total_tips"], tips, abs_tol=1e-6)
    assert math.isclose(summary["credit_share"], sum(r["Payment_Type"] == "Credit" for r in records) / len(records))
    assert summary["first_pickup"] == min(dt.datetime.fromisoformat(r["Trip_Pickup_DateTime"]) for r in records)


def test_chunks_match_python(spark, tables):
    docs = _table(tables, "kb_documents")
    expected = {}
    for doc_id, body in zip(docs.doc_id, docs.body):
        words = re.split(r"\s+", body.strip(), flags=re.UNICODE) if body.strip() else []
        for k in range(0, len(words), 200):
            expected[(doc_id, k // 200)] = " ".join(words[k:k + 200])
    got = {(r["doc_id"], r["chunk_no"]): r["content"] for r in retrieval.release_note_chunks(spark, tables).collect()}
    assert got == expected


def test_publish_round_trip(spark, tables):
    green = _table(tables, "green_trips")
    published = jobs.ride_publish(spark, tables).collect()
    assert len(published) == len(green)
    for r in published[:200]:
        keys = list(json.loads(r["value"].replace("NaN", "null")).keys())
        assert keys == ["PULocationID", "DOLocationID", "passenger_count", "trip_distance", "tip_amount",
                        "total_amount", "lpep_pickup_datetime", "lpep_dropoff_datetime"]
        assert r["passenger_count"] is not None
