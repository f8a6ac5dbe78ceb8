"""Incremental REST loads equal a plain walk over the answers, run by run."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from cabwise.plans import rest_runs
from cabwise.plans.rest_runs import column_types, history, last_pages, load_run, read_loaded, read_text, values_of
from cabwise.session import run_folder
from tests.conftest import data_root

ANSWERS = "run_day date, response_id bigint, resource string, page int, http_status int, body string"
DAYS = [dt.date(2024, 8, d) for d in (1, 2, 3)]


class Number(str):
    """A JSON number as it is spelled."""


def read(body):
    try:
        return json.loads(body or "", parse_int=Number, parse_float=Number)
    except ValueError:
        return None


def plain(value):
    return ("true" if value else "false") if isinstance(value, bool) else None if value is None else str(value)


def flat(value, name=""):
    """Plain values and arrays of an object, by prefixed name."""
    if isinstance(value, dict):
        return {k: v for key, part in value.items() for k, v in flat(part, f"{name}__{key}" if name else key).items()}
    return {name or "value": value}


def nested(value, table, path=()):
    for name, part in flat(value).items():
        if isinstance(part, list):
            for at, element in enumerate(part):
                yield from nested(element, f"{table}__{name}", (*path, at))
        elif path and part is not None:
            yield table, "/".join(map(str, path)), name, plain(part)


def expected(answers):
    """Loaded records by resource and id, with the day of their run."""
    start, loaded = {}, {}
    for day in sorted({a[0] for a in answers}):
        pages = {(r, p): body for _, _, r, p, _, body in sorted(a for a in answers if a[0] == day and a[4] == 200)}
        for resource in sorted({r for r, _ in pages}):
            page = start.get(resource, 1)
            while isinstance(records := read(pages.get((resource, page))), list) and records:
                for record in records:
                    key = record.get("trip_id") if isinstance(record, dict) else None
                    if isinstance(key, Number) and key.lstrip("-").isdigit():
                        loaded.setdefault((resource, int(key)), (day, record))
                start[resource], page = page, page + 1
    return start, loaded


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_days_match_a_plain_walk(spark, folder):
    tables, root = os.path.join(data_root(), folder), run_folder(spark, "test_runs")
    answers = [tuple(r) for r in spark.read.parquet(f"{tables}/trip_page_runs.parquet").select(*[c.split()[0] for c in ANSWERS.split(", ")]).collect()]
    _, loaded = expected(answers)
    found = rest_runs.rest_incremental_load(spark, tables, root).collect()
    assert len(found) == len(loaded)
    for r in found:
        day, record = loaded[r.resource, r.trip_id]
        values = flat(record)
        assert (r.run_day, r.vendor, r.payment_type, r.device__serial) == (day, plain(values.get("vendor")), values.get("payment_type"), values.get("device__serial"))
        assert str(r.pickup_at) == values["pickup_at"]
        for name in rest_runs.TRIP_NUMBERS:
            assert r[name] == (None if values.get(name) is None else float(values[name]))
    arrays = sorted((*at, *row) for at, (_, record) in loaded.items() for row in nested(record, "trips"))
    assert sorted(tuple(r) for r in rest_runs.rest_nested_tables(spark, tables, root).collect()) == arrays
    assert history(spark, root).count() == len({a[0] for a in answers})  # the second query loaded nothing anew
    for name in column_types(spark, root):
        above = name.rpartition("__")[0]
        if above:
            rows = read_text(spark, root, name, [])
            assert rows.select("_row_id").distinct().count() == rows.count()
            parents = read_text(spark, root, above, []).select("_row_id")
            assert rows.join(parents, rows["_parent_id"] == parents["_row_id"], "left_anti").isEmpty()


# Answers made up for the test: columns appear, change type and hold odd values.
FIRST = [{"trip_id": 1, "vendor": 7, "a": 1}, {"trip_id": 2, "vendor": None, "tags": [], "lists": [[1, 2], [], [3]]}, {"trip_id": "3"}, None]
SECOND = [{"trip_id": 4, "vendor": "7-B", "a": 2.5, "new": True, "tags": ["x", "", None], "box": {"in": [{"deep": {"er": ["y"]}}]}}, {"trip_id": 1, "vendor": 9}]
MADE_UP = [
    (DAYS[0], 1, "r", 1, 200, json.dumps(FIRST).replace('"vendor": 7', '"vendor": 7.50')), (DAYS[0], 2, "r", 2, 200, "[]"),
    (DAYS[0], 3, "r", 3, 200, json.dumps([{"trip_id": 99}])), (DAYS[0], 4, "q", 1, 503, None), (DAYS[0], 5, "s", 1, 200, "[1, 2"),
    (DAYS[1], 6, "r", 1, 200, json.dumps(FIRST)), (DAYS[1], 7, "r", 2, 200, "[]"), (DAYS[1], 8, "r", 2, 200, json.dumps(SECOND)),
    (DAYS[1], 9, "q", 1, 200, json.dumps([{"trip_id": 1}, 5, "x", {"trip_id": 1, "a": 5}])), (DAYS[1], 10, "r", 4, 200, json.dumps(FIRST)),
    (DAYS[2], 11, "r", 1, 200, json.dumps([{"trip_id": 50}, 5, "x"])), (DAYS[2], 12, "r", 2, 200, json.dumps([*SECOND, {"trip_id": 6, "tags": "none"}])),
]


def run(spark, root, day):
    load_run(spark, spark.createDataFrame([a for a in MADE_UP if a[0] == day], ANSWERS), root, day, "trip_id")


def test_changed_columns_broken_runs_and_repeats(spark, monkeypatch):
    root = run_folder(spark, "test_runs")
    run(spark, root, DAYS[0])
    with monkeypatch.context() as patch:
        patch.setattr(rest_runs, "tree_columns", lambda *_: 1 / 0)  # breaks off once all tables are written
        with pytest.raises(ZeroDivisionError):
            run(spark, root, DAYS[1])
    assert read_loaded(spark, root).count() == 2
    for day in (*DAYS[1:], DAYS[1]):
        run(spark, root, day)
    start, loaded = expected(MADE_UP)
    rows = {(r["_resource"], r["_key"]): r for r in read_loaded(spark, root).collect()}
    assert rows.keys() == loaded.keys() and {k: r["_run"] for k, r in rows.items()} == {k: day for k, (day, _) in loaded.items()}
    assert {r.resource: r.last_page for r in last_pages(spark, root).collect()} == start
    assert [rows["r", k]["vendor"] for k in (1, 2, 4)] == ["7.50", None, "7-B"]
    assert [rows["r", k]["a"] for k in (1, 4)] == [1.0, 2.5] and [rows["r", k]["new"] for k in (1, 4)] == [None, True]
    assert rows["r", 6]["tags"] == "none"
    arrays = sorted((*at, *row) for at, (_, record) in loaded.items() for row in nested(record, "trips"))
    assert sorted(tuple(r) for r in values_of(spark, root).collect()) == arrays
    assert [r.schema_version for r in history(spark, root).orderBy("run").collect()] == [1, 2, 3]
