"""File readers and writers on small files the tests create."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from cabwise.plans.landing import AS_IS, land_raw, parquet_rewrite
from cabwise.plans.rest import fetch_and_load
from cabwise.sources.files import (
    create_external_csv_table,
    file_line_counts,
    monthly_paths,
    read_csv_strict,
    read_csv_typed,
    read_csv_untyped,
    read_json_documents,
)
from cabwise.session import run_folder
from cabwise.sources.rest import fetch_waves, pages_to_load

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,"
          "PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,"
          "total_amount,congestion_surcharge")
GOOD = "1,2024-01-01 00:00:00,2024-01-01 00:10:00,1,1.5,1,N,161,237,1,5,0,0.5,1,0,1,8.5,2.5"


def _write(path, lines, gz=False):
    data = "\r\n".join(lines) + "\r\n"
    if gz:
        with gzip.open(path, "wt") as f:
            f.write(data)
    else:
        with open(path, "w") as f:
            f.write(data)
    return path


def test_typed_and_untyped_csv(spark, tmp_path):
    paths = monthly_paths(str(tmp_path), "yellow", ["2024-01"])
    _write(paths[0], [HEADER, GOOD, GOOD.replace("1.5", "abc")], gz=True)
    rows = read_csv_typed(spark, paths, "yellow").orderBy(F.col("trip_distance").asc_nulls_first()).collect()
    assert [r["trip_distance"] for r in rows] == [None, 1.5]
    assert rows[0]["source_file"] == "yellow_tripdata_2024-01.csv.gz"
    counts = file_line_counts(spark, paths).first()
    assert (counts["lines"], counts["data_rows"]) == (3, 2)
    zones = _write(str(tmp_path / "zones.csv"), ['"LocationID","Borough","Zone","service_zone"', '1,"NA","N/A","N/A"'])
    z = read_csv_untyped(spark, [zones]).first()
    assert (z["LocationID"], z["Borough"], z["Zone"]) == ("1", "NA", "N/A")


def test_strict_load_fails_on_a_bad_row(spark, tmp_path):
    path = _write(str(tmp_path / "bad.csv"), [HEADER, GOOD, ",".join(GOOD.split(",")[:14])])
    with pytest.raises(Exception):
        read_csv_strict(spark, [path], "yellow").write.format("noop").mode("overwrite").save()
    good = _write(str(tmp_path / "good.csv"), [HEADER, GOOD])
    assert read_csv_strict(spark, [good], "yellow").count() == 1


def test_external_table_drops_short_rows_and_surplus_values(spark, tmp_path):
    folder = tmp_path / "ext"
    folder.mkdir()
    no_surcharge = GOOD.removesuffix("2.5")
    short = GOOD.removesuffix(",8.5,2.5")
    _write(str(folder / "part.csv"), [HEADER, GOOD + ",9,9", GOOD, no_surcharge, no_surcharge + ",9", short, '"1,2"' + short[1:]])
    for _ in range(2):  # laid again, it replaces the first
        table = create_external_csv_table(spark, "ext_test_table", str(folder), "yellow")
        assert table.count() == 4 and table.filter("congestion_surcharge = 2.5").count() == 2
        assert table.filter("congestion_surcharge IS NULL").select("VendorID").collect() == [(1,), (1,)]


def test_json_documents(spark, tmp_path):
    doc = {"products": [{"brand": "A", "price": 1.5}, {"price": 2}], "total": 2}
    path = tmp_path / "doc.json"
    path.write_text(json.dumps(doc, indent=2))
    df = read_json_documents(spark, [str(path)])
    assert df.select(F.size("products")).first()[0] == 2


def test_fetch_waves_stops_at_first_empty_page(spark):
    # A made-up endpoint: two full pages per resource, then an empty one, then a stale full page.
    def fetch(resource, page):
        if page <= 2 or page == 4:
            return 200, json.dumps([{"resource": resource, "page": page}])
        return 200, "[]"

    folder = run_folder(spark, "test_fetch")
    fetched = fetch_waves(spark, ["a", "b"], fetch, folder, wave=3)
    pages = sorted((r["resource"], r["page"]) for r in pages_to_load(fetched).collect())
    assert pages == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]


def test_parquet_rewrite_writes_exactly_four_files(spark, tables):
    output = run_folder(spark, "test_rewrite")
    first = parquet_rewrite(spark, tables, output=output).count()
    again = parquet_rewrite(spark, tables, output=output)
    files = [f for f in os.listdir(output) if f.startswith("part-") and f.endswith(".parquet")]
    assert len(files) == 4
    assert again.count() == first


def test_each_file_binds_by_its_own_header(spark, tmp_path):
    names, values = HEADER.split(","), GOOD.split(",")
    swap = lambda row: ",".join([*row[:7], row[8], row[7], *row[9:]])  # dropoff zone before pickup zone
    paths = [_write(str(tmp_path / "a.csv"), [HEADER, GOOD]), _write(str(tmp_path / "b.csv"), [swap(names), swap(values)]),
             _write(str(tmp_path / "c.csv"), [",".join(names[:5]), ",".join(values[:5])])]
    rows = read_csv_typed(spark, paths, "yellow").orderBy("source_file").collect()
    assert [(r["PULocationID"], r["DOLocationID"]) for r in rows] == [(161, 237), (161, 237), (None, None)]


def test_fetch_asks_again_and_misses_no_page(spark):
    # A made-up endpoint of nine pages whose page 2 answers only the second time.
    folder = run_folder(spark, "test_retry")

    def fetch(resource, page):
        seen = f"/tmp/{os.path.basename(folder)}-{page}"
        if page == 2 and not os.path.exists(seen):
            open(seen, "w").close()
            return 503, None
        return 200, "[]" if page > 9 else json.dumps([{"trip": page}])

    result = fetch_and_load(spark, ["a"], fetch, folder, "load-a")
    assert sorted(r["page"] for r in spark.read.parquet(result.tables["yellow_trips"]).collect()) == list(range(1, 10))
    with pytest.raises(RuntimeError):
        fetch_waves(spark, ["a"], lambda r, p: (503, None), f"{folder}/down", wave=1, tries=2)


def test_landed_text_keeps_white_space(spark, tmp_path):
    values = [" B1 ", "two\nlines", 'one\r\n"two"\n\n', ""]
    rows = spark.createDataFrame([(v, "x", "fhv_tripdata_2024-01.csv.gz") for v in values], "base string, other string, source_file string")
    land_raw(rows, str(tmp_path), "fhv")
    assert sorted(r["base"] or "" for r in spark.read.options(**AS_IS).csv(f"{tmp_path}/fhv").collect()) == sorted(values)
