"""Text, time and CSV expressions on hand-made values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cabwise.functions.csvtext import split_fields, strip_line_end, typed_value
from cabwise.functions.text import md5_bytes, md5_hex, plain_decimal_text
from cabwise.functions.timefn import local_as_utc, parse_local_time, text_as_utc


def test_plain_decimal_text(spark):
    values = [7.0, 0.5, 1e7, 13.45, -2.5, 0.0, 1.5e-4, 0.1 + 0.2, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_decimal_text(F.col("x"))).collect()]
    assert got == ["7", "0.5", "10000000", "13.45", "-2.5", "0", "0.00015", "0.30000000000000004", "NaN", None]


def test_fingerprint_separator_and_fields(spark):
    rows = [(1, 23, 10.0), (12, 3, 10.0), (1, 23, 11.0)]
    df = spark.createDataFrame(rows, "pu bigint, do bigint, fare double")
    five = [(F.col("pu"), "bigint"), (F.col("do"), "bigint")]
    seven = five + [(F.col("fare"), "double")]
    out = df.select(
        md5_hex(five).alias("plain"), md5_hex(five, "|").alias("sep"), md5_hex(seven).alias("seven"),
        md5_bytes(five).alias("binary"),
    ).collect()
    assert out[0]["plain"] == out[1]["plain"]  # (1, 23) and (12, 3) collide without a separator
    assert out[0]["sep"] != out[1]["sep"]
    assert out[0]["seven"] != out[2]["seven"]  # fare is part of the seven-field id
    assert out[0]["binary"] == out[2]["binary"]  # ...but not of the five-field one
    assert len(out[0]["binary"]) == 16


def test_time_parsing_is_strict_and_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2024-10-01 10:00:00", "2023-02-30 10:00:00", "2024-10-01T10:00:00", "2024-3-1 10:00:00", None,
                 "2024-03-10 02:30:00"]
        df = spark.createDataFrame([(t,) for t in texts], "s string")
        rows = df.select(
            parse_local_time(F.col("s")).cast("string").alias("ntz"),
            F.unix_timestamp(text_as_utc(F.col("s"))).alias("utc"),
            F.unix_timestamp(local_as_utc(parse_local_time(F.col("s")))).alias("utc2"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r["ntz"] for r in rows] == ["2024-10-01 10:00:00", None, None, None, None, "2024-03-10 02:30:00"]
    assert rows[0]["utc"] == int(dt.datetime(2024, 10, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    # A wall time inside a daylight-saving gap of the session zone is kept as written.
    assert rows[5]["utc"] == rows[5]["utc2"] == int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())


def test_csv_split_and_types(spark):
    lines = ['1,"N",2.5,,x\r', '"a,b",2', ",", "7,8", '1,2,"abc,4']  # the last one is cut inside quotes
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    text = strip_line_end(F.col("line"))
    rows = df.select(split_fields(text).alias("f")).collect()
    assert rows[0]["f"] == ["1", "N", "2.5", "", "x"]
    assert rows[1]["f"] == ["a,b", "2"]
    assert rows[2]["f"] == ["", ""] and rows[3]["f"] == ["7", "8"] and rows[4]["f"] == ["1", "2", '"abc,4']
    vals = spark.createDataFrame([("12",), ("1.5",), ("abc",), ("",), ("NaN",), ("-3",)], "s string")
    got = vals.select(typed_value(F.col("s"), "bigint").alias("i"), typed_value(F.col("s"), "double").alias("d")).collect()
    assert [r["i"] for r in got] == [12, None, None, None, None, -3]
    assert [r["d"] for r in got] == [12.0, 1.5, None, None, None, -3.0]
