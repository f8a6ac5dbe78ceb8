"""Incremental loads of a growing REST endpoint whose records change.

Each run asks only for pages from the last one loaded so far, takes the
records that no earlier run has loaded, and adds them to a tree of tables: one
for the records and one for each nested array.  Values are stored as the text
they had in the JSON, because a key that held numbers yesterday may hold words
today; `read_loaded` types each column by the widest kind seen in any run.

Files of a run count only once the run is in the history, its last step.  A run
that breaks off leaves files that nobody reads, and is simply run again.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.functions.jsontext import quoted_numbers
from cabwise.functions.timefn import parse_local_time
from cabwise.operators.merge import table_exists
from cabwise.operators.nesting import table_tree, tree_columns
from cabwise.session import read_table, run_folder

RUNS, STATE, VERSIONS = "_runs", "_state", "_versions"
RUNS_SCHEMA = "run date, load string, rows map<string,bigint>, schema_version int, finished_at timestamp"
STATE_SCHEMA = "load string, resource string, last_page int"
VERSIONS_SCHEMA = "version int, load string, table_name string, column_name string, type string"


def _stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table at `path` with the columns of `schema`; no rows where nothing has been written yet."""
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def history(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished run: its rows in every table and the schema version it left."""
    return _stored(spark, f"{root}/{RUNS}", RUNS_SCHEMA)


def _finished(spark: SparkSession, root: str) -> Column:
    """True for rows that a finished run has written; the loads are few and prune the tables' folders."""
    return F.col("load").isin([r.load for r in history(spark, root).select("load").collect()])


def last_pages(spark: SparkSession, root: str) -> DataFrame:
    """`resource, last_page`: where the next run starts."""
    state = _stored(spark, f"{root}/{STATE}", STATE_SCHEMA).filter(_finished(spark, root))
    return state.groupBy("resource").agg(F.max("last_page").alias("last_page"))


def column_types(spark: SparkSession, root: str) -> dict[str, dict[str, str]]:
    """Type of every column of every table after the latest finished run."""
    versions = _stored(spark, f"{root}/{VERSIONS}", VERSIONS_SCHEMA).filter(_finished(spark, root))
    newest = versions.groupBy("table_name", "column_name").agg(F.max_by("type", "version").alias("type"))
    found: dict[str, dict[str, str]] = {}
    for r in newest.orderBy("table_name", "column_name").collect():  # one row a column
        found.setdefault(r.table_name, {})[r.column_name] = r.type
    return found


def read_text(spark: SparkSession, root: str, table: str, columns: list[str]) -> DataFrame:
    """A table over all finished runs, values as in the JSON; columns a run didn't have are null."""
    schema = T.StructType.fromDDL("_resource string, _key bigint, _row_id string, _parent_id string, _list_path string, _run date")
    for column in columns:
        schema = schema.add(column, "string")
    return _stored(spark, f"{root}/{table}", schema.add("load", "string")).filter(_finished(spark, root)).drop("load")


def read_loaded(spark: SparkSession, root: str, table: str = "trips") -> DataFrame:
    """A table over all finished runs, each column in the widest type that any run gave it."""
    types = column_types(spark, root).get(table, {})
    rows = read_text(spark, root, table, list(types))
    own = [F.col(c) for c in rows.columns if c not in types]
    return rows.select(*own, *(F.col(f"`{c}`").try_cast(t).alias(c) for c, t in types.items()))


def pages_to_take(answers: DataFrame, since: DataFrame) -> DataFrame:
    """`resource, page, body` of the pages that a run loads.

    Starts at each resource's last page in `since` (page 1 without one) and goes
    on until a page has no answer or holds no records.  A page's answer is its
    latest with status 200.
    """
    first = F.coalesce("last_page", F.lit(1))
    asked = answers.join(since, "resource", "left").filter(F.col("page") >= first)
    latest = asked.filter("http_status = 200").groupBy("resource", "page").agg(
        F.max_by("body", "response_id").alias("body"), F.any_value(first).alias("first")
    )
    full = latest.filter(
        F.rtrim("body").endswith("]") & F.try_variant_get(F.try_parse_json("body"), "$[0]", "variant").isNotNull()
    )
    # The last page to take is the first one without a full page after it.
    before = full.select("resource", (F.col("page") - 1).alias("page"))
    last = full.select("resource", "page", "first").join(before, ["resource", "page"], "left_anti").groupBy("resource").agg(
        F.min("page").alias("last")
    )
    opened = full.filter("page = first").select("resource")
    return full.join(last, "resource").filter("page <= last").join(opened, "resource", "left_semi").select("resource", "page", "body")


def _record_type(schema: str | None) -> T.StructType:
    """The type of all records together, from Spark's text form of it."""
    if schema is None:
        return T.StructType()
    ddl = re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], schema)
    return T.StructType.fromDDL(f"record {ddl}")["record"].dataType


def _as_text(dtype: T.DataType) -> T.DataType | None:
    """The same shape with text in place of plain values; None for keys that never had a value."""
    if isinstance(dtype, T.StructType):
        fields = [(f.name, _as_text(f.dataType)) for f in dtype.fields]
        return T.StructType([T.StructField(n, t) for n, t in fields if t is not None]) if any(t for _, t in fields) else None
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_as_text(dtype.elementType) or T.StringType())
    return None if isinstance(dtype, T.NullType) else T.StringType()


def _kind(dtype: T.DataType) -> str | None:
    """Column type for values of a JSON type; None for nulls alone."""
    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        return "double"
    return {"bigint": "bigint", "boolean": "boolean", "void": None}.get(dtype.simpleString(), "string")


def widest(old: str | None, new: str | None) -> str | None:
    """The type that holds the values of both."""
    if old is None or new is None or old == new:
        return old or new
    return "double" if {old, new} == {"bigint", "double"} else "string"


def load_run(spark: SparkSession, answers: DataFrame, root: str, run: dt.date, key: str, table: str = "trips") -> None:
    """Load what an endpoint's answers of one run add to the tables below `root`.

    `answers` has `resource, page, response_id, http_status, body`.  Of records
    with the same resource and integer `key` only the first ever is loaded;
    records without one never are.  A finished run is not repeated.
    """
    if not history(spark, root).filter(F.col("run") == F.lit(run)).isEmpty():
        return
    load = f"{run}-{uuid.uuid4().hex[:12]}"
    pages_path, new_path = f"{root}/_pages/{load}", f"{root}/_records/{load}"
    pages_to_take(answers, last_pages(spark, root)).write.parquet(pages_path)
    pages = spark.read.parquet(pages_path)

    documents = pages.select("resource", "page", F.posexplode(F.try_parse_json("body").cast("array<variant>")).alias("at", "document"))
    number = F.try_variant_get("document", f"$.{key}", "variant")
    keyed = documents.filter(F.schema_of_variant(number) == "BIGINT").withColumn("_key", F.try_variant_get(number, "$", "bigint"))
    records = _record_type(keyed.agg(F.schema_of_variant_agg("document")).first()[0])
    tables, rows = {}, {}
    if records.fields:
        known = read_text(spark, root, table, []).select(F.col("_resource").alias("resource"), "_key")
        first = keyed.groupBy("resource", "_key").agg(F.min(F.struct("page", "at")).alias("place"))
        fresh = first.join(known, ["resource", "_key"], "left_anti").select("resource", "_key", "place.page", "place.at")
        # A page that also holds elements other than objects only parses element by element.
        shape = _as_text(records)
        one_by_one = F.transform(F.from_json("body", "array<string>"), lambda element: F.from_json(element, shape))
        texts = F.coalesce(F.from_json("body", T.ArrayType(shape)), one_by_one)
        spelled = pages.select("resource", "page", quoted_numbers("body").alias("body"))
        found = spelled.select("resource", "page", F.posexplode(texts).alias("at", "record")).join(fresh, ["resource", "page", "at"])
        found.select(
            F.col("resource").alias("_resource"), "_key", F.md5(F.concat_ws("/", "resource", "_key")).alias("_row_id"), "record"
        ).write.parquet(new_path)
        tables = table_tree(spark.read.parquet(new_path), "record", table, ["_resource", "_key"])
    for name, new in tables.items():
        written = Observation()
        new.observe(written, F.count(F.lit(1)).alias("rows")).select(
            "*", F.lit(run).alias("_run"), F.lit(load).alias("load")
        ).write.mode("append").partitionBy("load").parquet(f"{root}/{name}")
        rows[name] = written.get["rows"]

    last = pages.groupBy("resource").agg(F.max("page").alias("last_page"))
    last.select(F.lit(load).alias("load"), "resource", "last_page").write.mode("append").parquet(f"{root}/{STATE}")
    old = column_types(spark, root)
    seen = {(name, c): _kind(t) for name, columns in tree_columns(records, table).items() for c, t in columns.items()}
    changed = {at: widest(old.get(at[0], {}).get(at[1]), kind) for at, kind in seen.items() if kind}
    changed = {at: kind for at, kind in changed.items() if kind != old.get(at[0], {}).get(at[1])}
    version = history(spark, root).agg(F.coalesce(F.max("schema_version"), F.lit(0))).first()[0] + bool(changed)
    if changed:
        spark.createDataFrame([(version, load, *at, kind) for at, kind in changed.items()], VERSIONS_SCHEMA).write.mode(
            "append"
        ).parquet(f"{root}/{VERSIONS}")
    spark.createDataFrame([(run, load, rows, version, dt.datetime.now(dt.timezone.utc))], RUNS_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(f"{root}/{RUNS}")


def load_recorded_runs(spark: SparkSession, tables: str, root: str) -> None:
    """Load every recorded day of the growing trip endpoint, oldest first, one run a day."""
    answers = read_table(spark, tables, "trip_page_runs")
    for (day,) in answers.select("run_day").distinct().orderBy("run_day").collect():
        load_run(spark, answers.filter(F.col("run_day") == F.lit(day)), root, day, "trip_id")


def values_of(spark: SparkSession, root: str, table: str = "trips") -> DataFrame:
    """`resource, key, table_name, list_path, column_name, value` of all values in the tables of nested arrays."""
    out = spark.createDataFrame([], "_resource string, _key bigint, table_name string, _list_path string, column_name string, value string")
    for name, columns in column_types(spark, root).items():
        if name == table:
            continue
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns))
        rows = read_text(spark, root, name, list(columns)).select("_resource", "_key", F.lit(name).alias("table_name"), "_list_path", F.inline(pairs))
        out = out.unionByName(rows.filter("value IS NOT NULL"))
    return out.withColumnsRenamed({"_resource": "resource", "_key": "key", "_list_path": "list_path"})


TRIP_NUMBERS = ["distance", "fare", "extra", "tolls", "device__battery"]
TRIP_COLUMNS = [
    "vendor", "pickup_at", "dropoff_at", "distance", "fare", "extra", "payment_type", "tolls", "device__serial", "device__battery",
]


def rest_incremental_load(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Load a growing trip endpoint day by day; the trips of all days with the day that loaded each.

    Run again with the same `folder`, only new days are loaded.
    """
    root = folder or run_folder(spark, "rest_runs")
    load_recorded_runs(spark, tables, root)
    trips = read_text(spark, root, "trips", TRIP_COLUMNS)
    typed = {c: F.col(c).try_cast("double") for c in TRIP_NUMBERS} | {c: parse_local_time(F.col(c)) for c in ("pickup_at", "dropoff_at")}
    return trips.select(
        F.col("_resource").alias("resource"), F.col("_key").alias("trip_id"), F.col("_run").alias("run_day"),
        *(typed.get(c, F.col(c)).alias(c) for c in TRIP_COLUMNS),
    )


def rest_nested_tables(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Every value in the arrays nested in the endpoint's trips, with its table and its place."""
    root = folder or run_folder(spark, "rest_runs")
    load_recorded_runs(spark, tables, root)
    return values_of(spark, root).withColumnRenamed("key", "trip_id")
