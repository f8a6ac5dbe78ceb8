"""REST trip pages to relational tables, with load metadata and history.

The pipeline: pick the pages to load (below each resource's first empty
page), land their records as raw JSON lines, infer the record schema from
the landed data, normalize records into a parent table and one child table
per nested array, and load both with the load id.  Three metadata tables
record each run: the load history, the pipeline state (last page per
resource) and the schema versions.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.functions.timefn import parse_local_time
from cabwise.operators.merge import table_exists
from cabwise.operators.nesting import child_table, flatten_columns
from cabwise.session import run_folder
from cabwise.sources.rest import fetch_waves, first_empty_pages, latest_ok, pages_to_load, recorded_responses

PARENT_TABLE = "yellow_trips"
LOADS, STATE, VERSIONS = "_loads", "_pipeline_state", "_versions"
LOADS_SCHEMA = (
    "load_id string, status string, tables int, rows bigint, schema_version int, schema string, inserted_at timestamp"
)

# Declared types of the known record fields (after snake-casing); fields
# not listed keep the type inferred from the landed records.
DECLARED_TYPES = {
    "vendor_name": "string",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "start_lon": "double",
    "start_lat": "double",
    "end_lon": "double",
    "end_lat": "double",
    "payment_type": "string",
    "fare_amt": "double",
    "surcharge": "double",
    "mta_tax": "double",
    "tip_amt": "double",
    "tolls_amt": "double",
    "total_amt": "double",
}


@dataclass
class LoadResult:
    load_id: str
    tables: dict[str, str]
    schema_version: int
    schemas: dict[str, T.StructType]
    rows: dict[str, int]


def land_records(responses: DataFrame, raw_path: str) -> None:
    """Store every record of the pages to load as one JSON line, with its
    resource, page and position, before anything inspects them."""
    pages = pages_to_load(responses)
    records = pages.select(
        "resource", "page", F.posexplode(F.from_json("body", "array<string>")).alias("pos", "record")
    )
    meta = F.to_json(F.struct("resource", "page", "pos"))
    line = F.concat(F.expr("substring(meta, 1, length(meta) - 1)"), F.lit(',"record":'), F.col("record"), F.lit("}"))
    records.select(meta.alias("meta"), "record").select(line.alias("value")).write.mode("overwrite").text(raw_path)


def _typed(col_name: str, dtype: T.DataType) -> F.Column:
    c = F.col(col_name)
    if col_name.endswith("_date_time") and isinstance(dtype, T.StringType):
        return parse_local_time(c).alias(col_name)
    if col_name in DECLARED_TYPES:
        return c.cast(DECLARED_TYPES[col_name]).alias(col_name)
    return c


def normalize(spark: SparkSession, raw_path: str, load_id: str) -> dict[str, DataFrame]:
    """Parent table and child tables of the landed records.

    Fields that are null in every record get no column (schema inference
    drops them); objects flatten into `a__b` columns; arrays become child
    tables named `yellow_trips__<field>`.
    """
    raw = spark.read.option("dropFieldIfAllNull", True).option("allowNonNumericNumbers", True).json(raw_path)
    if "record" not in raw.columns:
        empty = spark.createDataFrame([], "_load_id string, _row_id string, resource string, page int")
        return {PARENT_TABLE: empty}
    record_type = raw.schema["record"].dataType
    columns, arrays = flatten_columns(F.col("record"), record_type)
    row_id = F.sha2(F.concat_ws("|", F.lit(load_id), F.col("resource"), F.col("page").cast("string"), F.col("pos").cast("string")), 256)
    wide = raw.select(
        F.lit(load_id).alias("_load_id"),
        row_id.alias("_row_id"),
        "resource",
        F.col("page").cast("int").alias("page"),
        *columns,
        *[value.alias(name) for name, value, _ in arrays],
    )
    out: dict[str, DataFrame] = {}
    for name, _, atype in arrays:
        out[f"{PARENT_TABLE}__{name}"] = child_table(wide, name, atype.elementType, ["_load_id"])
    parent = wide.drop(*[name for name, _, _ in arrays])
    parent = parent.select(*[_typed(f.name, f.dataType) for f in parent.schema.fields])
    out = {PARENT_TABLE: parent, **out}
    for name in list(out):
        if name != PARENT_TABLE and "amount" in out[name].columns:
            out[name] = out[name].withColumn("amount", F.col("amount").cast("double"))
    return out


def _schema_doc(tables: dict[str, DataFrame]) -> str:
    return json.dumps({n: json.loads(df.schema.json()) for n, df in sorted(tables.items())}, sort_keys=True)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at `path`, or no rows where nothing has been written yet."""
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def _columns(schema_doc: str) -> dict[str, str]:
    """Every column of a schema document as 'table.column', with its type."""
    return {
        f"{table}.{field['name']}": json.dumps(field["type"], sort_keys=True)
        for table, schema in json.loads(schema_doc).items() for field in schema["fields"]
    }


def run_load(spark: SparkSession, responses: DataFrame, root: str, load_id: str) -> LoadResult:
    """Extract, normalize and load one run; record it in the metadata tables.

    The raw responses are stored first; page selection, landing and
    normalization all read the stored copy, never the endpoint again.  A run
    that breaks off at any step is recorded as failed.  The schema version
    rises when a run adds or changes a column relative to the run before it.
    """
    history = _read_or_empty(spark, f"{root}/{LOADS}", LOADS_SCHEMA)
    past = history.filter(F.col("schema").isNotNull()).orderBy(F.col("inserted_at").desc()).first()
    version, doc = (past["schema_version"] if past else 0), None
    status, paths, schemas, rows = "failed", {}, {}, {}
    try:
        pages_path = f"{root}/raw_pages/{load_id}"
        responses.write.mode("overwrite").parquet(pages_path)
        responses = spark.read.parquet(pages_path)
        raw_path = f"{root}/raw/{load_id}"
        land_records(responses, raw_path)
        tables = normalize(spark, raw_path, load_id)
        for name, df in tables.items():
            path = f"{root}/{name}"
            # Each load owns its partition: a rerun of the same load replaces it.
            written = Observation()  # counts the rows on their way into the table
            df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("_load_id").parquet(path)
            paths[name], schemas[name], rows[name] = path, df.schema, written.get.get("rows", 0)
        doc = _schema_doc(tables)
        if not past or _columns(doc).items() - _columns(past["schema"]).items():
            version += 1
            spark.createDataFrame([(version, doc, load_id)], "version int, schema string, load_id string").write.mode(
                "append"
            ).parquet(f"{root}/{VERSIONS}")
        # Fetching ends at the first empty page; stale pages behind it don't count.
        fetched = latest_ok(responses).join(first_empty_pages(responses), "resource", "left")
        state = fetched.groupBy("resource").agg(F.least(F.max("page"), F.max("end_page")).alias("last_page"))
        state.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(f"{root}/{STATE}")
        status = "loaded"
    finally:
        spark.createDataFrame(
            [(load_id, status, len(paths), sum(rows.values()) if status == "loaded" else 0, version, doc, dt.datetime.now(dt.timezone.utc))], LOADS_SCHEMA
        ).write.mode("append").parquet(f"{root}/{LOADS}")
    return LoadResult(load_id, paths, version, schemas, rows)


def fetch_and_load(
    spark: SparkSession, resources: list[str], fetch: Callable[[str, int], tuple[int, str | None]], root: str, load_id: str
) -> LoadResult:
    """Fetch every page of the resources from a live endpoint and load them as one run."""
    return run_load(spark, fetch_waves(spark, resources, fetch, f"{root}/fetched/{load_id}"), root, load_id)


def read_table_of_load(spark: SparkSession, result: LoadResult, name: str) -> DataFrame:
    """The rows of one load, with the columns that this load wrote; other loads may have had others."""
    stored = spark.read.schema(result.schemas[name]).parquet(result.tables[name])
    return stored.filter(F.col("_load_id") == F.lit(result.load_id))


PARENT_COLUMNS = [
    "_load_id", "_row_id", "resource", "page", "vendor_name", "trip_pickup_date_time", "trip_dropoff_date_time",
    "passenger_count", "trip_distance", "start_lon", "start_lat", "end_lon", "end_lat", "payment_type", "fare_amt",
    "surcharge", "mta_tax", "tip_amt", "tolls_amt", "total_amt", "device__serial", "device__firmware",
]


def _ordered(df: DataFrame) -> DataFrame:
    known = [c for c in PARENT_COLUMNS if c in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])


def _run(spark: SparkSession, tables: str, load_id: str) -> LoadResult:
    return run_load(spark, recorded_responses(spark, tables), run_folder(spark, "rest_pipeline"), load_id)


def rest_trip_load(spark: SparkSession, tables: str, load_id: str = "load-0001") -> DataFrame:
    """Load every resource up to its first empty page; the parent table."""
    result = _run(spark, tables, load_id)
    return _ordered(read_table_of_load(spark, result, PARENT_TABLE))


def rest_nested_children(spark: SparkSession, tables: str, load_id: str = "load-0001") -> DataFrame:
    """The fare-adjustment child table of a load."""
    result = _run(spark, tables, load_id)
    name = f"{PARENT_TABLE}__fare_adjustments"
    if name not in result.tables:
        return spark.createDataFrame([], "_parent_id string, _list_idx int, code string, amount double, _load_id string")
    return read_table_of_load(spark, result, name).select("_parent_id", "_list_idx", "code", "amount", "_load_id")


def row_metrics(spark: SparkSession, result: LoadResult, names: list[str]) -> DataFrame:
    """Rows that one load wrote into each of its data tables, as counted by the writes."""
    rows = [(result.load_id, name, result.rows.get(name, 0)) for name in names]
    return spark.createDataFrame(rows, "load_id string, table_name string, items_count bigint")


def load_row_metrics(spark: SparkSession, tables: str, load_id: str = "load-0001") -> DataFrame:
    result = _run(spark, tables, load_id)
    return row_metrics(spark, result, [PARENT_TABLE, f"{PARENT_TABLE}__fare_adjustments"])


def rest_load_history(spark: SparkSession, tables: str, load_ids: tuple[str, ...] = ("load-0001", "load-0002")) -> DataFrame:
    """Run the load once per load id into one pipeline; its load history."""
    root = run_folder(spark, "rest_pipeline")
    responses = recorded_responses(spark, tables)
    for load_id in load_ids:
        run_load(spark, responses, root, load_id)
    return spark.read.parquet(f"{root}/{LOADS}").select("load_id", "status", "tables", "rows", "schema_version")


def trip_summary(trips: DataFrame) -> DataFrame:
    """Dataset span, share paid by 'Credit' (exact text) and total tips."""
    total = F.coalesce(F.sum("tip_amt"), F.lit(0.0))
    out = trips.agg(
        F.min("trip_pickup_date_time").alias("first_pickup"),
        F.max("trip_dropoff_date_time").alias("last_dropoff"),
        F.try_divide(F.count_if(F.col("payment_type") == F.lit("Credit")), F.count(F.lit(1))).cast("double").alias("credit_share"),
        total.cast("double").alias("total_tips"),
    )
    return out.withColumn("total_tips_text", F.format_number(F.round("total_tips", 2), 2))


def rest_trip_summary(spark: SparkSession, tables: str, load_id: str = "load-0001") -> DataFrame:
    result = _run(spark, tables, load_id)
    return trip_summary(read_table_of_load(spark, result, PARENT_TABLE))
