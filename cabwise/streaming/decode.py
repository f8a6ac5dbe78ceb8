"""Ride messages: encode trips as JSON, validate and decode messages.

A message is valid when its value is a JSON object with exactly the eight
ride keys; zones and passenger count are integers or null; distance, tip
and total are numbers (NaN allowed) or null; both times are
'yyyy-MM-dd HH:mm:ss' text.  Validation runs on Spark's VARIANT type, which
keeps each JSON token's type, so no Python touches a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.functions.timefn import local_text, text_as_utc
from cabwise.schemas import RIDE_FIELDS

RIDE_KEYS = [name for name, _ in RIDE_FIELDS]
INT_FIELDS = [n for n, t in RIDE_FIELDS if t == "int"]
NUM_FIELDS = [n for n, t in RIDE_FIELDS if t == "double"]
TIME_FIELDS = [n for n, t in RIDE_FIELDS if t == "string"]

# JSON has no NaN; producers that write it bare get it quoted behind a
# control-character marker so the document parses and the token stays
# distinguishable from the text "NaN".
_MARK = "\u0001"
_BARE_SPECIAL = r"([:\[,]\s*)(NaN)(\s*[,}\]])"
# The marker is written as a JSON escape, so the quoted token stays valid JSON.
_MARKED = r'$1"\\u0001$2"$3'


def ride_struct(trip_rows: DataFrame) -> DataFrame:
    """Green trips as the eight ride fields (a pruned projection)."""
    pc = F.col("passenger_count")
    return trip_rows.select(
        F.col("PULocationID").try_cast("int").alias("PULocationID"),
        F.col("DOLocationID").try_cast("int").alias("DOLocationID"),
        F.when(pc.isNull() | F.isnan(pc), F.lit(0)).otherwise(pc.try_cast("int")).alias("passenger_count"),
        "trip_distance",
        "tip_amount",
        "total_amount",
        local_text(F.col("lpep_pickup_datetime")).alias("lpep_pickup_datetime"),
        local_text(F.col("lpep_dropoff_datetime")).alias("lpep_dropoff_datetime"),
    )


def encode(rides: DataFrame) -> Column:
    """UTF-8 JSON text of the eight fields; nulls are written as null, NaN as a bare token."""
    text = F.to_json(F.struct(*RIDE_KEYS), {"ignoreNullFields": "false"})
    return F.regexp_replace(text, r':"(NaN|-?Infinity)"(?=[,}])', ":$1")


def _path(name: str) -> str:
    return f"$.{name}"


_INT_TYPES = "BIGINT|VOID"
_NUM_TYPES = r"BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)|VOID|STRING"
_TIME_TYPES = "STRING"


def _field_types() -> dict[str, str]:
    types = {n: _INT_TYPES for n in INT_FIELDS}
    types.update({n: _NUM_TYPES for n in NUM_FIELDS})
    types.update({n: _TIME_TYPES for n in TIME_FIELDS})
    return types


# The whole-object type signature of a well-formed ride: Spark lists object
# fields sorted by name, so one anchored pattern checks keys and types.
_SIGNATURE = "^OBJECT<" + ", ".join(f"{n}: ({t})" for n, t in sorted(_field_types().items())) + ">$"


def _once(expr: Column, name: str) -> Column:
    """`expr` as a generated column: evaluated once per row.

    Filters on the decoded status are pushed down through projections and
    would otherwise inline this expression once per reference; a filter
    cannot move below the generator that produces its input.
    """
    return F.inline(F.array(F.struct(expr.alias(name))))


def decode(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate and decode each message; bad ones get status 'quarantined'.

    Keeps the message coordinates (partition, offset) and adds status, the
    eight fields, event_time (pickup as a UTC instant) and a reason naming
    the first rule a quarantined message broke.  Each message is parsed
    once; one type signature of the parsed object checks all keys and
    token types, so the per-message work is a few lookups.
    """
    raw = F.col("value").cast("string")
    text = F.regexp_replace(raw, _BARE_SPECIAL, _MARKED)
    parsed = messages.select("partition", "offset", *keep, _once(F.try_parse_json(text), "__doc"))
    doc = F.col("__doc")
    extracted = parsed.select(
        "partition",
        "offset",
        *keep,
        _once(F.schema_of_variant(doc), "__sig"),
        *[F.try_variant_get(doc, _path(n), "int").alias(n) for n in INT_FIELDS],
        *[F.try_variant_get(doc, _path(n), "string").alias(f"__txt_{n}") for n in INT_FIELDS + NUM_FIELDS],
        *[F.try_variant_get(doc, _path(n), "double").alias(f"__num_{n}") for n in NUM_FIELDS],
        *[F.try_variant_get(doc, _path(n), "string").alias(n) for n in TIME_FIELDS],
    )
    sig = F.col("__sig")
    typed = extracted.select(
        "*",
        *[F.regexp_extract(sig, rf"[<, ]{n}: ([A-Z]+)", 1).alias(f"__t_{n}") for n in RIDE_KEYS],
        *[text_as_utc(F.col(n)).alias(f"__utc_{n}") for n in TIME_FIELDS],
        sig.rlike(_SIGNATURE).alias("__well_formed"),
    )
    field_type = {n: F.col(f"__t_{n}") for n in RIDE_KEYS}
    checks: list[tuple[Column, str]] = [(~F.startswith(sig, F.lit("OBJECT<")), "not a JSON object")]
    missing = F.lit(False)
    for n in RIDE_KEYS:
        missing = missing | (field_type[n] == F.lit(""))
    checks.append((missing, "keys differ from the ride schema"))
    for n in INT_FIELDS:
        ok = (field_type[n] == F.lit("VOID")) | ((field_type[n] == F.lit("BIGINT")) & F.col(n).isNotNull())
        checks.append((~ok, f"{n} is not an integer"))
    for n in NUM_FIELDS:
        t = field_type[n]
        marked = (t == F.lit("STRING")) & F.startswith(F.col(f"__txt_{n}"), F.lit(_MARK))
        ok = t.isin("VOID", "BIGINT", "DOUBLE", "FLOAT", "DECIMAL") | marked
        checks.append((~ok, f"{n} is not a number"))
    for n in TIME_FIELDS:
        ok = (field_type[n] == F.lit("STRING")) & F.col(f"__utc_{n}").isNotNull()
        checks.append((~ok, f"{n} is not a yyyy-MM-dd HH:mm:ss time"))
    # Whatever still breaks the signature is a surplus key.
    checks.append((~F.col("__well_formed"), "keys differ from the ride schema"))
    # The first failed rule names the reason (a flat array keeps the
    # expression shallow, which keeps planning cheap for every micro-batch).
    flags = F.array(*[F.when(F.coalesce(failed, F.lit(True)), F.lit(why)) for failed, why in checks])
    reason = F.try_element_at(F.array_compact(flags), F.lit(1))
    numbers = {
        n: F.when(
            F.startswith(F.col(f"__txt_{n}"), F.lit(_MARK)),
            F.regexp_replace(F.col(f"__txt_{n}"), _MARK, "").try_cast("double"),
        ).otherwise(F.col(f"__num_{n}"))
        for n in NUM_FIELDS
    }
    staged = typed.select(
        "partition", "offset", *keep, reason.alias("reason"),
        *INT_FIELDS, *[numbers[n].alias(n) for n in NUM_FIELDS], *TIME_FIELDS,
        F.col("__utc_lpep_pickup_datetime").alias("__event_time"),
    )
    valid = F.col("reason").isNull()
    out = [F.col("partition"), F.col("offset"),
           F.when(valid, F.lit("ok")).otherwise(F.lit("quarantined")).alias("status")]
    out += [F.when(valid, F.col(n)).alias(n) for n in RIDE_KEYS]
    out += [F.when(valid, F.col("__event_time")).alias("event_time"), F.col("reason"), *keep]
    return staged.select(*out)


def valid_rides(decoded: DataFrame) -> DataFrame:
    """The eight fields and event time of the valid messages."""
    return decoded.filter(F.col("status") == F.lit("ok")).select(*RIDE_KEYS, "event_time")


def from_value(values: DataFrame) -> DataFrame:
    """Decode trusted messages (our own output) straight into the fields."""
    schema = ", ".join(f"{n} {t}" for n, t in RIDE_FIELDS)
    parsed = F.from_json(F.col("value"), schema, {"allowNonNumericNumbers": "true"})
    return values.select("value", parsed.alias("r")).select("value", *[F.col(f"r.{n}").alias(n) for n in RIDE_KEYS])
