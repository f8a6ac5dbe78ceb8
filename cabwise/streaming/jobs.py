"""Stream jobs over the ride topic and their batch equivalents.

Each transform takes a DataFrame of topic messages, so the same code runs
on a live stream (Kafka or files) and on the stored log as one batch.
Stream runs keep their state in a checkpoint folder: a restarted job
resumes from the last committed offsets.
"""

from __future__ import annotations

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabwise.operators.merge import ensure_table
from cabwise.operators.ranking import top_per_group, top_rows
from cabwise.operators.sessions import sessions, shared_sessions
from cabwise.session import run_folder
from cabwise.sources.topic import topic_log, topic_stream
from cabwise.streaming.decode import RIDE_KEYS, decode, valid_rides
from cabwise.streaming.sinks import KeyedTable, SingleRowTable

FIVE_MINUTES_US = 5 * 60 * 1_000_000
SESSION_DELAY = "5 seconds"
SESSION_SCHEMA = "session_start timestamp, session_end timestamp, PULocationID int, num_trips bigint"
RIDE_SCHEMA = (
    "PULocationID int, DOLocationID int, passenger_count int, trip_distance double, tip_amount double, "
    "total_amount double, lpep_pickup_datetime string, lpep_dropoff_datetime string"
)


# ------------------------------------------------------------- transforms


def zone_window_counts(rides: DataFrame, width: str = "5 minutes", delay: str | None = "1 minute") -> DataFrame:
    """Rides per pickup zone in tumbling event-time windows."""
    if delay:
        rides = rides.withWatermark("event_time", delay)
    out = rides.groupBy(F.window("event_time", width), "PULocationID").agg(F.count(F.lit(1)).alias("num_trips"))
    return out.select(F.col("window.start").alias("window_start"), "PULocationID", "num_trips")


def window_tips(rides: DataFrame, width: str = "1 hour", delay: str | None = "1 minute") -> DataFrame:
    """Total tips per tumbling event-time window."""
    if delay:
        rides = rides.withWatermark("event_time", delay)
    out = rides.groupBy(F.window("event_time", width)).agg(F.sum("tip_amount").alias("total_tip"))
    return out.select(F.col("window.start").alias("window_start"), "total_tip")


def zone_session_stream(rides: DataFrame, gap: str = "5 minutes", delay: str = SESSION_DELAY) -> DataFrame:
    """Per-zone sessions on a live stream (emitted once the watermark closes them)."""
    out = (
        rides.withWatermark("event_time", delay)
        .groupBy(F.session_window("event_time", gap), "PULocationID")
        .agg(F.count(F.lit(1)).alias("num_trips"))
    )
    return out.select(
        F.col("session_window.start").alias("session_start"),
        F.col("session_window.end").alias("session_end"),
        "PULocationID",
        "num_trips",
    )


def long_trips(rides: DataFrame, miles: float = 5.0) -> DataFrame:
    """Rides longer than `miles`; null and NaN distances are skipped."""
    d = F.col("trip_distance")
    return rides.filter(d.isNotNull() & ~F.isnan(d) & (d > F.lit(miles)))


# ------------------------------------------------------------ stream runs


def run_stream(writer, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Start a stream; without a trigger, read all that is there and wait for the end."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if not trigger:
        query.awaitTermination()
    return query


def stream_zone_counts(messages: DataFrame, table: KeyedTable, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep trips_count_per_pulocation up to date: upsert per micro-batch."""
    counts = zone_window_counts(valid_rides(decode(messages)))
    writer = counts.writeStream.outputMode("update").foreachBatch(table.upsert)
    return run_stream(writer, checkpoint, trigger)


def stream_hourly_tips(messages: DataFrame, table: KeyedTable, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    tips = window_tips(valid_rides(decode(messages)))
    writer = tips.writeStream.outputMode("update").foreachBatch(table.upsert)
    return run_stream(writer, checkpoint, trigger)


def stream_zone_sessions(messages: DataFrame, table: KeyedTable, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Closed per-zone sessions, upserted into trips_session_per_pulocation."""
    out = zone_session_stream(valid_rides(decode(messages)))
    writer = out.writeStream.outputMode("append").foreachBatch(table.upsert)
    return run_stream(writer, checkpoint, trigger)


def stream_archive(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append every valid ride to the processed_events table (exactly once)."""
    rides = valid_rides(decode(messages)).select(*RIDE_KEYS)
    return run_stream(rides.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, trigger)


def stream_quarantine(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append every invalid message, with its reason, to a quarantine table."""
    bad = decode(messages).filter(F.col("status") == F.lit("quarantined")).select("partition", "offset", "reason")
    return run_stream(bad.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint, trigger)


def stream_long_trip_count(messages: DataFrame, table: SingleRowTable, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Running count of long rides, rewritten after every batch."""
    count = long_trips(valid_rides(decode(messages))).groupBy().agg(F.count(F.lit(1)).alias("long_trips"))
    writer = count.writeStream.outputMode("complete").foreachBatch(table.replace)
    return run_stream(writer, checkpoint, trigger)


# --------------------------------------------------------- jobs on a topic
#
# Each stream job keeps its result table and its checkpoint in `folder`.  Run
# again with the same folder, it goes on after the last message it has read;
# without one it starts anew from the earliest message.


def ride_decode(spark: SparkSession, tables: str, on_error: str = "quarantine", quarantine: str | None = None) -> DataFrame:
    """Decode the whole topic from the earliest offset; store bad messages apart.

    With on_error='fail' the job stops at the first invalid message.
    """
    decoded = decode(topic_log(spark, tables))
    bad = decoded.filter(F.col("status") == F.lit("quarantined"))
    if on_error == "fail":
        first = bad.orderBy("partition", "offset").select("partition", "offset", "reason").first()
        if first is not None:
            raise ValueError(f"invalid ride message at partition {first[0]} offset {first[1]}: {first[2]}")
        return decoded
    quarantine = quarantine or f"{run_folder(spark, 'ride_quarantine')}/quarantine"
    bad.select("partition", "offset", "reason").write.mode("append").parquet(quarantine)
    return decoded


def zone_trips_5min(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Run the 5-minute zone count stream over the topic into its keyed table."""
    folder = folder or run_folder(spark, "trips_count_per_pulocation")
    table = KeyedTable(f"{folder}/table", ["window_start", "PULocationID"], "window_start",
                       "window_start timestamp, PULocationID int, num_trips bigint").create(spark)
    stream_zone_counts(topic_stream(spark, tables), table, f"{folder}/checkpoint")
    return table.read(spark)


def hourly_tips(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Run the hourly tip stream over the topic into its keyed table."""
    folder = folder or run_folder(spark, "hourly_tip_amount")
    table = KeyedTable(f"{folder}/table", ["window_start"], "window_start",
                       "window_start timestamp, total_tip double").create(spark)
    stream_hourly_tips(topic_stream(spark, tables), table, f"{folder}/checkpoint")
    return table.read(spark)


def ride_archive(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Run the archive stream: every valid ride appended to processed_events."""
    folder = folder or run_folder(spark, "processed_events")
    path = f"{folder}/table"
    ensure_table(spark, path, RIDE_SCHEMA, None)
    stream_archive(topic_stream(spark, tables), path, f"{folder}/checkpoint")
    return spark.read.schema(RIDE_SCHEMA).parquet(path)


def long_trip_running_count(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Run the long-ride counter over the topic; the final count (0 if none)."""
    folder = folder or run_folder(spark, "long_trip_count")
    table = SingleRowTable(f"{folder}/table")
    ensure_table(spark, table.path, "long_trips bigint", None)
    stream_long_trip_count(topic_stream(spark, tables), table, f"{folder}/checkpoint")
    stored = spark.read.schema("long_trips bigint").parquet(table.path)
    return stored.agg(F.coalesce(F.max("long_trips"), F.lit(0)).cast("bigint").alias("long_trips"))


def _batch_rides(spark: SparkSession, tables: str) -> DataFrame:
    return valid_rides(decode(topic_log(spark, tables)))


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Sessions that a stopped session stream still holds in its state, as of its last batch."""
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except SparkRuntimeException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":  # no message has come yet
            raise
        return spark.createDataFrame([], SESSION_SCHEMA)
    return state.select(
        F.col("value.session_window.start").alias("session_start"),
        F.col("value.session_window.end").alias("session_end"),
        F.col("value.PULocationID").alias("PULocationID"),
        F.col("value.count").alias("num_trips"),
    )


def zone_sessions(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Per-zone sessions with a 5-minute gap, stored as the stream closes them.

    The stream upserts every session that its watermark has passed into
    trips_session_per_pulocation.  Sessions that later rides may still extend
    come from the stream's state, and are kept apart in a table that each run
    replaces.
    """
    folder = folder or run_folder(spark, "trips_session_per_pulocation")
    table = KeyedTable(f"{folder}/table", ["session_start", "session_end", "PULocationID"], "session_start", SESSION_SCHEMA).create(spark)
    stream_zone_sessions(topic_stream(spark, tables), table, f"{folder}/checkpoint")
    open_sessions(spark, f"{folder}/checkpoint").write.mode("overwrite").parquet(f"{folder}/open")
    return table.read(spark).unionByName(spark.read.schema(SESSION_SCHEMA).parquet(f"{folder}/open"))


def global_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions shared by all zones, with trips counted per zone."""
    return shared_sessions(_batch_rides(spark, tables), "event_time", "PULocationID", FIVE_MINUTES_US)


def longest_session_of(stored: DataFrame) -> DataFrame:
    """The session with the most trips over all zones (ties: earliest, then lowest zone)."""
    best = top_rows(
        stored,
        [F.col("num_trips").desc(), F.col("session_start").asc(), F.col("PULocationID").asc_nulls_last()],
    )
    return best.select("PULocationID", "session_start", "session_end", "num_trips")


def longest_session(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Batch query over the stored sessions; written to longest_session_per_pulocation.

    `folder` is that of an earlier `zone_sessions` run, whose sessions are brought up to date first.
    """
    output = f"{run_folder(spark, 'longest_session_per_pulocation')}/table"
    longest_session_of(zone_sessions(spark, tables, folder)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def longest_session_per_zone(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Each zone's stored session with the most trips."""
    stored = zone_sessions(spark, tables, folder)
    best = top_per_group(stored, ["PULocationID"], [F.col("num_trips").desc(), F.col("session_start").asc()])
    return best.select("PULocationID", "session_start", "session_end", "num_trips")


def zone_trip_counts_batch(spark: SparkSession, tables: str) -> DataFrame:
    """5-minute zone counts recomputed in batch from the stored processed_events."""
    events = ride_archive(spark, tables)
    return counts_from_events(events)


def counts_from_events(events: DataFrame) -> DataFrame:
    """Batch 5-minute zone counts from stored rides; nothing counts as late."""
    from cabwise.functions.timefn import text_as_utc

    rides = events.withColumn("event_time", text_as_utc(F.col("lpep_pickup_datetime")))
    return zone_window_counts(rides.filter(F.col("event_time").isNotNull()), delay=None)


# Reference SQL (DuckDB) over the stored topic.  Bare NaN tokens
# are quoted behind a marker first, as the decoder does.

RIDE_DECODE_SQL = r"""
WITH m AS (
  SELECT partition, "offset",
         regexp_replace(value, '([:\[,]\s*)(NaN)(\s*[,}\]])', '\1"\\u0001\2"\3', 'g') AS t
  FROM ride_messages
), j AS (
  SELECT partition, "offset", t,
         CASE WHEN json_valid(t) THEN json_type(t) END AS jt,
         CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN list_sort(json_keys(t)) END AS ks
  FROM m
), c AS (
  SELECT *,
    CASE
      WHEN jt IS NULL OR jt <> 'OBJECT' THEN 'not a JSON object'
      WHEN ks <> ['DOLocationID','PULocationID','lpep_dropoff_datetime','lpep_pickup_datetime',
                  'passenger_count','tip_amount','total_amount','trip_distance'] THEN 'keys differ from the ride schema'
      WHEN NOT (json_type(t, '$.PULocationID') = 'NULL' OR (json_type(t, '$.PULocationID') IN ('BIGINT','UBIGINT')
                AND TRY_CAST(json_extract_string(t, '$.PULocationID') AS INTEGER) IS NOT NULL)) THEN 'PULocationID is not an integer'
      WHEN NOT (json_type(t, '$.DOLocationID') = 'NULL' OR (json_type(t, '$.DOLocationID') IN ('BIGINT','UBIGINT')
                AND TRY_CAST(json_extract_string(t, '$.DOLocationID') AS INTEGER) IS NOT NULL)) THEN 'DOLocationID is not an integer'
      WHEN NOT (json_type(t, '$.passenger_count') = 'NULL' OR (json_type(t, '$.passenger_count') IN ('BIGINT','UBIGINT')
                AND TRY_CAST(json_extract_string(t, '$.passenger_count') AS INTEGER) IS NOT NULL)) THEN 'passenger_count is not an integer'
      WHEN NOT (json_type(t, '$.trip_distance') IN ('NULL','BIGINT','UBIGINT','DOUBLE')
                OR (json_type(t, '$.trip_distance') = 'VARCHAR' AND starts_with(json_extract_string(t, '$.trip_distance'), chr(1)))) THEN 'trip_distance is not a number'
      WHEN NOT (json_type(t, '$.tip_amount') IN ('NULL','BIGINT','UBIGINT','DOUBLE')
                OR (json_type(t, '$.tip_amount') = 'VARCHAR' AND starts_with(json_extract_string(t, '$.tip_amount'), chr(1)))) THEN 'tip_amount is not a number'
      WHEN NOT (json_type(t, '$.total_amount') IN ('NULL','BIGINT','UBIGINT','DOUBLE')
                OR (json_type(t, '$.total_amount') = 'VARCHAR' AND starts_with(json_extract_string(t, '$.total_amount'), chr(1)))) THEN 'total_amount is not a number'
      WHEN NOT (json_type(t, '$.lpep_pickup_datetime') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(t, '$.lpep_pickup_datetime'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                AND try_strptime(json_extract_string(t, '$.lpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
           THEN 'lpep_pickup_datetime is not a yyyy-MM-dd HH:mm:ss time'
      WHEN NOT (json_type(t, '$.lpep_dropoff_datetime') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(t, '$.lpep_dropoff_datetime'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                AND try_strptime(json_extract_string(t, '$.lpep_dropoff_datetime'), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
           THEN 'lpep_dropoff_datetime is not a yyyy-MM-dd HH:mm:ss time'
    END AS reason
  FROM j
)
SELECT partition, "offset",
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(t, '$.PULocationID') AS INTEGER) END AS PULocationID,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(t, '$.DOLocationID') AS INTEGER) END AS DOLocationID,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(t, '$.passenger_count') AS INTEGER) END AS passenger_count,
       CASE WHEN reason IS NULL THEN CAST(replace(json_extract_string(t, '$.trip_distance'), chr(1), '') AS DOUBLE) END AS trip_distance,
       CASE WHEN reason IS NULL THEN CAST(replace(json_extract_string(t, '$.tip_amount'), chr(1), '') AS DOUBLE) END AS tip_amount,
       CASE WHEN reason IS NULL THEN CAST(replace(json_extract_string(t, '$.total_amount'), chr(1), '') AS DOUBLE) END AS total_amount,
       CASE WHEN reason IS NULL THEN json_extract_string(t, '$.lpep_pickup_datetime') END AS lpep_pickup_datetime,
       CASE WHEN reason IS NULL THEN json_extract_string(t, '$.lpep_dropoff_datetime') END AS lpep_dropoff_datetime,
       CASE WHEN reason IS NULL THEN timezone('UTC', strptime(json_extract_string(t, '$.lpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S')) END AS event_time,
       reason
FROM c
"""

_OK_RIDES = f"(SELECT * FROM ({RIDE_DECODE_SQL}) d WHERE status = 'ok')"

RIDE_ARCHIVE_SQL = f"""
SELECT PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount, total_amount,
       lpep_pickup_datetime, lpep_dropoff_datetime
FROM {_OK_RIDES} r
"""

ZONE_TRIPS_5MIN_SQL = f"""
SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start, PULocationID, COUNT(*) AS num_trips
FROM {_OK_RIDES} r GROUP BY 1, 2
"""

ZONE_TRIP_COUNTS_BATCH_SQL = ZONE_TRIPS_5MIN_SQL

HOURLY_TIPS_SQL = f"""
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, SUM(tip_amount) AS total_tip
FROM {_OK_RIDES} r GROUP BY 1
"""

LONG_TRIP_RUNNING_COUNT_SQL = f"""
SELECT COUNT(*) AS long_trips FROM {_OK_RIDES} r WHERE trip_distance > 5 AND NOT isnan(trip_distance)
"""

ZONE_SESSIONS_SQL = f"""
WITH r AS (SELECT PULocationID, event_time FROM {_OK_RIDES} x),
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 5 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM r WINDOW w AS (PARTITION BY PULocationID ORDER BY event_time)
), s AS (
  SELECT *, SUM(new_session) OVER (PARTITION BY PULocationID ORDER BY event_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT MIN(event_time) AS session_start, MAX(event_time) + INTERVAL 5 MINUTE AS session_end, PULocationID,
       COUNT(*) AS num_trips
FROM s GROUP BY PULocationID, sid
"""

GLOBAL_SESSIONS_SQL = f"""
WITH r AS (SELECT PULocationID, event_time FROM {_OK_RIDES} x),
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > INTERVAL 5 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM r WINDOW w AS (ORDER BY event_time)
), s AS (
  SELECT *, SUM(new_session) OVER (ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
), b AS (
  SELECT sid, MIN(event_time) AS session_start, MAX(event_time) + INTERVAL 5 MINUTE AS session_end FROM s GROUP BY sid
)
SELECT b.session_start, b.session_end, s.PULocationID, COUNT(*) AS num_trips
FROM s JOIN b USING (sid) GROUP BY b.session_start, b.session_end, s.PULocationID
"""

LONGEST_SESSION_SQL = f"""
SELECT PULocationID, session_start, session_end, num_trips FROM ({ZONE_SESSIONS_SQL}) z
ORDER BY num_trips DESC, session_start ASC, PULocationID ASC NULLS LAST LIMIT 1
"""

LONGEST_SESSION_PER_ZONE_SQL = f"""
SELECT PULocationID, session_start, session_end, num_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY num_trips DESC, session_start ASC) AS rn
  FROM ({ZONE_SESSIONS_SQL}) z
) q WHERE rn = 1
"""


def ride_publish(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Publish green trips as one JSON message per trip; the messages read back.

    Without a broker the topic is a folder of text files, one message per
    line (see `publish_to_kafka` for a live topic).  Only the eight needed
    columns are read from the trips.
    """
    from cabwise.sources.trips import trips
    from cabwise.streaming.decode import encode, from_value, ride_struct

    output = output or f"{run_folder(spark, 'ride_topic')}/messages"
    rides = ride_struct(trips(spark, tables, "green"))
    rides.select(encode(rides).alias("value")).write.mode("overwrite").text(output)
    return from_value(spark.read.text(output))


def publish_to_kafka(rides: DataFrame, servers: str, topic: str) -> None:
    """Send each ride as one JSON message (no key) to a Kafka topic."""
    from cabwise.streaming.decode import encode

    (
        rides.select(encode(rides).cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
