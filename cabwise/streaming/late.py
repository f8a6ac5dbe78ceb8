"""Late rides, kept with their window and delay instead of being dropped.

A ride is late if the watermark has passed the end of its 5-minute window when it
arrives.  The watermark follows every single ride, in order of arrival, so the
result doesn't depend on where the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabwise.operators.merge import table_exists
from cabwise.operators.scans import greatest_before
from cabwise.session import run_folder
from cabwise.sources.topic import topic_stream
from cabwise.streaming.decode import decode
from cabwise.streaming.jobs import RIDE_DECODE_SQL, run_stream
from cabwise.streaming.sinks import KeyedTable

COUNTS = "window_start timestamp, PULocationID int, num_trips bigint"
LATE = (
    "partition int, offset bigint, PULocationID int, event_time timestamp, window_start timestamp, delay_seconds double"
)


def mark_late(rides: DataFrame, latest=None, width: str = "5 minutes", delay: str = "1 minute") -> DataFrame:
    """Add ``window_start`` and ``late`` to rides (``partition, offset, broker_time, event_time, ...``).

    The watermark is ``delay`` behind the latest event time of all rides that
    arrived before, by ``broker_time``, partition and offset; ``latest`` is that
    of rides in earlier batches.
    """
    second = rides.withColumn("__second", F.unix_seconds("broker_time"))
    seen = greatest_before(second, [], "__second", ["broker_time", "partition", "offset"], "event_time", "__seen")
    window = F.window("event_time", width)
    watermark = F.greatest(F.col("__seen"), F.lit(latest).cast("timestamp")) - F.expr(f"INTERVAL {delay}")
    placed = seen.withColumn("__window", window)
    return placed.select(
        *rides.columns, F.col("__window.start").alias("window_start"),
        F.coalesce(F.col("__window.end") <= watermark, F.lit(False)).alias("late"),
    )


class LateRides:
    """Two tables in ``folder``: counts of the rides in time, and the late rides.

    ``take`` is a foreachBatch function.  A batch that is repeated after a crash
    starts from the same latest event time and replaces what it had written, so
    no ride is lost or counted twice.
    """

    def __init__(self, folder: str):
        self.clock = f"{folder}/clock"
        self.counts = KeyedTable(f"{folder}/counts", ["window_start", "PULocationID"], "window_start", COUNTS, adds=["num_trips"])
        self.late = KeyedTable(f"{folder}/late", ["partition", "offset"], "window_start", LATE)

    def create(self, spark: SparkSession) -> "LateRides":
        self.counts.create(spark)
        self.late.create(spark)
        return self

    def _latest(self, spark: SparkSession, epoch_id: int):
        """Latest event time of all batches before this one."""
        held = [spark.read.parquet(f"{self.clock}/{slot}").first() for slot in (0, 1) if table_exists(spark, f"{self.clock}/{slot}")]
        earlier = [(r.batch, r.latest) for r in held if r and r.batch < epoch_id]
        return max(earlier)[1] if earlier else None

    def take(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rides = batch.persist()  # read for the clock, the carried maxima and both tables
        try:
            before = self._latest(spark, epoch_id)
            marked = mark_late(rides, before).persist()
            in_time = marked.where(~F.col("late")).groupBy("window_start", "PULocationID").agg(F.count(F.lit(1)).alias("num_trips"))
            self.counts.upsert(in_time, epoch_id)
            delay = (F.unix_micros("broker_time") - F.unix_micros("event_time")) / F.lit(1_000_000)
            late = marked.where("late").withColumn("delay_seconds", delay)
            self.late.upsert(late.select("partition", "offset", "PULocationID", "event_time", "window_start", "delay_seconds"), epoch_id)
            # Two slots take turns, so that a crash in this write leaves the batch before it intact.
            latest = rides.agg(F.lit(epoch_id).cast("bigint").alias("batch"), F.greatest(F.max("event_time"), F.lit(before).cast("timestamp")).alias("latest"))
            latest.write.mode("overwrite").parquet(f"{self.clock}/{epoch_id % 2}")
            marked.unpersist()
        finally:
            rides.unpersist()


def stream_late_rides(messages: DataFrame, tables: LateRides, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Split the valid rides of a topic, whose batches come in order of arrival, into counts and late rides."""
    decoded = decode(messages, keep=("broker_time",)).where("status = 'ok'")
    rides = decoded.select("partition", "offset", "broker_time", "PULocationID", "event_time")
    return run_stream(rides.writeStream.foreachBatch(tables.take), checkpoint, trigger)


def _run(spark: SparkSession, tables: str, folder: str | None) -> LateRides:
    folder = folder or run_folder(spark, "late_rides")
    result = LateRides(folder).create(spark)
    stream_late_rides(topic_stream(spark, tables, "ride_arrivals"), result, f"{folder}/checkpoint")
    return result


def late_rides(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Every ride of the live topic that came after its window had closed."""
    return _run(spark, tables, folder).late.read(spark)


def late_ride_report(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """For each 5-minute window: rides sent, counted in time, and late."""
    result = _run(spark, tables, folder)
    counted = result.counts.read(spark).select("window_start", F.col("num_trips").alias("rides_counted"), F.lit(0).alias("rides_late"))
    late = result.late.read(spark).select("window_start", F.lit(0).alias("rides_counted"), F.lit(1).alias("rides_late"))
    sums = counted.unionByName(late).groupBy("window_start").agg(F.sum("rides_counted").alias("rides_counted"), F.sum("rides_late").alias("rides_late"))
    return sums.select("window_start", (F.col("rides_counted") + F.col("rides_late")).alias("rides"), "rides_counted", "rides_late")


# Reference SQL (DuckDB) over the stored topic.
LATE_RIDES_SQL = f"""
WITH rides AS (
  SELECT d.partition, d."offset", d.PULocationID, d.event_time, a.broker_time
  FROM ({RIDE_DECODE_SQL.replace("ride_messages", "ride_arrivals")}) d
  JOIN ride_arrivals a ON a.partition = d.partition AND a."offset" = d."offset"
  WHERE d.status = 'ok'
), seen AS (
  SELECT *, to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start,
         max(event_time) OVER (ORDER BY broker_time, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM rides
)
SELECT partition, "offset", PULocationID, event_time, window_start,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM seen WHERE window_start + INTERVAL 5 MINUTE <= latest - INTERVAL 1 MINUTE
"""
