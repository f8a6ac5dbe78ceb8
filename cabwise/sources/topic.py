"""The ride topic as a batch log, a file-backed stream or a Kafka stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabwise.session import read_table

TOPIC_SCHEMA = (
    "topic string, partition int, offset bigint, key binary, value string, broker_time timestamp"
)


def topic_log(spark: SparkSession, tables: str) -> DataFrame:
    """Every message of the stored topic, as a batch."""
    return read_table(spark, tables, "ride_messages")


def topic_stream(spark: SparkSession, tables: str, name: str = "ride_messages", files_per_batch: int | None = None) -> DataFrame:
    """The stored topic `<tables>/<name>.parquet`, one file or a folder of files, as a stream.

    Files are read oldest first, so a new query starts from the earliest
    message.  `files_per_batch` bounds a micro-batch.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern may name a single file as well as a folder; a plain path must be a folder.
    return reader.parquet(f"{tables.rstrip('/')}/{name}.parque[t]")


def kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A live topic from the earliest offset (needs the Kafka connector).

    The Kafka source yields the same coordinates as the stored log; its
    timestamp column is renamed to broker_time.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("minPartitions", spark.sparkContext.defaultParallelism)
        .load()
        .withColumnRenamed("timestamp", "broker_time")
    )
