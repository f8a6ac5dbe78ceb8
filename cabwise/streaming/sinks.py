"""Stream sinks: a keyed result table with replay-safe upserts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.operators.merge import ensure_table, table_exists


class KeyedTable:
    """A Parquet table whose rows are unique on `keys`, partitioned by day.

    `upsert` is a foreachBatch function.  Each micro-batch replaces, inside
    the days it touches, the rows whose key it carries; the merged days are
    first written to the stream's staging folder and then swapped in with a
    dynamic partition overwrite.  A batch replayed after a crash swaps in the
    merge it had finished, so days half replaced by the crash are restored and
    no key is lost or doubled.  The next batch, which starts only after this
    one is committed, replaces the staged merge, so staging does not grow.
    Keys may be null (null matches null).  The columns in `adds` are added to
    those of the row they replace.
    """

    def __init__(self, path: str, keys: list[str], day_of: str, schema: str, adds: list[str] | None = None):
        self.path = path
        self.adds = adds
        self.keys = keys
        self.day_of = day_of
        self.schema = schema + ", __day date"

    def create(self, spark: SparkSession) -> "KeyedTable":
        ensure_table(spark, self.path, self.schema, "__day")
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path).drop("__day")

    def upsert(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # The micro-batch is used three times; persisting it is the usual
        # foreachBatch idiom (a lost block is recomputed from the source).
        rows = batch.withColumn("__day", F.to_date(F.col(self.day_of))).persist()
        try:
            days = [r["__day"] for r in rows.select("__day").distinct().collect()]
            if not days:
                return
            # Batch numbers are unique within a stream, whose id outlives restarts.
            stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or uuid.uuid4().hex
            staging = f"{self.path}__staging/{stream}"
            if self._merged_batch(spark, staging) != epoch_id:
                self._merge(spark, rows, days, f"{staging}/merged")
                spark.range(epoch_id, epoch_id + 1).write.mode("overwrite").parquet(f"{staging}/batch")
            self._swap(spark, f"{staging}/merged")
        finally:
            rows.unpersist()

    def _merged_batch(self, spark: SparkSession, staging: str) -> int | None:
        """Number of the batch whose finished merge is staged, if any."""
        if not table_exists(spark, f"{staging}/batch"):
            return None
        staged = spark.read.schema("id bigint").parquet(f"{staging}/batch").first()
        return staged["id"] if staged else None

    def _merge(self, spark: SparkSession, rows: DataFrame, days: list, merged_path: str) -> None:
        """Write the touched days as they are after the batch."""
        current = spark.read.schema(self.schema).parquet(self.path).filter(F.col("__day").isin(days))
        if self.adds:
            sums = [F.sum(c).alias(c) for c in self.adds]
            merged = current.unionByName(rows).groupBy(*self.keys, "__day").agg(*sums)
        else:
            cond = None
            for k in self.keys:
                c = current[k].eqNullSafe(rows[k])
                cond = c if cond is None else cond & c
            merged = current.join(rows, cond, "left_anti").unionByName(rows)
        merged.write.mode("overwrite").parquet(merged_path)

    def _swap(self, spark: SparkSession, merged_path: str) -> None:
        """Replace the touched days by their merged rows."""
        (
            spark.read.schema(self.schema).parquet(merged_path)
            .hint("rebalance", "__day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("__day")
            .parquet(self.path)
        )


class SingleRowTable:
    """A table holding only the latest row a complete-mode aggregate emitted."""

    def __init__(self, path: str):
        self.path = path

    def replace(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.path)
