"""Insert-only merge of a staged batch into a partitioned Parquet table.

The target is partitioned by a column derived from the pickup time.  A
fingerprint includes the pickup text, so a staged row can only match target
rows in its own pickup partition, in the null partition, or - when its own
pickup is null - in the partition of its dropoff.  Only those partitions
are scanned, which keeps a monthly load's cost tied to the month, not to
the size of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, path: str, schema_ddl: str, partition_by: str | None) -> None:
    """Create an empty Parquet table at `path` if none is there."""
    if table_exists(spark, path):
        return
    empty = spark.createDataFrame([], schema_ddl)
    writer = empty.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def partitions_to_probe(staged: DataFrame, part_col: str, dropoff_part: Column) -> list:
    """Partition values a staged batch's fingerprints can already occupy.

    Bounded by the calendar span of one batch (a few months or days), so
    the list is small enough to turn into a static partition filter.
    """
    values = staged.select(
        F.explode(F.array(F.col(part_col), F.when(F.col(part_col).isNull(), dropoff_part))).alias("v")
    ).filter(F.col("v").isNotNull()).distinct()
    return [row["v"] for row in values.collect()]


def probe_filter(part_col: str, values: list) -> Column:
    c = F.col(part_col)
    cond = c.isNull()
    if values:
        cond = cond | c.isin(values)
    return cond


def new_rows(staged: DataFrame, existing_ids: DataFrame, key: str = "unique_row_id") -> DataFrame:
    """Staged rows whose fingerprint the target does not hold.

    Duplicates inside the batch all survive, as an insert-only merge keeps
    them.  The target side is reduced to distinct keys first.
    """
    return staged.join(existing_ids.select(key).distinct(), key, "left_anti")


def earliest_batch_rows(staged: DataFrame, order_col: str, key: str = "unique_row_id") -> DataFrame:
    """Keep, for every fingerprint, all rows of its earliest file.

    The per-key minimum is a partial aggregate, so a fingerprint shared by
    a third of the rows still reaches the shuffle as one row per task.  The
    join is on the fingerprint alone: rows are then already placed for the
    merge with the target, which uses the same key.
    """
    first = staged.groupBy(key).agg(F.min(order_col).alias("__first"))
    return staged.join(first, key).filter(F.col(order_col) == F.col("__first")).drop("__first")
