"""Work tables that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabwise.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and read it back.

    Later steps then read files that every executor sees, instead of repeating
    the work, and row numbers given before the write stay as they are.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
