"""Declared data-quality checks: violations per check and column.

All count-style checks of a table run in one aggregate pass; each
uniqueness check is one extra grouped count whose partial aggregation
keeps a hot value from landing in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    check: str
    column: str
    values: tuple = field(default=())

    def violation(self) -> Column:
        c = F.col(self.column)
        if self.check == "not_null":
            return c.isNull()
        if self.check == "accepted_values":
            return c.isNotNull() & ~c.isin(list(self.values))
        if self.check == "positive":
            return c.isNotNull() & (c <= F.lit(0))
        raise ValueError(f"no row predicate for {self.check}")


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """One row per check: check, column, violations, passed."""
    row_checks = [c for c in checks if c.check != "unique"]
    parts = []
    if row_checks:
        counts = df.agg(*[F.count_if(c.violation()).alias(f"v{i}") for i, c in enumerate(row_checks)])
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c.check).alias("check"), F.lit(c.column).alias("column"), F.col(f"v{i}").alias("violations"))
                        for i, c in enumerate(row_checks)
                    ]
                )
            ).alias("r")
        ).select("r.*")
        parts.append(stacked)
    for c in checks:
        if c.check == "unique":
            dupes = (
                df.filter(F.col(c.column).isNotNull())
                .groupBy(c.column)
                .agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1)
                .agg(F.count(F.lit(1)).alias("violations"))
            )
            parts.append(dupes.select(F.lit("unique").alias("check"), F.lit(c.column).alias("column"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("violations", F.col("violations").cast("bigint")).withColumn(
        "passed", F.col("violations") == F.lit(0)
    )


def offending_rows(df: DataFrame, check: Check) -> DataFrame:
    """The rows that break one check (for unique: rows of repeated values)."""
    if check.check == "unique":
        repeated = (
            df.filter(F.col(check.column).isNotNull())
            .groupBy(check.column)
            .agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") > 1)
            .select(check.column)
        )
        return df.join(repeated, check.column, "left_semi")
    return df.filter(check.violation())
