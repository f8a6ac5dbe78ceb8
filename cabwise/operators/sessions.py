"""Gap-based sessions computed without gathering a key's events in one task.

Events are first reduced to gap-wide time buckets per key (count, first and
last time).  Two events in one bucket are less than a gap apart, so a bucket
never splits; and buckets two or more apart are always more than a gap
apart, so only neighbouring buckets can join.  A bucket starts a session
unless its left neighbour exists and ends within a gap of its first event.

Session ids are then spread with a two-level scan: a running maximum of
start buckets inside fixed blocks of buckets, plus the last start carried
over from earlier blocks.  Every window runs over the bucket table, whose
size is bounded by keys x time span / gap, never by the number of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabwise.session import ensure_checkpoint_dir

_BLOCK = 1024


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def gap_buckets(events: DataFrame, time_col: str, keys: list[str], gap_us: int) -> DataFrame:
    """Per key and gap-wide bucket: events, first and last time (epoch micros).

    The bucket table is checkpointed: the session scan reads it several
    times, and the events behind it (often a parsed stream) are read once.
    """
    us = F.unix_micros(F.col(time_col))
    buckets = events.filter(F.col(time_col).isNotNull()).groupBy(
        *keys, F.floor(us / F.lit(gap_us)).alias("__b")
    ).agg(F.count(F.lit(1)).alias("__n"), F.min(us).alias("__first"), F.max(us).alias("__last"))
    ensure_checkpoint_dir(events.sparkSession)
    return buckets.checkpoint(eager=True)


def label_sessions(buckets: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """Add `__s`, the first bucket of the session each bucket belongs to."""
    prev = buckets.select(
        *[F.col(k).alias(f"__p_{k}") for k in keys],
        (F.col("__b") + F.lit(1)).alias("__pb"),
        F.col("__last").alias("__prev_last"),
    )
    cond = F.col("__b") == F.col("__pb")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__p_{k}"))
    joined = buckets.join(prev, cond, "left").drop(*[f"__p_{k}" for k in keys], "__pb")
    starts = joined.withColumn(
        "__start",
        F.col("__prev_last").isNull() | ((F.col("__first") - F.col("__prev_last")) > F.lit(gap_us)),
    ).withColumn("__blk", F.floor(F.col("__b") / F.lit(_BLOCK)))
    start_b = F.when(F.col("__start"), F.col("__b"))
    in_block = Window.partitionBy(*keys, "__blk").orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    scanned = starts.withColumn("__in", F.max(start_b).over(in_block))
    block_last = starts.groupBy(*keys, "__blk").agg(F.max(start_b).alias("__blk_last"))
    earlier = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_last.withColumn("__carry", F.max("__blk_last").over(earlier)).drop("__blk_last")
    cond2 = F.col("__blk") == F.col("__c_blk")
    carried = carried.select(*[F.col(k).alias(f"__c_{k}") for k in keys], F.col("__blk").alias("__c_blk"), "__carry")
    for k in keys:
        cond2 = cond2 & F.col(k).eqNullSafe(F.col(f"__c_{k}"))
    out = scanned.join(carried, cond2, "left")
    return out.withColumn("__s", F.coalesce("__in", "__carry")).drop(
        *[f"__c_{k}" for k in keys], "__c_blk", "__carry", "__in", "__blk", "__start", "__prev_last"
    )


def sessions(events: DataFrame, time_col: str, keys: list[str], gap_us: int) -> DataFrame:
    """One row per session and key: session_start, session_end, num_trips.

    A new session starts when an event is more than `gap_us` after the
    previous one of its key; session_end is the last event plus the gap.
    """
    labelled = label_sessions(gap_buckets(events, time_col, keys, gap_us), keys, gap_us)
    out = labelled.groupBy(*keys, "__s").agg(
        F.min("__first").alias("__s0"), F.max("__last").alias("__s1"), F.sum("__n").alias("num_trips")
    )
    return out.select(
        F.timestamp_micros("__s0").alias("session_start"),
        F.timestamp_micros(F.col("__s1") + F.lit(gap_us)).alias("session_end"),
        *keys,
        F.col("num_trips").cast("bigint").alias("num_trips"),
    )


def shared_sessions(events: DataFrame, time_col: str, key: str, gap_us: int) -> DataFrame:
    """Sessions formed over all events together, counted per `key`.

    Buckets are built per key first (the only pass over events), then
    merged into key-free buckets for the session scan.
    """
    per_key = gap_buckets(events, time_col, [key], gap_us)
    merged = per_key.groupBy("__b").agg(
        F.sum("__n").alias("__n"), F.min("__first").alias("__first"), F.max("__last").alias("__last")
    ).withColumn("__all", F.lit(0))
    labelled = label_sessions(merged, ["__all"], gap_us)
    bounds = labelled.groupBy("__s").agg(F.min("__first").alias("__s0"), F.max("__last").alias("__s1"))
    bucket_session = labelled.select("__b", "__s")
    counts = per_key.join(bucket_session, "__b").groupBy("__s", key).agg(F.sum("__n").alias("num_trips"))
    out = counts.join(bounds, "__s")
    return out.select(
        F.timestamp_micros("__s0").alias("session_start"),
        F.timestamp_micros(F.col("__s1") + F.lit(gap_us)).alias("session_end"),
        key,
        F.col("num_trips").cast("bigint").alias("num_trips"),
    )
