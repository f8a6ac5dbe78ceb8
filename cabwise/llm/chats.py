"""Chat formatting: keep the longest form of each logged conversation, then render it.

Chat logs often store a conversation again after every turn.  Each such
snapshot is a prefix of a later one.  A rolling hash of every turn prefix finds
them: a conversation whose whole hash is an inner prefix of another one is
left out by an anti-join, and equal conversations keep one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.session import read_table


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, length, first, second``: two 64-bit hashes of every turn prefix.

    The hash of a prefix is the XOR of its turns' hashes, each taken with the
    turn's place, so a prefix is extended without its earlier turns.  Repeated
    rows count once; turns of one number are ordered by their hashes.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")] + [F.col(c).isNull() for c in ("role", "text")]
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long"), F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b")
    ).distinct()
    talk = Window.partitionBy("conv_id")
    order = talk.orderBy("turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("length", F.row_number().over(order).cast("long"))
    prefix = lambda name: F.bit_xor(F.xxhash64("length", name)).over(so_far)
    hashed = placed.select("conv_id", "length", prefix("a").alias("first"), prefix("b").alias("second"))
    return hashed.withColumn("n_turns", F.max("length").over(talk))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, copies`` of conversations that no longer one begins with.

    Of equal conversations the smallest conv_id stays; ``copies`` counts them.
    """
    prefixes = turn_prefixes(turns)
    key = ["length", "first", "second"]
    whole = prefixes.where("length = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    inner = prefixes.where("length < n_turns").select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv_id", F.col("length").alias("n_turns"), "copies")


def render_turn(role: Column, text: Column) -> Column:
    """One turn with its control marks; marks inside a text are broken up by a space."""
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    name = F.when(F.coalesce(role, F.lit("")) == "", "unknown").otherwise(plain(role))
    return F.concat(F.lit("<|im_start|>"), name, F.lit("\n"), plain(text), F.lit("<|im_end|>\n"))


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, copies, text``: each maximal conversation as one training text.

    ``turns`` has ``conv_id, turn, role, text``; rows without conv_id are left
    out, a null turn comes before turn 0, null text is empty, and a missing role reads
    "unknown".  A conversation's text must fit in a row (2 GB).
    """
    kept = maximal_conversations(turns)
    whole = turns.select("conv_id", "turn", "role", "text").join(kept, "conv_id").groupBy("conv_id", "n_turns", "copies").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")
    )
    text = F.array_join(F.transform("turns", lambda t: render_turn(t["role"], t["text"])), "")
    return whole.select("conv_id", "n_turns", "copies", text.alias("text"))


def formatted_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Training text of all logged conversations, without snapshots and copies."""
    return format_chats(read_table(spark, tables, "conversations"))
