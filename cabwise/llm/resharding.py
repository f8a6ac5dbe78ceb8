"""Resharding: move the fewest bytes from old shards to new shards of equal size.

Old shard sizes and new capacities form a flow network in which bytes that stay
cost nothing.  Its cheapest flow says how much each old shard hands to each new
one, and these transfers are then rounded to whole texts.  Documents with equal
texts move together.  Only affected shards are written again.

The driver sees sums alone: bytes for each old shard and slice of its texts,
and the groups of equal texts that are large beside a shard, of which there can
be at most ``GRAIN`` for each shard.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.session import read_table, run_folder

SLICES = 4096
GRAIN = 1000
FILE_BYTES = 128 << 20


def cheapest_flow(supply: list[int], room: list[int], cost) -> dict[tuple[int, int], int]:
    """Bytes sent from each source to each target at the least total ``cost(source, target)``.

    Successive shortest paths: every step sends as much as fits along the
    cheapest path left, which may take back earlier decisions.  The room must
    suffice for the supply.
    """
    sources, start, end = len(supply), len(supply) + len(room), len(supply) + len(room) + 1
    edges: list[list[int]] = []  # to, capacity left, cost; an edge and its reverse lie side by side
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def connect(a: int, b: int, capacity: int, price: int) -> None:
        out[a].append(len(edges))
        out[b].append(len(edges) + 1)
        edges.extend(([b, capacity, price], [a, 0, -price]))

    for i, size in enumerate(supply):
        connect(start, i, size, 0)
        for j in range(len(room)):
            connect(i, sources + j, size, cost(i, j))
    for j, size in enumerate(room):
        connect(sources + j, end, size, 0)
    while True:
        price, came, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                b, left, step = edges[e]
                if left > 0 and price[a] + step < price.get(b, float("inf")):
                    price[b], came[b] = price[a] + step, e
                    queue.append(b)
        if end not in came:
            break
        path, node = [], end
        while node != start:
            path.append(came[node])
            node = edges[came[node] ^ 1][0]
        sent = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= sent
            edges[e ^ 1][1] += sent
    return {
        (i, edges[e][0] - sources): edges[e ^ 1][1]
        for i in range(sources) for e in out[i] if e % 2 == 0 and edges[e ^ 1][1] > 0
    }


@dataclass
class Plan:
    """New shard of each slice of an old shard and of each large group, and the shards to write again."""

    slices: dict[tuple[int, int], int]
    groups: dict[tuple[int, int], int]
    split: list[int]
    affected: set[int]
    moved_bytes: int
    shard_bytes: int


def _sized(docs: DataFrame, old_shards: int) -> DataFrame:
    """All columns of ``docs`` in a struct, with size, two text hashes and the old shard."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.xxhash64(F.lit(1), text).alias("h1"), F.xxhash64(F.lit(2), text).alias("h2"),
    ).withColumn("old", F.pmod("h1", F.lit(old_shards)).cast("int"))


def _slice(split: list[int]) -> Column:
    """Slice of a text in its old shard; the copies in groups to be split are dealt one by one."""
    own = F.when(F.col("h1").isin(split), F.xxhash64("h2", "doc_id")).otherwise(F.col("h2")) if split else F.col("h2")
    return F.pmod(own, F.lit(SLICES)).cast("int").alias("slice")


def whole_units(flow: dict[tuple[int, int], int], units: dict[int, list[tuple[int, tuple]]], shards: int) -> dict[tuple, int]:
    """New shard of every unit, so that each transfer of ``flow`` is met as closely as whole units allow.

    ``units`` lists size and name of what each old shard holds.  The largest come
    first, each where most is still to be sent.  What a new shard got too much or
    too little from one old shard is made up for by the next ones.
    """
    homes, owed = {}, [0] * shards
    for old, parts in units.items():
        left = {j: sent + owed[j] for (i, j), sent in flow.items() if i == old}
        for size, unit in sorted(parts, key=lambda p: (-p[0], p[1])):
            home = max(left, key=lambda j: (left[j], j == old))
            left[home] -= size
            homes[unit] = home
        for j, rest in left.items():
            owed[j] = rest
    return homes


def plan_moves(docs: DataFrame, old_shards: int, shards: int) -> Plan:
    """Decide where the texts of each old shard go so that all new shards hold about as many bytes."""
    rows = _sized(docs, old_shards).select("doc_id", "size", "h1", "h2", "old")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    target = -(-total // shards)
    texts = rows.groupBy("h1", "h2").agg(F.sum("size").alias("size"), F.min("old").alias("old"), F.count("*").alias("copies"))
    large = texts.where(F.col("size") * GRAIN > target).collect()
    split = [r.h1 for r in large if r.copies > 1 and r["size"] > target]  # fewer than `shards`
    large = [r for r in large if r.h1 not in split]
    alone = rows.sparkSession.createDataFrame([(r.h1, r.h2) for r in large], "h1 long, h2 long")
    small = rows.join(F.broadcast(alone), ["h1", "h2"], "left_anti").groupBy("old", _slice(split)).agg(F.sum("size").alias("size"))

    units: dict[int, list[tuple[int, tuple]]] = {i: [] for i in range(old_shards)}
    for r in large:
        units[r.old].append((r["size"], ("text", r.h1, r.h2)))
    for r in small.collect():
        units[r.old].append((r["size"], ("slice", r.old, r.slice)))
    supply = [sum(size for size, _ in parts) for parts in units.values()]
    homes = whole_units(cheapest_flow(supply, [target] * shards, lambda i, j: int(i != j)), units, shards)

    moves = [(i, homes[unit], size) for i, parts in units.items() for size, unit in parts if homes[unit] != i]
    return Plan(
        slices={unit[1:]: home for unit, home in homes.items() if unit[0] == "slice"},
        groups={unit[1:]: home for unit, home in homes.items() if unit[0] == "text"},
        split=split, affected={shard for i, j, _ in moves for shard in (i, j) if shard < shards},
        moved_bytes=sum(size for *_, size in moves), shard_bytes=max(target, 1),
    )


def place(docs: DataFrame, plan: Plan, old_shards: int) -> DataFrame:
    """All columns of ``docs`` in ``row``, with ``shard``, ``block`` and ``slot``.

    Slots number a shard's rows from 0 without gaps.  A shard is handled in
    blocks of about FILE_BYTES, each of which is written as one file.
    """
    spark = docs.sparkSession
    slices = spark.createDataFrame([(*k, v) for k, v in plan.slices.items()], "old int, slice int, by_slice int")
    groups = spark.createDataFrame([(*k, v) for k, v in plan.groups.items()], "h1 long, h2 long, by_group int")
    blocks = -(-plan.shard_bytes // FILE_BYTES)
    rows = (
        _sized(docs, old_shards).withColumn("slice", _slice(plan.split))
        .join(F.broadcast(slices), ["old", "slice"], "left").join(F.broadcast(groups), ["h1", "h2"], "left")
        .select(
            "row", "doc_id", "h1", "h2", F.coalesce("by_group", "by_slice").alias("shard"),
            F.pmod(F.xxhash64("doc_id", "h2"), F.lit(blocks)).alias("block"),
        )
    )
    order = Window.partitionBy("shard").orderBy("block")
    sizes = rows.groupBy("shard", "block").count()
    before = sizes.select("shard", "block", (F.sum("count").over(order) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "h1", "h2")) - 1
    return rows.withColumn("within", within).join(before, ["shard", "block"]).select(
        "row", "shard", "block", (F.col("before") + F.col("within")).alias("slot")
    )


def reshard(docs: DataFrame, old_shards: int, shards: int, folder: str) -> DataFrame:
    """Write the affected shards to ``folder`` and return all documents with ``shard`` and ``slot``.

    ``docs`` has ``doc_id`` and ``text`` and lies in ``old_shards`` shards by a
    hash of the text.  Its other columns stay; columns named ``shard`` or
    ``slot`` are replaced.  Null texts count as empty.  A group of equal texts
    stays whole unless it alone is larger than a shard.
    """
    docs = docs.drop("shard", "slot")
    plan = plan_moves(docs, old_shards, shards)
    placed = place(docs, plan, old_shards).select("row.*", "shard", "slot")
    changed = F.col("shard").isin(sorted(plan.affected))
    placed.where(changed).write.partitionBy("shard").parquet(folder)
    written = docs.sparkSession.read.schema(placed.schema).parquet(folder).select(*placed.columns)
    return written if len(plan.affected) == shards else written.unionByName(placed.where(~changed))


def document_shards(spark: SparkSession, tables: str, old_shards: int = 32, shards: int = 40) -> DataFrame:
    """Spread all documents from 32 hashed shards over 40 shards of near equal bytes."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return reshard(docs, old_shards, shards, run_folder(spark, "resharding")).select(
        "doc_id", (F.octet_length(text).cast("long") + 16).alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
