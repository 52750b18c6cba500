"""Resharding with the fewest bytes moved.

Every file of a table is an old shard. Files that fit into a new shard as a whole are put
there first and stay as they are. For the few others, fewer than there are new shards, a
minimum-cost flow from their sizes to the room that is left says how many bytes go where.
Each transfer becomes a block of consecutive rows of its file, and only these files are
written again. Rows are never shuffled: each row's shard follows from its file and position.
"""

from __future__ import annotations

from collections import deque
from heapq import heapify, heapreplace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigflow.llm.tables import written
from rigflow.session import table_path, work_dir

SHARDS = 16
BLOCK_ROWS = 4096
PLACE = ("_shard", "_file", "_row")


def min_cost_flow(edges: list[tuple[int, int, int, int]], source: int, sink: int) -> list[int]:
    """Largest flow of least cost: the flow on each edge (from, to, capacity, cost per unit).

    Flow is added along the cheapest path that has room, until none is left.
    """
    out: dict[int, list[int]] = {}
    ends, room, price = [], [], []
    for a, b, capacity, cost in edges:
        for start, end, space, unit in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(start, []).append(len(ends))
            ends.append(end)
            room.append(space)
            price.append(unit)
    while True:
        cost, via, queue, waiting = {source: 0}, {}, deque([source]), {source}
        while queue:
            node = queue.popleft()
            waiting.discard(node)
            for e in out.get(node, ()):
                if room[e] and cost[node] + price[e] < cost.get(ends[e], float("inf")):
                    cost[ends[e]], via[ends[e]] = cost[node] + price[e], e
                    if ends[e] not in waiting:
                        waiting.add(ends[e])
                        queue.append(ends[e])
        if sink not in via:
            return [room[2 * i + 1] for i in range(len(edges))]
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = ends[via[node] ^ 1]
        added = min(room[e] for e in path)
        for e in path:
            room[e] -= added
            room[e ^ 1] += added


def plan_transfers(sizes: list[int], capacities: list[int]) -> list[list[tuple[int, int]]]:
    """For each old shard its parts (new shard, bytes). Old shard ``i`` may stay in new shard ``i``
    for nothing; every other byte costs 1. The capacities hold all sizes together."""
    n, m = len(sizes), len(capacities)
    source, sink, road = n + m, n + m + 1, n + m + 2
    edges = [(source, i, size, 0) for i, size in enumerate(sizes)] + [(i, road, size, 1) for i, size in enumerate(sizes)]
    edges += [(road, n + j, room, 0) for j, room in enumerate(capacities)] + [(n + j, sink, room, 0) for j, room in enumerate(capacities)]
    edges += [(i, n + i, sizes[i], 0) for i in range(min(n, m))]
    flow = min_cost_flow(edges, source, sink)
    leaving, arriving, staying = flow[n:2 * n], flow[2 * n:2 * n + m], flow[2 * n + 2 * m:]
    parts, to = [], 0
    for i in range(n):
        parts.append([(i, staying[i])] if i < m and staying[i] else [])
        while leaving[i]:
            while not arriving[to]:
                to += 1
            moved = min(leaving[i], arriving[to])
            parts[i].append((to, moved))
            leaving[i] -= moved
            arriving[to] -= moved
    return parts


def place_files(sizes: list[int], capacities: list[int]) -> list[list[tuple[int, int]]]:
    """For each file its parts (new shard, bytes), most files having one part.

    The largest file goes first, always to the shard with the most room. Files that don't fit
    there are cut by :func:`plan_transfers`, where the largest may stay in the shard with the
    most room left, the next one in the next, and so on: so the most bytes stay together.
    """
    parts: list[list[tuple[int, int]]] = [[] for _ in sizes]
    rooms, cut = [(-room, j) for j, room in enumerate(capacities)], []
    heapify(rooms)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, shard = rooms[0]
        if sizes[i] <= -room:
            heapreplace(rooms, (room + sizes[i], shard))
            parts[i] = [(shard, sizes[i])]
        else:
            cut.append(i)
    rooms.sort()
    for i, listed in zip(cut, plan_transfers([sizes[i] for i in cut], [-room for room, _ in rooms]), strict=True):
        parts[i] = [(rooms[j][1], n) for j, n in listed]
    return parts


def _cut_rows(rows: DataFrame, parts: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int | None]]]:
    """For each file its parts as (new shard, first row after it), the last one open.

    ``rows`` has file, row and size. A part ends with the row that the wanted number of bytes
    falls into, if more than half of that row is before it. Blocks of rows are summed first,
    then only the blocks with an end in them are looked at row by row.
    """
    ends = []
    for file, listed in parts.items():
        total = 0
        for k, (_, size) in enumerate(listed[:-1]):
            total += size
            ends.append((file, k, total))
    found = {}
    if ends:
        spark = rows.sparkSession
        wanted = F.broadcast(spark.createDataFrame(ends, "file string, part int, upto bigint"))  # one row for each transfer
        blocks = rows.groupBy("file", F.floor(F.col("row") / BLOCK_ROWS).alias("block")).agg(F.sum("size").alias("bytes"))
        before = F.sum("bytes").over(Window.partitionBy("file").orderBy("block")) - F.col("bytes")
        blocks = blocks.withColumn("before", before).join(wanted, "file").where("before < upto and upto <= before + bytes")
        blocks = F.broadcast(written(blocks.select("file", "block", "part", "upto", "before"), "reshard"))
        inside = rows.withColumn("block", F.floor(F.col("row") / BLOCK_ROWS)).join(blocks, ["file", "block"])
        total = F.col("before") + F.sum("size").over(Window.partitionBy("file", "block", "part").orderBy("row"))
        inside = inside.withColumn("total", total).where(F.col("total") - F.col("size") / 2 <= F.col("upto"))
        found = {(r.file, r.part): r.after for r in inside.groupBy("file", "part").agg((F.max("row") + 1).alias("after")).collect()}
        starts = {(r.file, r.part): r.block * BLOCK_ROWS for r in blocks.collect()}
        found = starts | found
    return {file: [(shard, found[file, k] if k < len(listed) - 1 else None) for k, (shard, _) in enumerate(listed)]
            for file, listed in parts.items()}


def reshard(spark: SparkSession, table: str, out: str, size, shards: int = SHARDS) -> DataFrame:
    """The Parquet table ``table`` in ``shards`` shards of nearly equal size, with the columns
    ``_shard``, ``_file`` and ``_row`` (file and place in it).

    ``size`` is a column expression of a row's bytes, at least 1; nulls in other columns don't
    matter. Files that fit into a shard as a whole stay as they are; the rows of the others are
    written under ``out``, by shard. Shards differ by about a row for each cut. The driver plans
    with one number for each file. An empty table gives no rows. Columns of the table with the
    names of the three new ones are replaced.
    """
    docs = spark.read.parquet(table)
    docs = docs.select(*[c for c in docs.columns if c not in PLACE], F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"), size.alias("_size"))
    rows = docs.select(F.col("_file").alias("file"), F.col("_row").alias("row"), F.col("_size").alias("size"))
    old = sorted((r.file, r.bytes) for r in rows.groupBy("file").agg(F.sum("size").alias("bytes")).collect())
    total = sum(s for _, s in old)
    capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    plan = {file: listed for (file, _), listed in zip(old, place_files([s for _, s in old], capacities), strict=True)}
    cuts = _cut_rows(rows, {file: listed for file, listed in plan.items() if len(listed) > 1})
    docs = docs.drop("_size")

    def table_of(rows: list[tuple], schema: str) -> DataFrame:  # one row for each file
        return F.broadcast(spark.createDataFrame(rows, schema))

    whole = table_of([(file, listed[0][0]) for file, listed in plan.items() if len(listed) == 1], "_file string, _shard int")
    kept = docs.join(whole, "_file").select(*docs.columns, "_shard")
    if not cuts:
        return kept
    places = table_of(list(cuts.items()), "_file string, _shard array<struct<shard: int, after: bigint>>")
    row = F.col("_row")
    shard = F.get(F.filter("_shard", lambda c: c.after.isNull() | (row < c.after)), F.lit(0)).shard
    docs.where(F.col("_file").isin(*cuts)).join(places, "_file").withColumn("_shard", shard).drop("_file", "_row").write.partitionBy("_shard").parquet(out)
    columns = [f for f in docs.schema.fields if f.name not in PLACE]
    new = spark.read.schema(T.StructType([*columns, T.StructField("_shard", T.IntegerType())])).parquet(out)
    return kept.unionByName(new.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")))


def with_slots(sharded: DataFrame) -> DataFrame:
    """``sharded`` (from :func:`reshard`) with ``slot``, each row's place in its shard from 0 on."""
    files = written(sharded.groupBy("_shard", "_file").agg(F.count("*").alias("n")), "reshard")
    first = F.sum("n").over(Window.partitionBy("_shard").orderBy("_file")) - F.col("n")
    files = F.broadcast(files.select("_file", first.alias("_first")))  # one row for each file
    slot = F.col("_first") + F.col("_row")
    return sharded.join(files, "_file").select(*[c for c in sharded.columns if c != "slot"], slot.alias("slot"))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document after resharding to 16 shards of equal bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    sharded = reshard(spark, table_path(data_dir, "documents"), work_dir(spark, "shards"), size)
    return with_slots(sharded).select(
        "doc_id", size.alias("size"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("_shard").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))
