"""Cutting a corpus into shards of nearly equal size that keep copies together.

Documents with equal texts form a group that is never split. The groups stand in
the order of a hash of their text, and the shards are consecutive stretches of
that order. The smallest capacity with which the groups fit into the shards is
found by binary search: a capacity is checked by filling one shard after the
other up to it.

The search runs on a summary of where groups end: the first and last end in each
of many equally wide buckets. Where the summary leaves a check open, only the
buckets in question are read again, in narrower ones.
"""

from __future__ import annotations

import bisect
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import materialize

BUCKETS = 1 << 16  # about how many ends of groups the driver holds for each pass


def text_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a text; none for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


class _Ends:
    """What is known of the positions where groups end."""

    def __init__(self, total: int):
        self.total = total
        self.known = [0, total]
        self.hidden: list[tuple[int, int]] = []  # stretches with further ends inside

    def learn(self, rows: list) -> None:
        """Takes the first and last end and the number of ends of some buckets."""
        self.known = sorted({*self.known, *(end for row in rows for end in (row.first, row.last))})
        self.hidden = sorted((row.first, row.last) for row in rows
                             if row.n > 2 and row.last - row.first > 1)

    def sure(self, limit: int) -> int:
        """The last known end up to ``limit``."""
        return self.known[bisect.bisect_right(self.known, limit) - 1]

    def hopeful(self, limit: int) -> int:
        """No real end up to ``limit`` lies beyond this."""
        at = bisect.bisect_right(self.hidden, limit, key=lambda stretch: stretch[0]) - 1
        return limit if at >= 0 and limit < self.hidden[at][1] else self.sure(limit)

    def fill(self, capacity: int, shards: int, step: Callable[[int], int],
             start: int = 0) -> list[int]:
        """Where each shard ends when one after the other is filled."""
        reached = [start]
        for _ in range(shards):
            reached.append(step(reached[-1] + capacity))
        return reached[1:]

    def smallest(self, low: int, high: int, shards: int, step: Callable[[int], int],
                 start: int = 0) -> int:
        """The smallest sufficient capacity from ``low`` to ``high``, which suffices."""
        return low + bisect.bisect_left(
            range(low, high), True,
            key=lambda capacity: self.fill(capacity, shards, step, start)[-1] >= self.total)


def contiguous_cuts(ends: DataFrame, total: int, largest: int, shards: int,
                    buckets: int = BUCKETS) -> tuple[int, list[int]]:
    """The smallest capacity for ``shards`` consecutive stretches, and where they end.

    ``ends`` holds, as ``end``, the running total of sizes after each group;
    ``largest`` is the greatest size. Of all cuts within the capacity, those are
    taken that also keep the later shards as even as the known ends allow.
    """
    if not total:
        return 0, [0] * shards
    found = _Ends(total)
    low, high = max(largest, -(-total // shards)), -(-total // shards) + largest
    width, wanted = total // buckets + 1, ends
    while True:
        found.learn(wanted.groupBy(F.expr(f"end div {width}L")).agg(
            F.min("end").alias("first"), F.max("end").alias("last"),
            F.count("*").alias("n")).select("first", "last", "n").collect())
        high = found.smallest(low, high, shards, found.sure)
        low = found.smallest(low, high, shards, found.hopeful)
        if low == high:
            break
        # Every capacity from low to high puts the ends of its shards in these stretches.
        begins = [0, *found.fill(low, shards - 1, found.sure)]
        stops = [0, *found.fill(high, shards - 1, found.hopeful)]
        open_buckets = {first // width for begin, stop in zip(begins, stops)
                        for first, last in found.hidden
                        if first <= stop + high and last >= begin + low}
        near = ends.sparkSession.createDataFrame([(b,) for b in open_buckets], "bucket long")
        wanted = ends.join(F.broadcast(near), F.expr(f"end div {width}L") == F.col("bucket")
                           ).select("end")
        width = max(1, min(width // 2, width * len(open_buckets) // buckets))
    cuts = [0]
    for left in range(shards, 0, -1):
        least = -(-(total - cuts[-1]) // left)
        even = found.smallest(min(least, high), high, left, found.sure, cuts[-1])
        cuts.append(found.sure(cuts[-1] + even))
    return high, cuts[1:]


def write_shards(docs: DataFrame, size: Column, path: str, shards: int,
                 buckets: int = BUCKETS) -> DataFrame:
    """Writes ``docs`` (doc_id, text) as ``shards`` folders of files under the
    new folder ``path`` and returns them.

    Returns ``document`` (the input's columns), size, shard and slot, the
    document's place in its shard, counted from 0. Null and empty texts form one
    group. A group larger than an even share gets a shard of its own, which many
    tasks write; with fewer groups than shards some shards are empty.
    """
    keyed = docs.select(F.struct("*").alias("document"), size.alias("size"), "doc_id",
                        F.xxhash64(F.coalesce("text", F.lit(""))).alias("group"))
    groups = materialize(keyed.groupBy("group").agg(F.sum("size").alias("size")), f"{path}/groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone, largest, left = [], 0, total
    for row in groups.orderBy(F.desc("size"), "group").limit(shards).collect():
        if len(alone) + 1 < shards and row.size * (shards - len(alone)) > left:
            alone.append(row.group)
            left -= row.size
        else:
            largest = max(largest, row.size)

    # Running totals, over stretches of the hash first and then inside each.
    rest = groups.where(~F.col("group").isin(alone)).withColumn("stretch", F.shiftright("group", 48))
    before = rest.groupBy("stretch").agg(F.sum("size").alias("n")).select(  # 65,536 rows at most
        "stretch", (F.sum("n").over(Window.orderBy("stretch")) - F.col("n")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("stretch").orderBy("group"))
    ends = materialize(rest.withColumn("inside", inside).join(F.broadcast(before), "stretch")
                       .select("group", (F.col("before") + F.col("inside")).alias("end")),
                       f"{path}/ends")
    _, cuts = contiguous_cuts(ends, left, largest, shards - len(alone), buckets)
    last_groups = ends.where(F.col("end").isin(cuts[:-1])).groupBy("end").agg(
        F.max("group").alias("group")).collect()
    last = F.array(*(F.lit(row.group) for row in last_groups)).cast("array<long>")
    shard = F.size(F.filter(last, lambda group: group < F.col("group"))) + len(alone)
    for i, group in enumerate(alone):
        shard = F.when(F.col("group") == group, i).otherwise(shard)
    order = ["shard", "group", "doc_id"]  # the last one lets many tasks share a large group
    rows = (keyed.withColumn("shard", shard.cast("int"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("shard", "size", F.monotonically_increasing_id().alias("row"), "document"))
    rows.write.partitionBy("shard").parquet(f"{path}/shards")
    return read_shards(docs.sparkSession.read.schema(rows.schema).parquet(f"{path}/shards"))


def read_shards(stored: DataFrame) -> DataFrame:
    """Numbers the written rows of each shard: a task wrote a run of rows into a
    shard, so the run's place and the row's place in it make the slot."""
    task = F.shiftright("row", 33)
    runs = stored.groupBy("shard", task.alias("task")).agg(
        F.min("row").alias("first"), F.count("*").alias("n"))
    placed = runs.select(
        F.col("shard").alias("of_shard"), F.col("task").alias("of_task"),
        (F.sum("n").over(Window.partitionBy("shard").orderBy("task")) - F.col("n")
         - F.col("first")).alias("shift"))  # one row per task and shard it wrote
    return (stored.join(F.broadcast(placed), (F.col("shard") == F.col("of_shard"))
                        & (task == F.col("of_task")))
            .select("document", "size", "shard", (F.col("row") + F.col("shift")).alias("slot")))
