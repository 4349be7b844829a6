import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.sharding import contiguous_cuts, text_bytes, write_shards


def plain_smallest_capacity(sizes, shards):
    """The least capacity, by trying every one from the largest size on."""
    capacity = max(sizes)
    while True:
        used, full = 1, 0
        for size in sizes:
            if full + size > capacity:
                used, full = used + 1, 0
            full += size
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("buckets", [4, 40, 4000])
def test_cuts_have_the_smallest_capacity(spark, buckets):
    rng = random.Random(buckets)
    for shards in (1, 3, 7, 50):
        sizes = [rng.choice([1, 2, 5, rng.randrange(1, 300)]) for _ in range(rng.randrange(1, 120))]
        ends = [sum(sizes[:i + 1]) for i in range(len(sizes))]
        table = spark.createDataFrame([(end,) for end in ends], "end long").coalesce(1)
        capacity, cuts = contiguous_cuts(table, ends[-1], max(sizes), shards, buckets)
        assert capacity == plain_smallest_capacity(sizes, shards)
        assert len(cuts) == shards and cuts[-1] == ends[-1] and set(cuts) <= {0, *ends}
        assert max(b - a for a, b in zip([0, *cuts], cuts)) == capacity


def test_shards_are_even_and_keep_copies_together(spark, folder):
    rng = random.Random(4)
    texts = ["copy " * 9] * 900 + ["twice"] * 40 + [None, "", "é"] + [
        "w" * rng.randrange(200) + str(i) for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        "*", F.lit("x").alias("size"), F.lit("y").alias("shard")).repartition(5)
    rows = write_shards(docs, text_bytes("text") + 8, folder, shards=8).collect()
    assert sorted(row.document.doc_id for row in rows) == list(range(len(texts)))
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for row in rows:
        text = row.document.text or ""
        assert row.size == len(text.encode()) + 8 and row.document.text == texts[row.document.doc_id]
        assert (row.document["size"], row.document.shard) == ("x", "y")
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        homes[text].add(row.shard)
    assert all(len(found) == 1 for found in homes.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sorted(sizes) == list(range(8))
    alone = homes["copy " * 9].pop()  # larger than an even share
    assert len(slots[alone]) == 900
    even = [size for shard, size in sizes.items() if shard != alone]
    assert max(even) - min(even) < 1000 + 40 * 13


def test_small_and_empty_tables(spark, folder):
    schema = "doc_id long, text string"
    few = spark.createDataFrame([(1, "a"), (2, "a"), (None, None)], schema)
    rows = write_shards(few, text_bytes("text") + 8, f"{folder}-few", shards=24).collect()
    assert len(rows) == 3 and len({row.shard for row in rows}) == 2
    none = write_shards(few.limit(0), text_bytes("text"), f"{folder}-none", shards=3)
    assert none.collect() == [] and none.columns == ["document", "size", "shard", "slot"]
    sizeless = write_shards(few, F.lit(0), f"{folder}-zero", shards=3)
    assert len({(row.shard, row.slot) for row in sizeless.collect()}) == 3
