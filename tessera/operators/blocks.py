"""Files as numbered fixed-size blocks: chunking, reassembly and audits of
stored replicas against a catalog.

Hashes are computed where the bytes are read, before any shuffle, so audits
move 64-character hex digests, not block contents. Only reassembly moves
content, and only the one good copy chosen per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SIZE = 100


def chunk_files(files: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """``file_name, number, size, content, sha256`` for every block of every
    file: ``ceil(size / block_size)`` blocks numbered from 0, the last holding
    the remainder; an empty file has none. Bytes are cut without regard to
    characters."""
    length = F.length("content")
    count = F.ceil(length / F.lit(block_size)).cast("int")
    numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    blocks = files.select("file_name", "content", F.explode(numbers).alias("number"))
    piece = F.substring(F.col("content"), F.col("number") * F.lit(block_size) + F.lit(1), block_size)
    return blocks.select(
        "file_name", F.col("number").cast("int"), piece.alias("piece")
    ).select(
        "file_name", "number", F.length("piece").cast("long").alias("size"),
        F.col("piece").alias("content"), F.sha2("piece", 256).alias("sha256"),
    )


def manifest(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """``file_name, number, size, sha256`` per block, plus one row with null
    ``number`` for each empty file so it can be restored."""
    empty = files.where(F.length("content") == 0).select(
        "file_name", F.lit(None).cast("int").alias("number"), F.lit(0).cast("long").alias("size"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )
    return blocks.select("file_name", "number", "size", "sha256").unionByName(empty)


def expected_blocks(catalog: DataFrame) -> DataFrame:
    """``file_name, number, sha256, replicas`` for every catalogued block."""
    return catalog.select("file_name", F.explode("blocks").alias("b")).select(
        "file_name", F.col("b.number").alias("number"), F.col("b.sha256").alias("sha256"),
        F.col("b.replicas").alias("replicas"),
    )


def _hashed_reports(stored: DataFrame) -> DataFrame:
    return stored.select("datanode_id", "file_name", "number", F.sha2("content", 256).alias("h"))


def replica_states(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """``datanode_id, file_name, number, status`` for every replica assigned
    by the catalog or reported by a datanode: ok, corrupt, missing, orphan."""
    assigned = expected_blocks(catalog).select(
        "file_name", "number", "sha256", F.explode(F.array_distinct("replicas")).alias("datanode_id")
    )
    reports = _hashed_reports(stored).groupBy("datanode_id", "file_name", "number").agg(
        F.collect_set("h").alias("hashes")
    )
    both = assigned.withColumn("_assigned", F.lit(True)).join(
        reports.withColumn("_stored", F.lit(True)), ["datanode_id", "file_name", "number"], "full_outer"
    )
    good = F.coalesce(F.array_contains("hashes", F.col("sha256")), F.lit(False))
    return both.select(
        "datanode_id", "file_name", "number",
        F.when(F.col("_assigned").isNull(), F.lit("orphan"))
        .when(F.col("_stored").isNull(), F.lit("missing"))
        .when(good, F.lit("ok"))
        .otherwise(F.lit("corrupt"))
        .alias("status"),
    )


def blocks_audit(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """``file_name, number, status, good_copies, bad_copies`` for every block
    expected or stored: ok, missing, corrupt or orphan. A datanode reporting a
    block twice counts once, as good when any report matches."""
    expected = expected_blocks(catalog).select("file_name", "number", "sha256").dropDuplicates(["file_name", "number"])
    per_node = (
        _hashed_reports(stored)
        .join(expected, ["file_name", "number"], "left")
        .groupBy("datanode_id", "file_name", "number")
        .agg(F.max(F.coalesce(F.col("h") == F.col("sha256"), F.lit(False))).alias("good"))
    )
    per_block = per_node.groupBy("file_name", "number").agg(
        F.count_if("good").alias("good_copies"), F.count_if(~F.col("good")).alias("bad_copies")
    )
    both = expected.withColumn("_expected", F.lit(True)).join(per_block, ["file_name", "number"], "full_outer")
    status = (
        F.when(F.col("_expected").isNull(), F.lit("orphan"))
        .when(F.col("good_copies").isNull(), F.lit("missing"))
        .when(F.col("good_copies") == 0, F.lit("corrupt"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "file_name", "number", status.alias("status"),
        F.coalesce("good_copies", F.lit(0).cast("long")).alias("good_copies"),
        F.coalesce("bad_copies", F.lit(0).cast("long")).alias("bad_copies"),
    )


def under_replicated(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """Catalogued blocks with fewer good replicas than assigned datanodes:
    ``file_name, number, wanted, sources, targets`` (datanodes ascending)."""
    states = replica_states(catalog, stored).where(F.col("status") != "orphan")
    per_block = states.groupBy("file_name", "number").agg(
        F.count(F.lit(1)).alias("wanted"),
        F.array_sort(F.collect_list(F.when(F.col("status") == "ok", F.col("datanode_id")))).alias("sources"),
        F.array_sort(F.collect_list(F.when(F.col("status") != "ok", F.col("datanode_id")))).alias("targets"),
    )
    return per_block.where(F.size("sources") < F.col("wanted"))


def repaired_store(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """The block copies as the catalog wants them: ``datanode_id, file_name,
    number, content, copied``.

    Every assigned datanode holds one good copy of each block that has any; those
    it did not hold before are marked ``copied``. Damaged copies, copies on other
    datanodes and unknown blocks are left out, so repairing the result again copies
    nothing. Only one good copy of a block is moved for each task that read some.
    """
    expected = expected_blocks(catalog).groupBy("file_name", "number", "sha256").agg(
        F.array_distinct(F.flatten(F.collect_list("replicas"))).alias("replicas"))
    good = stored.select("datanode_id", "file_name", "number", "content",
                         F.sha2("content", 256).alias("sha256")).groupBy(
        "file_name", "number", "sha256").agg(
        F.collect_set("datanode_id").alias("holders"), F.first("content").alias("content"))
    return expected.join(good, ["file_name", "number", "sha256"]).select(
        F.explode("replicas").alias("datanode_id"), "file_name", "number", "content", "holders").select(
        "datanode_id", "file_name", "number", "content",
        (~F.array_contains("holders", F.col("datanode_id"))).alias("copied"))


def lost_blocks(catalog: DataFrame, repaired: DataFrame) -> DataFrame:
    """``file_name, number`` of catalogued blocks that ``repaired`` has no copy of."""
    return expected_blocks(catalog).select("file_name", "number").distinct().join(
        repaired, ["file_name", "number"], "left_anti")


def datanode_usage(stored: DataFrame) -> DataFrame:
    """``datanode_id, blocks, bytes, files`` per datanode; a block reported
    twice counts once, with its longest content."""
    per_block = stored.groupBy("datanode_id", "file_name", "number").agg(
        F.max(F.length("content")).alias("len")
    )
    return per_block.groupBy("datanode_id").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum("len").cast("long").alias("bytes"),
        F.count_distinct("file_name").alias("files"),
    )


def reassemble_files(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """``file_name, size, complete, content, sha256, hash_ok`` per catalogued
    file, rebuilt from blocks whose stored copy matches the catalogued hash.

    One good copy per block is kept before the shuffle to files, and blocks
    are joined in order by ``listagg ... WITHIN GROUP (ORDER BY number)``,
    which concatenates in one linear pass.
    """
    expected = expected_blocks(catalog).select("file_name", "number", "sha256")
    copies = stored.select("file_name", "number", "content", F.sha2("content", 256).alias("h"))
    good = (
        copies.join(expected, ["file_name", "number"])
        .where(F.col("h") == F.col("sha256"))
        .groupBy("file_name", "number")
        .agg(F.any_value("content").alias("content"))
    )
    per_file_expected = expected.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_expected"))
    per_file_good = good.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_good"),
        F.expr("listagg(content) WITHIN GROUP (ORDER BY number)").alias("joined"),
    )
    files = catalog.select("file_name", "size", F.col("sha256").alias("catalog_sha256"))
    out = files.join(per_file_expected, "file_name", "left").join(per_file_good, "file_name", "left")
    complete = F.coalesce(F.col("n_good"), F.lit(0)) == F.coalesce(F.col("n_expected"), F.lit(0))
    content = F.when(complete, F.coalesce(F.col("joined"), F.lit(b"").cast("binary")))
    return out.select(
        "file_name", "size", complete.alias("complete"), content.alias("content"), "catalog_sha256"
    ).select(
        "file_name", "size", "complete", "content",
        F.sha2("content", 256).alias("sha256"),
        (F.sha2("content", 256) == F.col("catalog_sha256")).alias("hash_ok"),
    )


def duplicate_uploads(files: DataFrame) -> DataFrame:
    """Contents shared by two or more non-empty files: ``sha256, size,
    copies, file_names`` (ascending). Files are grouped by content digest and
    length, so only digests travel."""
    hashed = files.where(F.length("content") > 0).select(
        "file_name", F.sha2("content", 256).alias("sha256"), F.length("content").cast("long").alias("size")
    )
    return (
        hashed.groupBy("sha256", "size")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("file_name")).alias("file_names"))
        .where(F.col("copies") >= 2)
    )
