"""Generic sources, sinks and changelog helpers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators import blocks as bl
from tessera.operators.rules import changelog_latest
from tessera.operators.textjobs import numbers_explode
from tessera.sinks.files import write_json_lines
from tessera.sources.text import scan_binary_files, scan_json_lines, scan_text_lines
from tessera.streaming.keyed_log import read_keyed, start_keyed_sink, to_keyed_records


def new_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_scan_json_lines_marks_corrupt(spark):
    d = new_dir()
    # Made-up lines for the test, including a truncated one.
    with open(f"{d}/a.json", "w", encoding="utf-8") as fh:
        fh.write('{"id": 9007199254740993, "name": "x"}\n\n[1]\n{"id": 2\n{"name": null}\n')
    rows = scan_json_lines(spark, d, "id bigint, name string").collect()
    assert [(r.id, r.name, r._corrupt) for r in rows] == [
        (9007199254740993, "x", None), (None, None, "[1]"), (None, None, '{"id": 2'), (None, None, None)]


def test_binary_files_chunk_and_reassemble(spark):
    d = new_dir()
    contents = {"a.bin": b"", "b.bin": bytes(range(256)) * 2, "sub/c.txt": "día ".encode() * 40}
    for name, data in contents.items():
        os.makedirs(os.path.dirname(f"{d}/{name}"), exist_ok=True)
        with open(f"{d}/{name}", "wb") as fh:
            fh.write(data)
    files = scan_binary_files(spark, d)
    assert files.count() == 3
    blocks = bl.chunk_files(files)
    rebuilt = blocks.groupBy("file_name").agg(F.expr("listagg(content) WITHIN GROUP (ORDER BY number)").alias("c"))
    got = {r.file_name.split(d)[-1].lstrip("/"): bytes(r.c) for r in rebuilt.collect()}
    assert got == {k: v for k, v in contents.items() if v}


def test_numbers_explode(spark):
    lines = spark.createDataFrame([("1 -2\t+3",), ("",), ("40",)], "value string")
    assert sorted(r.n for r in numbers_explode(lines).collect()) == [-2, 1, 3, 40]
    bad = spark.createDataFrame([("1 two",)], "value string")
    with pytest.raises(Exception):
        numbers_explode(bad).collect()


def test_changelog_latest(spark):
    steps = [("a", 1), ("b", 2), ("a", 3), ("b", None), ("z", None), ("c", 4), ("c", None), ("c", 5)]
    log = spark.createDataFrame([(k, v, i, v is None) for i, (k, v) in enumerate(steps)],
                                "key string, value int, seq int, deleted boolean")
    view = {r.key: r.value for r in changelog_latest(log, "key", "seq", "deleted").collect()}
    assert view == {"a": 3, "c": 5}


def test_json_lines_sink_keeps_nulls_and_order(spark):
    d = new_dir()
    df = spark.createDataFrame([(2, None), (1, "x"), (3, "y")], "n int, s string")
    path = write_json_lines(df, f"{d}/out", single_file=True, order_by=["n"], file_name="rows.jsonl")
    with open(path.replace("file:", ""), encoding="utf-8") as fh:
        assert fh.read().splitlines() == ['{"n":1,"s":"x"}', '{"n":2,"s":null}', '{"n":3,"s":"y"}']
    assert scan_text_lines(spark, path).count() == 3


def test_keyed_log_round_trip(spark):
    d = new_dir()
    rows = spark.createDataFrame([("r1", "m", 5.0), ("r2", "n", 1.5)], "id string, metric_name string, threshold double")
    records = to_keyed_records(rows, "id", F.struct("metric_name", "threshold"), partitions=3)
    deletes = to_keyed_records(rows.where("id = 'r2'"), "id", None, partitions=3)
    records.unionByName(deletes).withColumn("offset", F.monotonically_increasing_id()).write.parquet(f"{d}/log/p0")
    stream = read_keyed(spark, f"{d}/log/*/*.parquet", "metric_name string, threshold double")
    start_keyed_sink(stream.select("key", "deleted", "body.metric_name", "partition"), f"{d}/copy", f"{d}/cp")
    got = sorted((r.key, r.deleted, r.metric_name) for r in spark.read.parquet(f"{d}/copy").collect())
    assert got == [("r1", False, "m"), ("r2", False, "n"), ("r2", True, None)]
    parts = {r.key: r.partition for r in records.collect()}
    assert parts == {r.key: r.partition for r in records.collect()} and all(0 <= p < 3 for p in parts.values())
