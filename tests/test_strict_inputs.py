"""Inputs that lenient parsers would let through, and records out of order.

All bodies here are made up for the tests.
"""

import json
import math
import random
import struct
import urllib.error

import pytest
from pyspark.sql import functions as F

from tessera.functions.numbers import finite_decimal, shortest_decimal
from tessera.operators.rules import rules_current, validate_requests
from tessera.plans import monitoring_jobs, tweet_jobs
from tessera.plans.tweet_jobs import read_ranked_json_lines
from tessera.sources.metric_log import decode_metric_log
from tessera.sources.tweets import (classify_tweet_lines, language_of_line, parse_tweets,
                                    split_tweet_lines)
from tessera.streaming.keyed_log import LOG_SCHEMA


def test_only_whole_json_objects_are_tweets(spark):
    lines = ["{'id':11}", '{"id":4} junk', '{"id":3}]', '{"id":3}] }', '{"id":5},{"id":6}', "[]", '{"id":1,"id":2}',
             '{"id":7,"text":5,"lang":7,"user":{"id":1,"name":["x"]}}', '{"id":8,"text":"t","lang":"es"}']
    table = spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1)
    found = classify_tweet_lines(table).collect()
    assert [row.status for row in found] == ["quarantined"] * 6 + ["ok"] * 3
    assert [row.line for row in found[:6]] == lines[:6]
    assert (found[7].tweet_id, found[7].text, found[7].language, found[7].user_name) == (7, None, None, None)
    assert (found[8].text, found[8].language) == ("t", "es")
    assert [row.language for row in language_of_line(table).collect()] == ["unknown", None, "es"]


def rule_log(spark, bodies):
    rows = [(key.encode(), body and body.encode(), 0, offset, offset) for key, body, offset in bodies]
    return spark.createDataFrame(rows, "key binary, value binary, partition int, offset long, s long").select(
        "key", "value", "partition", "offset", F.timestamp_seconds("s").alias("timestamp"))


def test_rule_bodies(spark):
    body = '{"metric_name":"m","threshold":%s,"tags":%s}'
    log = rule_log(spark, [
        ("colon", body % (5, '{"host:port":"a:1"}'), 1), ("number", body % (5, '{"a":1}'), 2),
        ("suffix", body % ('"5d"', "{}"), 3), ("hex", body % ('"0x1p3"', "{}"), 4),
        ("text", body % ('" 5.5e1"', "{}"), 5), ("twice", '{"metric_name":"x",' + (body % (7, "{}"))[1:], 6)])
    found = {row.rule_id: (row.metric_name, row.threshold, row.tags) for row in rules_current(log).collect()}
    assert found == {"colon": ("m", 5.0, {"host:port": "a:1"}), "number": ("m", 5.0, {}),
                     "text": ("m", 55.0, {}), "twice": ("m", 7.0, {})}
    request = '{"metric_name":"m","metric_name":"n","threshold":1,"discord_webhook_url":"u"}'
    requests = spark.createDataFrame([("r", "POST", None, request)],
                                     "request_id string, method string, rule_id string, body string"
                                     ).withColumn("received_at", F.timestamp_seconds(F.lit(1)))
    assert validate_requests(requests, rules_current(log)).first().ok


def test_number_texts(spark):
    texts = ["12d", "100f", "0x1p3", "NaN", "Infinity", "1e999", "", None, "1.", ".5", "-3e2", "+7"]
    rows = spark.createDataFrame([(x,) for x in texts], "t string").coalesce(1)
    assert [r[0] for r in rows.select(finite_decimal(F.col("t"))).collect()] == [None] * 8 + [1.0, 0.5, -300.0, 7.0]


def test_payload_numbers_read_back_exactly(spark):
    rng = random.Random(8)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    values += [rng.uniform(-1000, 1000) * 10.0 ** rng.randint(-12, 18) for _ in range(3000)]
    values = [x for x in values if math.isfinite(x)]
    values += [3.0000000000000003e-4, 1e-20, 1e22, 5e-324, 1.7976931348623157e308, -0.0]
    rows = spark.createDataFrame([(x,) for x in values], "x double").coalesce(1)
    texts = [row[0] for row in rows.select(shortest_decimal(F.col("x"))).collect()]
    assert all(float(text) == x for x, text in zip(values, texts))
    assert not any("e" in text.lower() or text.endswith(".0") for text in texts)
    exact = {500.0: "500", 527.28: "527.28", 1e22: "1" + "0" * 22, 1e-20: "0." + "0" * 19 + "1", -0.25: "-0.25"}
    rows = spark.createDataFrame([(x,) for x in exact], "x double").coalesce(1)
    assert [row[0] for row in rows.select(shortest_decimal(F.col("x"))).collect()] == list(exact.values())


def test_ranks_of_a_file_in_many_splits(spark, tmp_path):
    size = 200_000
    spark.range(size, numPartitions=1).select(F.to_json(F.struct(
        "id", F.repeat(F.lit("x"), 50).alias("wide")))).write.text(str(tmp_path / "lines"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        ranked = read_ranked_json_lines(spark, str(tmp_path / "lines"), "id long, wide string")
        counts = ranked.agg(F.count("*"), F.count_if(F.col("rank") == F.col("id") + 1)).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tuple(counts) == (size, size)


class Response:
    def __init__(self, status):
        self.status = status

    def __enter__(self):
        return self

    def __exit__(self, *_):
        return None


@pytest.mark.parametrize("job", [tweet_jobs.tweets_parse, tweet_jobs.tweet_language_identify,
                                 tweet_jobs.tweet_language_counts, monitoring_jobs.metric_log_decode])
def test_jobs_on_empty_tables(spark, tmp_path, job):
    spark.createDataFrame([], "value string").write.parquet(f"{tmp_path}/tweet_lines.parquet")
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{tmp_path}/metric_log.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_a_line_with_text_after_its_object_counts_nowhere(spark):
    # Made up for the test: broken lines of a dump.
    lines = ['{"id": 1, "lang": "es"}', '{"id": 2, "lang": "es"} junk', '{"id": 3},{"id": 4}',
             '{"id": 5}]', ' {"id": 6, "lang": null} ', "[]", "null", "42"]
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    assert sorted(r.tweet_id for r in parse_tweets(df).collect()) == [1, 6]
    good, bad = split_tweet_lines(df)
    assert good.count() == 2 and {r.line for r in bad.collect()} == set(lines[1:4] + lines[5:])
    assert sorted(r.language or "" for r in language_of_line(df).collect()) == ["", "es"]
    log = spark.createDataFrame(
        [(b"m", body, 0, i, None) for i, body in enumerate([b'{"value":5} junk', b'{"value":5}'])],
        LOG_SCHEMA)
    assert [r.value for r in decode_metric_log(log).orderBy("offset").collect()] == [None, 5.0]


def test_a_record_is_parsed_once(spark, sf001):
    for job in (monitoring_jobs.metric_window_stats, tweet_jobs.tweet_language_counts,
                tweet_jobs.top_retweeted_users):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") + plan.count("jsontostructs") == 1, plan
