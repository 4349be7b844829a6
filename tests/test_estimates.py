"""Jobs without reference SQL, checked against brute-force answers on sf0.01."""

import math

from pyspark.sql import functions as F
from tessera.operators import tweets as ops
from tessera.plans import monitoring_jobs, tweet_jobs
from tessera.sources.metric_log import metric_points


def test_distinct_users_within_bounds(spark, sf001):
    approx = {r.language: r.users for r in tweet_jobs.distinct_users_by_language_approx(spark, sf001).collect()}
    tweets = tweet_jobs._tweets(spark, sf001, ["language", "user_id"]).where("user_id is not null")
    exact = {r.language: r.n for r in tweets.groupBy("language").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for lang, n in exact.items():
        assert approx[lang] == n if n <= 100 else abs(approx[lang] - n) <= 0.05 * n


def test_heavy_hitters_within_bounds(spark, sf001):
    got = {(r.w1, r.w2): r.n for r in tweet_jobs.bigram_heavy_hitters_approx(spark, sf001).collect()}
    occ = ops.bigram_occurrences(ops.tweets_by_language(tweet_jobs._tweets(spark, sf001, ["language", "text"]), "es"))
    counts = {(r.w1, r.w2): r["count"] for r in occ.groupBy("w1", "w2").count().collect()}
    total = sum(counts.values())
    assert {k for k, v in counts.items() if v >= 0.001 * total} <= set(got)
    assert all(counts[k] >= 0.0005 * total and abs(n - counts[k]) <= 0.01 * counts[k] for k, n in got.items())


def test_deduplicate_keeps_one_whole_copy(spark, sf001):
    tweets = tweet_jobs._tweets(spark, sf001)
    copies = {}
    for r in tweets.where("tweet_id is not null").collect():
        copies.setdefault(r.tweet_id, set()).add(tuple(r))
    got = tweet_jobs.tweets_deduplicate(spark, sf001).collect()
    assert len(got) == len(copies) == len({r.tweet_id for r in got})
    assert all(tuple(r) in copies[r.tweet_id] for r in got)


def test_quantiles_rank_error_on_metric_log(spark, sf001):
    got = {(r.metric_name, r.hour): r for r in monitoring_jobs.metric_quantiles_approx(spark, sf001).collect()}
    points = metric_points(spark.read.parquet(f"{sf001}/metric_log.parquet"))
    hour = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(3_600_000_000)))
    groups = points.groupBy("metric_name", hour.alias("hour")).agg(F.sort_array(F.collect_list("value")).alias("v"))
    for g in groups.collect():
        row = got[(g.metric_name, g.hour)]
        n = len(g.v)
        assert row.points == n
        for q, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(g.v) if x == est]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n
