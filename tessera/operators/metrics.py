"""Metric point summaries: latest values, retry removal, per-minute windows
and approximate per-hour quantiles. All are grouped aggregates with map-side
partial aggregation, so the hottest metric is combined before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.timeutil import floor_ts

LOG_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def latest_values(points: DataFrame) -> DataFrame:
    """Most recent value per (metric, machine) by ``(ts, partition, offset)``:
    ``metric_name, machine_id, value, ts``; a missing machine is its own group."""
    return (
        points.withColumn("machine_id", F.try_element_at("tags", F.lit("machine_id")))
        .groupBy("metric_name", "machine_id")
        .agg(F.max_by(F.struct("value", "ts"), F.struct("ts", "partition", "offset")).alias("p"))
        .select("metric_name", "machine_id", "p.value", "p.ts")
    )


def retries_dedup(log: DataFrame) -> DataFrame:
    """One record per (key, value, timestamp): the copy with the smallest
    ``(partition, offset)``."""
    return (
        log.groupBy("key", "value", "timestamp")
        .agg(F.min(F.struct("partition", "offset")).alias("first"))
        .select("key", "value", "first.partition", "first.offset", "timestamp")
    )


def window_stats(points: DataFrame, seconds: int = 60) -> DataFrame:
    """``metric_name, window_start, points, min_value, max_value, mean_value``
    per UTC-aligned window of ``seconds``."""
    return (
        points.withColumn("window_start", floor_ts(F.col("ts"), seconds))
        .groupBy("metric_name", "window_start")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
    )


def hourly_quantiles(points: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """``metric_name, hour, points, p50, p95, p99``.

    Each group keeps a quantile summary with rank error at most 1/accuracy of
    its size (0.1% by default), merged across partitions; the estimates are
    values of the group.
    """
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (
        points.withColumn("hour", floor_ts(F.col("ts"), 3600))
        .groupBy("metric_name", "hour")
        .agg(F.count(F.lit(1)).alias("points"), q.alias("q"))
        .select("metric_name", "hour", "points",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


# Offsets per bucket when a log partition's history is split across tasks.
OFFSET_BUCKET = 1 << 16


def lateness_report(log: DataFrame, offsets_per_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """How far records arrive behind their log partition's clock:
    ``metric_name, partition, records, late_records, max_lateness_seconds``.

    A record is late when an earlier record of the same log partition (lower
    offset) has a later timestamp; its lateness is the gap to the latest such
    timestamp. The running maximum is computed per (partition, offset bucket),
    with each bucket's start taken from a table of one row per bucket, so a
    busy log partition is spread over many tasks.
    """
    recs = log.select(
        F.col("key").cast("string").alias("metric_name"), "partition", "offset",
        F.unix_micros("timestamp").alias("_us"),
        F.floor(F.col("offset") / F.lit(offsets_per_bucket)).alias("_b"),
    )
    before = Window.partitionBy("partition", "_b").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    recs = recs.withColumn("_max_in", F.max("_us").over(before))
    per_bucket = recs.groupBy("partition", "_b").agg(F.max("_us").alias("_bucket_max"))
    earlier = Window.partitionBy("partition").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_max_before", F.max("_bucket_max").over(earlier))
    recs = recs.join(per_bucket.select("partition", "_b", "_max_before"), ["partition", "_b"])
    clock = F.greatest(F.col("_max_in"), F.col("_max_before"))
    lag_us = F.when(clock > F.col("_us"), clock - F.col("_us"))
    return (
        recs.withColumn("_lag", lag_us)
        .groupBy("metric_name", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("_lag").alias("late_records"),
            (F.coalesce(F.max("_lag"), F.lit(0)) / F.lit(1_000_000)).alias("max_lateness_seconds"),
        )
    )
