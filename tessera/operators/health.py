"""Trouble that no threshold rule notices: unusual values and silent machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.metric_log import decode_metric_log, retag_records

# A point is unusual if it lies further from the median than REACH times the
# distance of the 5% and 95% points. Where more than 2% of a metric's points would
# be, its tails are long, and only the outermost ones count.
REACH = 3.0
_SHARES = [0.003, 0.02, 0.05, 0.5, 0.95, 0.98, 0.9935]
_ACCURACY = 10_000
LEAST_POINTS = 100  # for metrics whose detection is measured


def usual_ranges(points: DataFrame) -> DataFrame:
    """``metric_name, low, high``: where the values of each metric usually lie."""
    found = points.groupBy("metric_name").agg(
        F.percentile_approx("value", _SHARES, _ACCURACY).alias("q"))
    last, some_low, low, middle, high, some_high, first = (F.col("q")[i] for i in range(len(_SHARES)))
    below, above = middle - REACH * (middle - low), middle + REACH * (high - middle)
    return found.select("metric_name", F.when(some_low < below, last).otherwise(below).alias("low"),
                        F.when(some_high > above, first).otherwise(above).alias("high"))


def anomalies(points: DataFrame) -> DataFrame:
    """The ``points`` outside the usual range of their metric."""
    return points.join(usual_ranges(points), "metric_name").where("value < low or value > high").drop(
        "low", "high")


def detection_report(points: DataFrame, share: float = 0.005, seed: int = 11) -> DataFrame:
    """How well :func:`anomalies` finds errors that are planted to measure it.

    A random ``share`` of the points of each metric with enough different
    points is raised by ten standard deviations. One row: planted, planted_found,
    others, others_flagged.
    """
    spread = points.groupBy("metric_name").agg(F.stddev_pop("value").alias("spread"),
                                               F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("partition", "offset", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000
    copy = points.join(spread, "metric_name").withColumn(
        "planted", draw & (F.col("spread") > 0) & (F.col("n") >= LEAST_POINTS)).withColumn(
        "value", F.col("value") + F.when(F.col("planted"), 10 * F.col("spread")).otherwise(0.0))
    flagged = F.col("value").between(F.col("low"), F.col("high")) == F.lit(False)
    return copy.join(usual_ranges(copy), "metric_name").agg(
        F.count_if("planted").alias("planted"), F.count_if(F.col("planted") & flagged).alias("planted_found"),
        F.count_if(~F.col("planted")).alias("others"),
        F.count_if(~F.col("planted") & flagged).alias("others_flagged"))


def machine_silences(log: DataFrame, seconds: int = 3600) -> DataFrame:
    """``machine_id, silent_from, silent_to``: stretches of more than ``seconds``
    without a record of a machine; silent_to is null where it lasts until the
    latest record of the whole log.

    Any record is a sign of life, whatever its metric or value. Within a slot of
    ``seconds`` no two records are further apart than that, so the first and last
    of each slot are enough, and no task sorts all records of a machine.
    """
    records = decode_metric_log(retag_records(log)).select(
        F.col("tags")["machine_id"].alias("machine_id"), "ts")
    slots = records.where("machine_id is not null").groupBy(
        "machine_id", F.floor(F.unix_micros("ts") / (seconds * 1_000_000)).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"))
    latest = log.agg(F.max("timestamp").alias("latest"))
    by_time = Window.partitionBy("machine_id").orderBy("slot")
    following = slots.withColumn("next", F.lead("first").over(by_time)).crossJoin(F.broadcast(latest))
    length = F.unix_micros(F.coalesce("next", "latest")) - F.unix_micros("last")
    return following.where(length > seconds * 1_000_000).select(
        "machine_id", F.col("last").alias("silent_from"), F.col("next").alias("silent_to"))
