"""Metric log records to typed metric points.

A record has the columns of a keyed log: ``key`` (the metric name as UTF-8),
``value`` (a JSON body ``{"value": <number>, "tags": {...}}`` or null),
``partition``, ``offset`` and ``timestamp``. Decoding is a pure projection, so it
runs map-side, before any shuffle, and works the same in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import finite_decimal
from tessera.functions.text import with_json_object

BODY_SCHEMA = "value:string,tags:map<string,string>"
POINT_COLUMNS = ["partition", "offset", "metric_name", "value", "ts", "tags", "valid"]


def decode_metric_log(log: DataFrame, *others: str) -> DataFrame:
    """One typed row per record, valid or not.

    ``value`` is the body's value when it is a finite JSON number or a string
    holding one; 'NaN', 'n/a', null, absent values and unreadable or null bodies
    give null. ``tags`` is the body's tags object, or an empty map. ``valid``
    tells whether the record carries a usable value. Raw ``key`` and ``body``
    bytes are kept as ``raw_key`` and ``raw_value`` for quarantine, as are the
    columns named in ``others``.
    """
    records = log.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("metric_name"),
        F.col("timestamp").alias("ts"),
        F.col("key").alias("raw_key"),
        F.col("value").alias("raw_value"),
        *others,
    )
    parsed = with_json_object(records, F.col("raw_value").cast("string"), BODY_SCHEMA, "_b")
    return parsed.select(
        "partition",
        "offset",
        "metric_name",
        finite_decimal(F.col("_b.value")).alias("value"),
        "ts",
        F.coalesce(F.col("_b.tags"), F.create_map().cast("map<string,string>")).alias("tags"),
        "raw_key",
        "raw_value",
        *others,
    ).withColumn("valid", F.col("value").isNotNull())


def retag_records(log: DataFrame) -> DataFrame:
    """``log`` with machines named in tags instead of in metric names.

    A record whose key is a name, a hyphen and digits, and whose body is a JSON
    object without tags, gets the name alone as key and the digits as its
    body's ``machine_id`` tag. ``retagged`` tells which records were changed; all
    others, unreadable ones included, stay as they are.
    """
    key, body = F.col("key").cast("string"), F.col("value").cast("string")
    suffix = r"^(?s)(.+)-([0-9]+)$"
    parsed = with_json_object(log, body, "tags:map<string,string>", "_b")
    bare = F.col("_b").isNotNull() & (F.coalesce(F.size("_b.tags"), F.lit(0)) <= 0)
    tags = F.concat(F.lit('"tags": {"machine_id": "'), F.regexp_extract(key, suffix, 2), F.lit('"}}'))
    # Empty or unusable tags are taken out first, with the other fields kept as they are.
    fields = F.from_json(body, "map<string,variant>")
    others = F.to_json(F.map_filter(fields, lambda name, _: name != "tags"))
    source = F.when(F.array_contains(F.json_object_keys(body), "tags"), others).otherwise(body)
    opened = F.regexp_replace(source, r"\s*\}\s*$", "")
    joint = F.when(opened.rlike(r"^\s*\{$"), "").otherwise(", ")
    changed = F.col("retagged")
    return parsed.withColumn("retagged", F.coalesce(bare & key.rlike(suffix), F.lit(False))).select(
        F.when(changed, F.regexp_extract(key, suffix, 1).cast("binary")).otherwise(F.col("key")).alias("key"),
        F.when(changed, F.concat(opened, joint, tags).cast("binary")).otherwise(F.col("value")).alias("value"),
        *[c for c in log.columns if c not in ("key", "value")], "retagged")


def metric_points(log: DataFrame) -> DataFrame:
    """Valid points only: ``partition, offset, metric_name, value, ts, tags``."""
    return decode_metric_log(log).where("valid").select(
        "partition", "offset", "metric_name", "value", "ts", "tags"
    )


def quarantined_records(decoded: DataFrame) -> DataFrame:
    """Records without a usable value, with their raw key and body bytes."""
    return decoded.where(~F.col("valid")).select(
        "partition", "offset", F.col("raw_key").alias("key"), F.col("raw_value").alias("value"), "ts"
    )
