"""Keyed log records: the columns a message log (key, value, partition,
offset, timestamp) uses, written and read as files.

A record's value is a JSON body or null, which deletes the key in a compacted
log. Records are appended through Spark's file sink, which commits each file
once, so a restarted writer does not publish a record twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.runner import file_stream, run

LOG_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp"


def to_keyed_records(df: DataFrame, key: str, body: Column | None, partitions: int,
                     timestamp: Column | None = None) -> DataFrame:
    """``key, value, partition, timestamp`` from rows: ``value`` is ``body``
    as JSON bytes (null for deletes), the partition is chosen by the key's hash
    so one key always lands in one partition."""
    value = F.lit(None).cast("binary") if body is None else F.to_json(body).cast("binary")
    return df.select(
        F.col(key).cast("binary").alias("key"),
        value.alias("value"),
        F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int").alias("partition"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
    )


def read_keyed(spark: SparkSession, source: str, body_schema: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A keyed log as a stream with the body parsed: ``key`` as text,
    ``deleted`` (null body), the parsed ``body`` and the log columns."""
    log = file_stream(spark, source, LOG_SCHEMA, "parquet", max_files_per_trigger)
    return log.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").isNull().alias("deleted"),
        F.from_json(F.col("value").cast("string"), body_schema).alias("body"),
        "partition", "offset", "timestamp",
    )


def start_keyed_sink(records: DataFrame, path: str, checkpoint: str, until_caught_up: bool = True):
    """Appends streaming keyed records to the log folder ``path``."""
    return run(records.writeStream.format("parquet").option("path", path), checkpoint, until_caught_up)
