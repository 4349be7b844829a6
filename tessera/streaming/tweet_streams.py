"""Tweet dump files ingested as they arrive.

The same parsing and counting expressions as the batch jobs run on streaming
DataFrames. Appends go to Spark's file sink, whose metadata log makes each
file count once across retries and restarts; counts are kept in Spark's
state store and published per micro-batch through :class:`BatchStore`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import tweets as ops
from tessera.session import new_run_dir
from tessera.sources.tweets import ENRICHED_COLUMNS, classify_tweet_lines, parse_tweets
from tessera.streaming.batch_store import BatchStore
from tessera.streaming.runner import file_stream, run, table_source

LINE_SCHEMA = "value string"
FLAT_SCHEMA = (
    "tweet_id bigint, text string, user_id bigint, user_name string, language string, "
    "timestamp_ms bigint, retweeted_id bigint, retweeted_user_id bigint, "
    "retweeted_user_name string, retweeted_text string"
)


def start_tweets_parse(spark: SparkSession, source: str, out_root: str, checkpoint_root: str,
                       fmt: str = "parquet", max_files_per_trigger: int | None = None,
                       until_caught_up: bool = True):
    """Parses each arriving line once and appends it to ``<out_root>/parsed``,
    partitioned by ``status``: ``ok`` rows are flat tweets, ``quarantined``
    rows keep the text of lines that are not JSON objects."""
    lines = file_stream(spark, source, LINE_SCHEMA, fmt, max_files_per_trigger).select("value")
    parsed = classify_tweet_lines(lines, ENRICHED_COLUMNS)
    writer = parsed.writeStream.format("parquet").partitionBy("status").option("path", f"{out_root}/parsed")
    return run(writer, f"{checkpoint_root}/parsed", until_caught_up)


def read_parsed(spark: SparkSession, out_root: str) -> DataFrame:
    """The flat tweets appended so far (through the sink's commit log)."""
    table = spark.read.schema(FLAT_SCHEMA + ", line string, status string").parquet(f"{out_root}/parsed")
    return table.where(F.col("status") == "ok").select(*ENRICHED_COLUMNS)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    table = spark.read.schema(FLAT_SCHEMA + ", line string, status string").parquet(f"{out_root}/parsed")
    return table.where(F.col("status") == "quarantined").select("line")


def start_language_counts(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                          fmt: str = "parquet", max_files_per_trigger: int | None = None,
                          until_caught_up: bool = True):
    """Keeps per-language line counts; after every micro-batch the full
    (small) count table is stored under ``out_root``."""
    lines = file_stream(spark, source, LINE_SCHEMA, fmt, max_files_per_trigger).select("value")
    store = BatchStore(spark, out_root, "language string, tweets bigint")
    counts = ops.language_counts(lines)
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, bid: store.write(df, bid))
    return run(writer, checkpoint, until_caught_up)


def read_language_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return BatchStore(spark, out_root, "language string, tweets bigint").read_last()


def start_retweet_counts(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                         language: str = "es", fmt: str = "parquet",
                         max_files_per_trigger: int | None = None, until_caught_up: bool = True):
    """Keeps per-original retweet counts for one language; every micro-batch
    stores the counts it changed."""
    lines = file_stream(spark, source, LINE_SCHEMA, fmt, max_files_per_trigger).select("value")
    tweets = parse_tweets(lines, ["language", "retweeted_id"])
    counts = ops.retweet_counts(tweets, language)
    store = BatchStore(spark, out_root, "retweeted_id bigint, retweets bigint")
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: store.write(df, bid))
    return run(writer, checkpoint, until_caught_up)


def read_retweet_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Current count per original: its value in the latest batch that
    changed it."""
    changes = BatchStore(spark, out_root, "retweeted_id bigint, retweets bigint").read()
    return changes.groupBy("retweeted_id").agg(F.max_by("retweets", "batch_id").alias("retweets"))


def tweets_parse_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "tweets_parse_stream")
    start_tweets_parse(spark, table_source(sf_dir, "tweet_lines"), f"{run_dir}/out", f"{run_dir}/checkpoints")
    return read_parsed(spark, f"{run_dir}/out")


def language_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "language_counts_stream")
    start_language_counts(spark, table_source(sf_dir, "tweet_lines"), f"{run_dir}/counts", f"{run_dir}/checkpoint")
    return read_language_counts(spark, f"{run_dir}/counts")


def retweet_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "retweet_counts_stream")
    start_retweet_counts(spark, table_source(sf_dir, "tweet_lines"), f"{run_dir}/counts", f"{run_dir}/checkpoint")
    return read_retweet_counts(spark, f"{run_dir}/counts")
