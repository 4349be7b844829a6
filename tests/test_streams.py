"""Streaming jobs equal their batch counterparts however input files arrive,
including a stop and restart from the same checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tessera.operators import tweets as ops
from tessera.sources.tweets import ENRICHED_COLUMNS, parse_tweets, split_tweet_lines
from tessera.streaming import  tweet_streams
from tests.compare import _norm

PIECES = 4


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def write_pieces(df, piece_col, root, pieces):
    """Writes the rows of each piece to its own folder under ``root``."""
    for i in pieces:
        df.where(F.col(piece_col) == i).drop(piece_col).coalesce(1).write.parquet(f"{root}/piece={i:03d}")


def by_arrival(log):
    """Piece of each log record by its partition's clock when it arrived:
    the greatest timestamp seen in the partition up to its offset."""
    w = Window.partitionBy("partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    arrived = log.withColumn("_arrival", F.unix_micros(F.max("timestamp").over(w)))
    bounds = arrived.agg(F.min("_arrival"), F.max("_arrival")).collect()[0]
    span = max(bounds[1] - bounds[0], 1)
    piece = F.least(F.floor((F.col("_arrival") - bounds[0]) * PIECES / span), F.lit(PIECES - 1))
    return arrived.withColumn("_piece", piece.cast("int")).drop("_arrival")


@pytest.fixture
def run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_tweet_streams_restart(spark, sf001, run_dir):
    lines = spark.read.parquet(os.path.join(sf001, "tweet_lines.parquet"))
    pieced = lines.withColumn("_piece", F.pmod(F.xxhash64("value"), F.lit(PIECES)).cast("int"))
    src = f"{run_dir}/src"
    source = f"{src}/*/*.parquet"
    for phase in (range(0, 2), range(2, PIECES)):
        write_pieces(pieced, "_piece", src, phase)
        tweet_streams.start_tweets_parse(spark, source, f"{run_dir}/out", f"{run_dir}/cp", max_files_per_trigger=1)
        tweet_streams.start_language_counts(spark, source, f"{run_dir}/lang", f"{run_dir}/cp_lang", max_files_per_trigger=1)
        tweet_streams.start_retweet_counts(spark, source, f"{run_dir}/rt", f"{run_dir}/cp_rt", max_files_per_trigger=1)
    good, bad = split_tweet_lines(lines.select("value"), ENRICHED_COLUMNS)
    assert rows(tweet_streams.read_parsed(spark, f"{run_dir}/out")) == rows(good)
    assert rows(tweet_streams.read_quarantine(spark, f"{run_dir}/out")) == rows(bad)
    assert rows(tweet_streams.read_language_counts(spark, f"{run_dir}/lang")) == rows(ops.language_counts(lines))
    batch_rt = ops.retweet_counts(parse_tweets(lines, ["language", "retweeted_id"]), "es")
    assert rows(tweet_streams.read_retweet_counts(spark, f"{run_dir}/rt")) == rows(batch_rt)


@pytest.fixture(scope="module")
def metric_pieces(spark, sf001):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/src"
    log = spark.read.parquet(os.path.join(sf001, "metric_log.parquet"))
    return log, by_arrival(log), src
