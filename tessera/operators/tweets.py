"""Tweet analytics over flat tweet rows (see :mod:`tessera.sources.tweets`).

Counts use grouped aggregation, which Spark runs as a partial aggregate on each
input partition and a final aggregate after the shuffle, so a hot key (one
widely retweeted original, one dominant language) is combined map-side and
never ships its raw rows to one task. Rankings use a top-k sort that keeps only
k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import adjacent_pairs, tokens, unicode_lower
from tessera.functions.timeutil import floor_millis
from tessera.sources.tweets import FLAT_COLUMNS, language_of_line


def language_counts(lines: DataFrame) -> DataFrame:
    """Dump lines per language code: ``language, tweets``.

    Blank, invalid and non-object lines are skipped; a missing ``lang`` key
    counts as ``'unknown'``; a null or empty language is not counted.
    """
    langs = language_of_line(lines)
    return (
        langs.where(F.col("language").isNotNull() & (F.col("language") != ""))
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("tweets"))
    )


def tweets_by_language(tweets: DataFrame, language: str) -> DataFrame:
    """Tweets whose language equals ``language`` exactly (null never matches)."""
    return tweets.where(F.col("language") == F.lit(language))


def retweets_only(tweets: DataFrame) -> DataFrame:
    """Tweets that retweet another tweet."""
    return tweets.where(F.col("retweeted_id").isNotNull())


def bigram_occurrences(tweets: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per adjacent pair of lower-cased words in each text: ``w1, w2``
    plus the ``keep`` columns. Pairs span newlines inside a text, never texts."""
    keep = keep or []
    pairs = tweets.select(*keep, F.explode(adjacent_pairs(tokens(unicode_lower("text")))).alias("p"))
    return pairs.select(*keep, F.col("p.w1").alias("w1"), F.col("p.w2").alias("w2"))


def tweet_bigrams(tweets: DataFrame, language: str, min_count: int = 2) -> DataFrame:
    """Lower-cased word pairs of one language seen at least ``min_count`` times:
    ``w1, w2, n``."""
    occ = bigram_occurrences(tweets_by_language(tweets, language))
    return (
        occ.groupBy("w1", "w2")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )


def tweet_bigrams_ranked(tweets: DataFrame, language: str, min_count: int = 2) -> DataFrame:
    """:func:`tweet_bigrams` as ``bigram array<string>, count``, most frequent
    first, ties by ``w1`` then ``w2`` in code point order."""
    return (
        tweet_bigrams(tweets, language, min_count)
        .orderBy(F.desc("n"), "w1", "w2")
        .select(F.array("w1", "w2").alias("bigram"), F.col("n").alias("count"))
    )


def bigrams_all_languages(tweets: DataFrame, min_count: int = 2) -> DataFrame:
    """:func:`tweet_bigrams` for every non-empty language in one pass:
    ``language, w1, w2, n``."""
    occ = bigram_occurrences(
        tweets.where(F.col("language").isNotNull() & (F.col("language") != "")), keep=["language"]
    )
    return (
        occ.groupBy("language", "w1", "w2")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )


def retweet_counts(tweets: DataFrame, language: str) -> DataFrame:
    """Retweets written in ``language`` per original: ``retweeted_id, retweets``."""
    return (
        retweets_only(tweets_by_language(tweets, language))
        .groupBy("retweeted_id")
        .agg(F.count(F.lit(1)).alias("retweets"))
    )


def user_retweet_counts(tweets: DataFrame, language: str) -> DataFrame:
    """Retweets written in ``language`` per original author:
    ``retweeted_user_id, retweets``."""
    return (
        retweets_only(tweets_by_language(tweets, language))
        .where(F.col("retweeted_user_id").isNotNull())
        .groupBy("retweeted_user_id")
        .agg(F.count(F.lit(1)).alias("retweets"))
    )


def _rank_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a top-k that keeps k rows per partition, so
    only k rows per partition cross the network; ranking then touches k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_retweets(tweets: DataFrame, language: str, k: int = 10) -> DataFrame:
    """The ``k`` originals most retweeted in ``language``, ties by smaller id:
    ``rank, retweeted_id, retweets``."""
    ranked = _rank_top(retweet_counts(tweets, language), [F.desc("retweets"), F.asc("retweeted_id")], k)
    return ranked.select("rank", "retweeted_id", "retweets")


def top_retweets_enriched(tweets: DataFrame, language: str, k: int = 10) -> DataFrame:
    """:func:`top_retweets` with the original's author name and text.

    Name and text come from the counted row with the greatest ``tweet_id``
    (the original's text, or the retweet's own when that is missing). They are
    picked inside the same aggregate as the count, so the tweets are scanned
    once and no join is needed.
    """
    rows = retweets_only(tweets_by_language(tweets, language))
    newest_first = F.struct(F.col("tweet_id").isNotNull(), F.col("tweet_id"), F.col("text"),
                            F.col("retweeted_text"), F.col("retweeted_user_name"))
    counted = rows.groupBy("retweeted_id").agg(
        F.count(F.lit(1)).alias("retweets"),
        F.max_by(
            F.struct(F.col("retweeted_user_name").alias("user_name"),
                     F.coalesce("retweeted_text", "text").alias("text")),
            newest_first,
        ).alias("pick"),
    )
    ranked = _rank_top(counted, [F.desc("retweets"), F.asc("retweeted_id")], k)
    return ranked.select(
        F.col("rank").cast("int"), "retweeted_id", "retweets",
        F.col("pick.user_name").alias("user_name"), F.col("pick.text").alias("text"),
    )


def top_retweeted_users(tweets: DataFrame, language: str, k: int = 10) -> DataFrame:
    """The ``k`` authors most retweeted in ``language``, ties by smaller id:
    ``rank, retweeted_user_id, retweets``."""
    ranked = _rank_top(user_retweet_counts(tweets, language),
                       [F.desc("retweets"), F.asc("retweeted_user_id")], k)
    return ranked.select(F.col("rank").cast("int"), "retweeted_user_id", "retweets")


def top_retweets_per_language(tweets: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_retweets` within every non-empty language:
    ``language, rank, retweeted_id, retweets``.

    A ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit before the shuffle, so a dominant language sends at most k rows per
    partition to the ranking task.
    """
    counted = (
        retweets_only(tweets.where(F.col("language").isNotNull() & (F.col("language") != "")))
        .groupBy("language", "retweeted_id")
        .agg(F.count(F.lit(1)).alias("retweets"))
    )
    w = Window.partitionBy("language").orderBy(F.desc("retweets"), F.asc("retweeted_id"))
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("language", F.col("rank").cast("int"), "retweeted_id", "retweets")
    )


def tweets_hourly_by_language(tweets: DataFrame) -> DataFrame:
    """Tweets and distinct authors per UTC hour and language:
    ``hour, language, tweets, users``. Null and empty languages are groups."""
    return (
        tweets.where(F.col("timestamp_ms").isNotNull())
        .withColumn("hour", floor_millis(F.col("timestamp_ms"), 3600))
        .groupBy("hour", "language")
        .agg(F.count(F.lit(1)).alias("tweets"), F.count_distinct("user_id").alias("users"))
    )


def tweets_deduplicate(tweets: DataFrame) -> DataFrame:
    """One whole copy per non-null ``tweet_id`` (the least copy, so reruns
    agree)."""
    rest = [c for c in FLAT_COLUMNS if c != "tweet_id"]
    return (
        tweets.where(F.col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(F.min(F.struct(*rest)).alias("t"))
        .select("tweet_id", *[F.col(f"t.{c}").alias(c) for c in rest])
    )


def distinct_users_by_language(tweets: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``user_id`` per language: ``language, users``.

    Each group keeps an HLL sketch of 2^lg_k buckets (relative standard error
    about 1.04 / 2^(lg_k/2), 0.8% at the default), merged across partitions,
    so memory per group is fixed. Small groups stay in the sketch's exact list
    mode.
    """
    return (
        tweets.where(F.col("user_id").isNotNull())
        .groupBy("language")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users"))
    )


def bigram_heavy_hitters(tweets: DataFrame, language: str, support: float = 0.001,
                         slack: float = 0.5) -> DataFrame:
    """Pairs of one language holding at least ``support`` of all pair
    occurrences: ``w1, w2, n``.

    Pairs are counted with a partial-then-final aggregate (map-side combine,
    spill to disk when a partition's distinct pairs exceed memory), so every
    reported count is exact. The cut is placed at ``support * (1 - slack /
    2)`` of the total, between the must-report and must-not-report bounds.
    """
    occ = bigram_occurrences(tweets_by_language(tweets, language))
    counts = occ.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    cut = F.lit(support * (1.0 - slack / 2.0)) * total
    return counts.where(F.col("n") >= cut).select("w1", "w2", F.col("n").cast("double").alias("n"))
