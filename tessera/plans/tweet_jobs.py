"""Tweet jobs: each takes a folder of ``<table>.parquet`` files and returns its
result as a DataFrame. Jobs that write output do so into a fresh run folder
under the session's shared folder and return what they wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import tweets as ops
from tessera.operators.influence import influence, retweet_links
from tessera.operators.langid import identify_languages
from tessera.operators.search import number_rows
from tessera.session import new_run_dir
from tessera.sinks.files import write_json_lines, write_table
from tessera.sources.tables import read_table
from tessera.sources.tweets import ENRICHED_COLUMNS, FLAT_COLUMNS, classify_tweet_lines, parse_tweets

LANGUAGE = "es"
TOP_K = 10


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tweet_lines").select("value")


def _tweets(spark: SparkSession, base_dir: str, fields: list[str] | None = None) -> DataFrame:
    return parse_tweets(_lines(spark, base_dir), fields)


def tweets_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parses the dump in one pass into ``<run>/parsed/status=ok`` (flat
    tweets) and ``<run>/parsed/status=quarantined`` (the text of lines that
    are not JSON objects); returns the flat tweets as written."""
    out = new_run_dir(spark, "tweets_parse")
    lines = classify_tweet_lines(_lines(spark, base_dir), ENRICHED_COLUMNS)
    write_table(lines, f"{out}/parsed", ["status"])
    return spark.read.schema(lines.schema).parquet(f"{out}/parsed").where("status = 'ok'").select(
        *ENRICHED_COLUMNS)


def tweet_language_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.language_counts(_lines(spark, base_dir))


def tweets_by_language_export(spark: SparkSession, base_dir: str, language: str = LANGUAGE) -> DataFrame:
    """Writes one language's tweets as one JSON-lines file, null fields kept,
    and returns the written records."""
    out = new_run_dir(spark, "tweets_by_language_export")
    rows = ops.tweets_by_language(_tweets(spark, base_dir, FLAT_COLUMNS), language)
    path = write_json_lines(rows, out, single_file=True, file_name=f"tweets_{language}.jsonl")
    schema = ", ".join(
        f"{c} {'bigint' if c in ('tweet_id', 'user_id', 'timestamp_ms', 'retweeted_id', 'retweeted_user_id') else 'string'}"
        for c in FLAT_COLUMNS
    )
    return spark.read.schema(schema).json(path)


def retweets_only(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.retweets_only(_tweets(spark, base_dir, FLAT_COLUMNS))


def tweet_bigrams(spark: SparkSession, base_dir: str, language: str = LANGUAGE) -> DataFrame:
    return ops.tweet_bigrams(_tweets(spark, base_dir, ["language", "text"]), language)


def tweet_bigrams_ranked_export(spark: SparkSession, base_dir: str, language: str = LANGUAGE) -> DataFrame:
    """Writes the repeated bigrams of one language, most frequent first, as one
    JSON-lines file of ``{"bigram": [w1, w2], "count": n}``; returns the file
    read back with ``rank`` = line position."""
    out = new_run_dir(spark, "tweet_bigrams_ranked_export")
    counts = ops.tweet_bigrams(_tweets(spark, base_dir, ["language", "text"]), language)
    rows = counts.select(F.array("w1", "w2").alias("bigram"), F.col("n").alias("count"), "w1", "w2")
    path = write_json_lines(
        rows.select("bigram", "count"), out, single_file=True,
        order_by=[F.desc("count"), F.col("bigram")[0], F.col("bigram")[1]],
        file_name=f"bigrams_{language}.jsonl",
    )
    return read_ranked_json_lines(spark, path, "bigram array<string>, count bigint")


def read_ranked_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of one JSON-lines file with ``rank`` = 1-based line position.

    A single file is read in byte order split by split, so its rows are in
    order already and only need numbering.
    """
    parsed = spark.read.text(path).select(F.from_json("value", schema).alias("r"))
    return number_rows(parsed).select("rank", "r.*")


def retweet_counts(spark: SparkSession, base_dir: str, language: str = LANGUAGE) -> DataFrame:
    return ops.retweet_counts(_tweets(spark, base_dir, ["language", "retweeted_id"]), language)


def user_retweet_counts(spark: SparkSession, base_dir: str, language: str = LANGUAGE) -> DataFrame:
    return ops.user_retweet_counts(
        _tweets(spark, base_dir, ["language", "retweeted_id", "retweeted_user_id"]), language
    )


def top_retweets_enriched(spark: SparkSession, base_dir: str, language: str = LANGUAGE, k: int = TOP_K) -> DataFrame:
    fields = ["tweet_id", "text", "language", "retweeted_id", "retweeted_user_name", "retweeted_text"]
    return ops.top_retweets_enriched(_tweets(spark, base_dir, fields), language, k)


def top_retweeted_users(spark: SparkSession, base_dir: str, language: str = LANGUAGE, k: int = TOP_K) -> DataFrame:
    fields = ["language", "retweeted_id", "retweeted_user_id"]
    return ops.top_retweeted_users(_tweets(spark, base_dir, fields), language, k)


def retweet_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores every user by who retweets them, counting influential users for more."""
    links = retweet_links(_tweets(spark, base_dir, ["user_id", "retweeted_user_id"]))
    return influence(links, new_run_dir(spark, "retweet_influence"))


def bigrams_all_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.bigrams_all_languages(_tweets(spark, base_dir, ["language", "text"]))


def top_retweets_per_language(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    return ops.top_retweets_per_language(_tweets(spark, base_dir, ["language", "retweeted_id"]), k)


def tweets_hourly_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.tweets_hourly_by_language(_tweets(spark, base_dir, ["language", "timestamp_ms", "user_id"]))


def tweets_deduplicate(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.tweets_deduplicate(_tweets(spark, base_dir, FLAT_COLUMNS))


def distinct_users_by_language_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.distinct_users_by_language(_tweets(spark, base_dir, ["language", "user_id"]))


def bigram_heavy_hitters_approx(spark: SparkSession, base_dir: str, language: str = LANGUAGE) -> DataFrame:
    return ops.bigram_heavy_hitters(_tweets(spark, base_dir, ["language", "text"]), language)


def tweet_language_identify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicts a language for tweets without a usable one; the held-out
    accuracy is written next to the predictions."""
    out = new_run_dir(spark, "tweet_language_identify")
    tweets = ops.tweets_deduplicate(_tweets(spark, base_dir, FLAT_COLUMNS))
    predictions, accuracy = identify_languages(tweets, f"{out}/model")
    write_table(accuracy, f"{out}/holdout_accuracy")
    write_table(predictions, f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


# DuckDB statements computing the same results from the tables, used by the
# tests as an independent statement of each job. DuckDB's lower() lacks two
# rules of Unicode default lower-casing (final sigma, dotted capital I), so
# the statements apply them first.
_WS = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_FLAT = f"""
objects AS (
  SELECT value FROM tweet_lines
  WHERE NOT regexp_matches(value, '^[{_WS}]*$')
    AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
), flat AS (
  SELECT TRY_CAST(json_extract(value, '$.id') AS BIGINT) AS tweet_id,
         json_extract_string(value, '$.text') AS text,
         TRY_CAST(json_extract(value, '$.user.id') AS BIGINT) AS user_id,
         json_extract_string(value, '$.user.name') AS user_name,
         json_extract_string(value, '$.lang') AS language,
         CASE WHEN regexp_full_match(json_extract_string(value, '$.timestamp_ms'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.timestamp_ms') AS BIGINT) END AS timestamp_ms,
         TRY_CAST(json_extract(value, '$.retweeted_status.id') AS BIGINT) AS retweeted_id,
         TRY_CAST(json_extract(value, '$.retweeted_status.user.id') AS BIGINT) AS retweeted_user_id,
         json_extract_string(value, '$.retweeted_status.user.name') AS retweeted_user_name,
         json_extract_string(value, '$.retweeted_status.text') AS retweeted_text
  FROM objects
)"""
_LOWER_TEXT = (
    "lower(regexp_replace(regexp_replace(text, 'İ', 'i' || chr(775), 'g'), "
    "'(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"
)
_PAIRS = f"""
toks AS (
  SELECT language, regexp_extract_all({_LOWER_TEXT}, '[^{_WS}]+') AS w FROM flat WHERE text IS NOT NULL
), idx AS (SELECT language, w, unnest(range(1, len(w))) AS i FROM toks),
pairs AS (SELECT language, w[i] AS w1, w[i + 1] AS w2 FROM idx)"""
_FLAT8 = "tweet_id, text, user_id, user_name, language, timestamp_ms, retweeted_id, retweeted_user_id"

TWEETS_PARSE_SQL = f"WITH {_FLAT} SELECT * FROM flat"

TWEET_LANGUAGE_COUNTS_SQL = f"""
WITH objects AS (
  SELECT value FROM tweet_lines
  WHERE NOT regexp_matches(value, '^[{_WS}]*$')
    AND (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT'
), langs AS (
  SELECT CASE WHEN list_contains(json_keys(value), 'lang') THEN json_extract_string(value, '$.lang')
              ELSE 'unknown' END AS language
  FROM objects
)
SELECT language, COUNT(*) AS tweets FROM langs WHERE language IS NOT NULL AND language <> '' GROUP BY 1
"""

TWEETS_BY_LANGUAGE_EXPORT_SQL = f"WITH {_FLAT} SELECT {_FLAT8} FROM flat WHERE language = 'es'"

RETWEETS_ONLY_SQL = f"WITH {_FLAT} SELECT {_FLAT8} FROM flat WHERE retweeted_id IS NOT NULL"

TWEET_BIGRAMS_SQL = f"""
WITH {_FLAT}, {_PAIRS}
SELECT w1, w2, COUNT(*) AS n FROM pairs WHERE language = 'es' GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

TWEET_BIGRAMS_RANKED_EXPORT_SQL = f"""
WITH {_FLAT}, {_PAIRS}, counted AS (
  SELECT w1, w2, COUNT(*) AS n FROM pairs WHERE language = 'es' GROUP BY 1, 2 HAVING COUNT(*) >= 2
)
SELECT row_number() OVER (ORDER BY n DESC, w1, w2) AS rank, [w1, w2] AS bigram, n AS count FROM counted
"""

BIGRAMS_ALL_LANGUAGES_SQL = f"""
WITH {_FLAT}, {_PAIRS}
SELECT language, w1, w2, COUNT(*) AS n FROM pairs WHERE language IS NOT NULL AND language <> ''
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""

RETWEET_COUNTS_SQL = f"""
WITH {_FLAT}
SELECT retweeted_id, COUNT(*) AS retweets FROM flat
WHERE language = 'es' AND retweeted_id IS NOT NULL GROUP BY 1
"""

USER_RETWEET_COUNTS_SQL = f"""
WITH {_FLAT}
SELECT retweeted_user_id, COUNT(*) AS retweets FROM flat
WHERE language = 'es' AND retweeted_id IS NOT NULL AND retweeted_user_id IS NOT NULL GROUP BY 1
"""

TOP_RETWEETS_ENRICHED_SQL = f"""
WITH {_FLAT}, counted AS (
  SELECT retweeted_id, COUNT(*) AS retweets,
         arg_max_null(retweeted_user_name, COALESCE(tweet_id, -9223372036854775808)) AS user_name,
         arg_max_null(COALESCE(retweeted_text, text), COALESCE(tweet_id, -9223372036854775808)) AS text
  FROM flat WHERE language = 'es' AND retweeted_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY retweets DESC, retweeted_id) AS INTEGER) AS rank,
       retweeted_id, retweets, user_name, text
FROM counted ORDER BY retweets DESC, retweeted_id LIMIT 10
"""

TOP_RETWEETED_USERS_SQL = f"""
WITH {_FLAT}, counted AS (
  SELECT retweeted_user_id, COUNT(*) AS retweets FROM flat
  WHERE language = 'es' AND retweeted_id IS NOT NULL AND retweeted_user_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY retweets DESC, retweeted_user_id) AS INTEGER) AS rank,
       retweeted_user_id, retweets
FROM counted ORDER BY retweets DESC, retweeted_user_id LIMIT 10
"""

TOP_RETWEETS_PER_LANGUAGE_SQL = f"""
WITH {_FLAT}, counted AS (
  SELECT language, retweeted_id, COUNT(*) AS retweets FROM flat
  WHERE retweeted_id IS NOT NULL AND language IS NOT NULL AND language <> '' GROUP BY 1, 2
), ranked AS (
  SELECT language, CAST(row_number() OVER (PARTITION BY language ORDER BY retweets DESC, retweeted_id) AS INTEGER) AS rank,
         retweeted_id, retweets FROM counted
)
SELECT * FROM ranked WHERE rank <= 10
"""

TWEETS_HOURLY_BY_LANGUAGE_SQL = f"""
WITH {_FLAT}
SELECT to_timestamp((timestamp_ms - (timestamp_ms % 3600000 + 3600000) % 3600000) // 1000) AS hour,
       language, COUNT(*) AS tweets, COUNT(DISTINCT user_id) AS users
FROM flat WHERE timestamp_ms IS NOT NULL GROUP BY 1, 2
"""
