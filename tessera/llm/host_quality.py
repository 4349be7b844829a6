"""Quality rules for documents and for the hosts that they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.common import materialize

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5     # share of words in repeated windows
MOST_FAILURES = 0.5     # shrunk share of a host's documents that fail


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds counts of a whole text; a null text counts as empty.

    n_words (runs of anything but ASCII white space), word_chars (their code
    points), n_symbols, n_dup_lines (lines with a word that equal an earlier
    line) and n_repeat_words (words in windows of three words that the text has
    twice or more). Windows are told apart by 64-bit hashes.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spaced = F.translate(body, SPACES, " " * len(SPACES))
    lines = F.filter(F.split(body, "\n"), lambda line: _without(line, SPACES) != "")
    return (
        docs.withColumns({
            "_words": F.transform(F.array_remove(F.split(spaced, " "), ""),
                                  lambda word: F.xxhash64(word)),
            "_lines": lines,
            "word_chars": F.char_length(_without(body, SPACES)).cast("long"),
            "n_symbols": (F.char_length(body)
                          - F.char_length(_without(body, SYMBOLS))).cast("long")})
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            # the last two windows are short and so equal no other
            "_windows": F.transform("_words", lambda word, i: F.xxhash64(
                word, F.get("_words", i + 1), F.get("_words", i + 2)))})
        .withColumn("_sorted", F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda window, i: F.struct(
                window.alias("window"), i.alias("at"))))))
        # equal windows are neighbours now
        .withColumn("_repeated", F.sort_array(F.filter(
            F.transform("_sorted", lambda entry, i: F.when(
                (entry["window"] == F.get("_sorted", i - 1)["window"])
                | (entry["window"] == F.get("_sorted", i + 1)["window"]), entry["at"])),
            lambda at: at.isNotNull())))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            F.transform("_repeated", lambda at, i: F.least(
                F.lit(3), F.coalesce(F.get("_repeated", i + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, words: total + words), F.lit(0)).cast("long"))
        .drop("_words", "_lines", "_windows", "_sorted", "_repeated"))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """Each host's share of failed documents, drawn towards the usual share.

    ``judged`` has host and failed. A beta prior is fitted to all hosts by its
    moments: the mean of their shares, and how much more these vary than
    chance alone would make them. A host with few documents stays near the
    mean; one with many keeps its own share. Returns host and failure_rate.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures"))
    share = F.col("failures") / F.col("n")
    prior = hosts.agg(F.avg(share).alias("mean"), F.coalesce(F.var_samp(share), F.lit(0.0))
                      .alias("spread"), F.avg(1 / F.col("n")).alias("noise"))
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.greatest(F.col("spread") - chance * F.col("noise"), chance / 1000, F.lit(1e-9))
    prior = prior.select("mean", F.greatest(chance / beyond - 1, F.lit(1.0)).alias("weight"))
    return hosts.join(F.broadcast(prior)).select(  # the prior is a single row
        "host", ((F.col("failures") + F.col("mean") * F.col("weight"))
                 / (F.col("n") + F.col("weight"))).alias("failure_rate"))


def judge_by_host(docs: DataFrame, path: str, host: str = "source") -> DataFrame:
    """Drops documents that fail the rules, and all of hosts that mostly do.

    A document fails with fewer than 50 words, or with over half its words in
    repeated windows. A host whose shrunk failure rate exceeds one half loses
    its other documents too. Null is a host of its own. ``path`` is a new folder
    for the counts.

    Returns ``document`` (the input's columns but ``text``), the counts of
    ``text_statistics``, base_failed, failure_rate and kept.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") > F.col("n_words") * MOST_REPEATED)
    judged = materialize(
        text_statistics(docs.select(F.struct(*others).alias("document"),
                                    F.col(host).alias("host"), "text"))
        .drop("text").withColumn("failed", failed), path)
    rates = host_failure_rates(judged).withColumnRenamed("host", "of_host")
    return (judged.join(rates, F.col("host").eqNullSafe(F.col("of_host")))
            .select("document", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", F.col("failed").alias("base_failed"), "failure_rate",
                    (~F.col("failed") & (F.col("failure_rate") <= MOST_FAILURES)).alias("kept")))
