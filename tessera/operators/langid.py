"""Language identification for tweets with a missing or undetermined language.

A multinomial naive Bayes model over character trigrams of the lower-cased
text, trained and applied with DataFrame aggregations and joins:

* training counts trigrams per language (partial aggregation, one shuffle);
* scoring joins each document's trigram counts to the model on the trigram
  and sums log-probabilities per (document, language).

The model holds one row per (language, trigram) seen, which is bounded by the
alphabet, not by the number of tweets; it is broadcast when its size allows.
A deterministic hash of the tweet id holds out a fraction of the labelled
tweets to measure accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import unicode_lower
from tessera.operators.common import broadcast_if_small, materialize

UNDETERMINED = ("", "und")


def _has_text() -> F.Column:
    return F.col("text").isNotNull() & (F.col("text") != "")


def char_ngrams(text: F.Column, n: int = 3) -> F.Column:
    """Overlapping character n-grams of `` text `` (space-padded).

    One regex pass: a zero-width lookahead at every position captures the n
    characters that follow, so the matches overlap.
    """
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.when(F.length(padded) >= n, F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)).otherwise(
        F.array(padded)
    )


def _doc_grams(docs: DataFrame, n: int) -> DataFrame:
    """One row per trigram occurrence: ``tweet_id, gram``."""
    return docs.select("tweet_id", F.explode(char_ngrams(unicode_lower("text"), n)).alias("gram"))


def train(labelled: DataFrame, work_dir: str, n: int = 3, alpha: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """(gram model, label table) from rows with ``tweet_id, text, language``.

    The gram model has ``gram, language, delta`` = log P(gram | language) minus
    the log-probability of an unseen gram; the label table has ``language,
    base_per_gram`` (unseen-gram log-probability) and ``prior``. Both are
    written under ``work_dir`` (a new folder) and read back.
    """
    grams = labelled.select("language", F.explode(char_ngrams(unicode_lower("text"), n)).alias("gram"))
    counts = materialize(grams.groupBy("language", "gram").agg(F.count(F.lit(1)).alias("c")), f"{work_dir}/counts")
    vocab = counts.select(F.count_distinct("gram")).scalar()
    docs = labelled.groupBy("language").agg(F.count(F.lit(1)).alias("docs"))
    totals = counts.groupBy("language").agg(F.sum("c").alias("total"))
    all_docs = labelled.select(F.count(F.lit(1))).scalar()
    labels = (
        totals.join(docs, "language")
        .select(
            "language",
            F.log(F.try_divide(F.lit(alpha), F.col("total") + F.lit(alpha) * vocab)).alias("base_per_gram"),
            F.log(F.try_divide("docs", all_docs)).alias("prior"),
        )
    )
    labels = materialize(labels, f"{work_dir}/labels")
    model = counts.select("gram", "language", (F.log((F.col("c") + F.lit(alpha)) / F.lit(alpha))).alias("delta"))
    return model, labels


def predict(model: DataFrame, labels: DataFrame, docs: DataFrame, n: int = 3) -> DataFrame:
    """Most likely language per document: ``tweet_id, language``."""
    # Each occurrence adds its trigram's weight, so repeated trigrams need no
    # per-document count (and no shuffle) before the model join.
    matched = (
        _doc_grams(docs, n).join(broadcast_if_small(model), "gram")
        .groupBy("tweet_id", "language")
        .agg(F.sum("delta").alias("evidence"))
    )
    # A text of L characters, padded to L + 2, has max(L + 3 - n, 1) n-grams.
    sizes = docs.select("tweet_id", F.greatest(F.length(unicode_lower("text")) + 3 - n, F.lit(1)).alias("grams"))
    # The label table has one row per language; it reaches every document as
    # a scalar subquery instead of a join.
    label_array = labels.select(F.collect_list(F.struct("language", "base_per_gram", "prior"))).scalar()
    candidates = sizes.select("tweet_id", "grams", F.inline(label_array))
    scored = candidates.join(matched, ["tweet_id", "language"], "left").select(
        "tweet_id", "language",
        (F.col("prior") + F.col("grams") * F.col("base_per_gram") + F.coalesce("evidence", F.lit(0.0))).alias("score"),
    )
    return scored.groupBy("tweet_id").agg(
        F.max_by("language", F.struct("score", "language")).alias("language")
    )


def identify_languages(tweets: DataFrame, model_dir: str, holdout_percent: int = 10, seed: int = 17,
                       n: int = 3) -> tuple[DataFrame, DataFrame]:
    """(predictions, held-out accuracy) for de-duplicated flat tweets.

    Labelled rows have text and a language other than null, '' or 'und';
    targets have text and one of those. ``holdout_percent`` of the labelled
    rows, chosen by a hash of the tweet id, are scored to report accuracy.
    The trained model is written once under ``model_dir`` (a new folder) and
    read back by both scoring passes.
    """
    base = materialize(tweets.where(_has_text()).select("tweet_id", "text", "language"), f"{model_dir}/input")
    unknown = F.col("language").isNull() | F.col("language").isin(*UNDETERMINED)
    labelled = base.where(~unknown)
    targets = base.where(unknown).select("tweet_id", "text")
    held = F.pmod(F.xxhash64(F.col("tweet_id"), F.lit(seed)), F.lit(100)) < holdout_percent
    training = labelled.where(~held)
    holdout = labelled.where(held)
    model, labels = train(training, model_dir, n)
    guessed = predict(model, labels, holdout.select("tweet_id", "text"), n)
    accuracy = (
        holdout.select("tweet_id", F.col("language").alias("label"))
        .join(guessed, "tweet_id", "left")
        .agg(
            F.count(F.lit(1)).alias("held_out"),
            F.count_if(F.col("label") == F.col("language")).alias("correct"),
        )
        .withColumn("accuracy", F.try_divide("correct", "held_out"))
    )
    return predict(model, labels, targets, n), accuracy
