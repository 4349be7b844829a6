"""Language identification with multinomial naive Bayes over character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

GRAM_BITS = 16               # n-grams are hashed into 65,536 buckets
TEXTS_PER_LANGUAGE = 5000    # about the most labelled texts that a language is learned from
UNKNOWN = "und"
_CHARS_AT_ONCE = 1_000_000
_TEXTS_AT_ONCE = 2000


@functools.cache
def _letters() -> np.ndarray:
    """True at the code point of every letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of lower-cased texts, and where each text's begin (one
    more than texts).

    Everything but letters counts as a gap. A trigram has a letter in the
    middle, so one-letter words and word ends are seen too.
    """
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer(("\0" + "\0".join(lowered) + "\0").encode("utf-32-le", "surrogatepass"),
                          np.uint32)
    is_letter = _letters()[codes]
    codes = codes * is_letter
    middle = np.flatnonzero(is_letter)
    mixed = (codes[middle - 1] * np.uint32(0x9E3779B1) ^ codes[middle] * np.uint32(0x85EBCA77)
             ) * np.uint32(5) + codes[middle + 1] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    grams = mixed * np.uint32(0x27D4EB2F) >> np.uint32(32 - GRAM_BITS)
    begins = np.cumsum([1, *(len(text) + 1 for text in lowered)])
    return grams, np.searchsorted(middle, begins)


def _portions(texts: list) -> Iterator[tuple[int, list[str]]]:
    """Texts in portions of bounded size, each with its first position; null is empty."""
    at = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size > _CHARS_AT_ONCE or i + 1 == len(texts):
            yield at, [t or "" for t in texts[at:i + 1]]
            at, size = i + 1, 0


class LanguageModel:
    """Log probabilities of every hashed trigram in every learned language."""

    def __init__(self, languages: list[str], priors: np.ndarray, weights: np.ndarray):
        self.languages, self.priors, self.weights = languages, priors, weights

    def predict(self, texts: list) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        found, scores = [], np.zeros(len(texts))
        if not self.languages:
            return [UNKNOWN] * len(texts), scores
        for first, portion in _portions(texts):
            grams, begins = _grams(portion)
            likely = np.tile(self.priors, (len(portion), 1))
            some = np.flatnonzero(np.diff(begins))
            for i, row in enumerate(self.weights if len(some) else ()):
                likely[some, i] += np.add.reduceat(row[grams], begins[some], dtype=np.float64)
            best = dict(zip(some.tolist(), likely[some].argmax(axis=1).tolist()))
            found += [self.languages[best[i]] if i in best else UNKNOWN for i in range(len(portion))]
            if len(some):
                odds = np.exp(likely[some] - likely[some].max(axis=1, keepdims=True))
                scores[first + some] = 1 / odds.sum(axis=1)
        return found, scores


def fit_language_model(labelled: DataFrame,
                       texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learns from ``labelled`` (doc_id, text, lang).

    Rows without a text or language are left out. Of each language about
    ``texts_per_language`` texts are used, chosen by a hash of the row.
    """
    rows = labelled.select("text", "lang", F.xxhash64("doc_id", "text").alias("draw")).where(
        "text is not null and lang is not null")
    counts = {row.lang: row.n for row in  # one row per language
              rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros(0), np.zeros((0, 1 << GRAM_BITS), np.float32))
    languages = sorted(counts)
    spark = labelled.sparkSession
    chances = spark.createDataFrame(
        [(lang, min(1.0, texts_per_language / counts[lang])) for lang in languages],
        "lang string, chance double")
    sample = (rows.join(F.broadcast(chances), "lang")
              .where(F.pmod("draw", F.lit(1 << 20)) < F.col("chance") * (1 << 20))
              .select("text", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist())
            for first, portion in _portions(texts):
                grams, begins = _grams(portion)
                for i in range(len(portion)):
                    sums = seen.setdefault(langs[first + i], np.zeros(1 << GRAM_BITS, np.int64))
                    np.add.at(sums, grams[begins[i]:begins[i + 1]], 1)
        for lang, sums in seen.items():
            grams = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int32()),
                 pa.array(sums[grams])], names=["lang", "gram", "n"])

    table = (sample.repartition(16).mapInArrow(count, "lang string, gram int, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    sums = np.full((len(languages), 1 << GRAM_BITS), 0.1)
    place = np.searchsorted(languages, table["lang"].to_numpy(zero_copy_only=False).astype(str))
    sums[place, table["gram"].to_numpy()] += table["n"].to_numpy()
    weights = np.log(sums / sums.sum(axis=1, keepdims=True)).astype(np.float32)
    shares = np.array([counts[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(shares / shares.sum()), weights)


def identify_language(text: Column | str, model: LanguageModel, spark) -> Column:
    """``lang`` and ``score`` (0 to 1) of a whole text as a struct.

    Texts without a letter, and null, are ``und`` with score 0. The model,
    a quarter of a megabyte per language, is broadcast.
    """
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, scores = [], []
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                langs, part = shared.value.predict(batch.slice(at, _TEXTS_AT_ONCE).to_pylist())
                found += langs
                scores.extend(part)
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()),
                                              pa.array(scores, pa.float64())],
                                             names=["lang", "score"])

    return identify(text)
