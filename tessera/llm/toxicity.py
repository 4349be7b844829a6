"""Toxicity of documents and their sentences by multiple-instance learning.

Labels say only whether a document is toxic, not where. Each sentence gets a
probability from its words, and a document is toxic if any sentence is: its
score is the noisy-or, 1 - (1 - p1)(1 - p2)..., which is what the labels train.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WORD_BITS = 18              # words are hashed into 262,144 buckets
TEXTS_PER_CLASS = 3000      # about the most labelled texts of a class that training uses
SAMPLE_BYTES = 1 << 26      # most bytes of all texts that training uses
TOXIC = 0.5
_DRAWS = 1 << 20
_LEAST_TEXTS = 3            # words in fewer training texts carry no weight
_PASSES, _STEPS, _TEXTS_A_STEP, _RATE = 40, 3000, 32, 0.3  # at least so many passes and steps
_BYTES_AT_ONCE = 1 << 20
_TEXTS_AT_ONCE = 2000

# What a byte of a lower-cased text is: 1 part of a word, 2 the end of a sentence.
_KIND = np.zeros(256, np.uint8)
_KIND[[*b"abcdefghijklmnopqrstuvwxyz0123456789'", *range(128, 256)]] = 1
_KIND[[*b".!?\n"]] = 2


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd base and of its inverse among 64-bit integers."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(1 << bits, b, np.uint64)))
                 for b in (base, pow(base, -1, 1 << 64)))


class Sentences:
    """The sentences of some texts as hashed words.

    ``words`` holds the hashes, ``begins`` the first word of each sentence that
    has one, ``texts`` the text that each sentence is from.
    """

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join(texts) + b"\n"
        codes = np.frombuffer(self.data.lower(), np.uint8)
        kinds = _KIND[codes]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], kinds == 1, [0]]).astype(np.int8)))
        starts, stops = edges[::2], edges[1::2]
        # A word's value is the sum of its bytes times rising powers of the base,
        # taken from running sums and shifted to begin at power zero.
        up, down = _powers(max(21, len(codes).bit_length()))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * up[:len(codes)], out=sums[1:])
        values = (sums[stops] - sums[starts]) * down[starts]
        values = (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        self.words = (values >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        self.stops = np.flatnonzero(kinds == 2)  # the last newline is always one
        sentence = np.searchsorted(self.stops, starts)
        self.begins = np.flatnonzero(np.diff(sentence, prepend=-1))
        self.first_bytes, self.ends = starts[self.begins], self.stops[sentence[self.begins]]
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.texts = np.searchsorted(text_ends, self.first_bytes, side="right")

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        if not len(self.begins):
            return np.zeros(0)
        return np.add.reduceat(weights[self.words], self.begins) + bias


def _evidence(logits: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """-log of the probability that no sentence of a text is toxic."""
    return np.bincount(texts, np.logaddexp(0, logits), count)


class ToxicityModel:
    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, texts: list[bytes | None]) -> tuple[np.ndarray, list[list[str]]]:
        """Each text's score, and its sentences that are toxic on their own."""
        scores, located = np.zeros(len(texts)), [[] for _ in texts]
        at = size = 0
        for i, text in enumerate(texts):
            size += len(text or b"") + 1
            if size <= _BYTES_AT_ONCE and i + 1 < len(texts):
                continue
            part = Sentences([t or b"" for t in texts[at:i + 1]])
            logits = part.logits(self.weights, self.bias)
            scores[at:i + 1] = -np.expm1(-_evidence(logits, part.texts, i + 1 - at))
            for s in np.flatnonzero(logits >= 0):
                located[at + part.texts[s]].append(
                    part.data[part.first_bytes[s]:part.ends[s] + 1].decode(errors="replace").strip())
            at, size = i + 1, 0
        return scores, located


def _draw_sample(docs: DataFrame, labels: DataFrame, texts_per_class: int, most_bytes: int
                 ) -> tuple[pa.Table, dict[int, float]]:
    """Labelled texts for training, and the chance that a text of each label had.

    Only ids, sizes and a hash of each row are joined with the labels. The ids
    drawn are few enough to be broadcast, which fetches their texts.
    """
    hashed = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_DRAWS)).alias("draw")
    rows = (docs.where("text is not null").select("doc_id", hashed, F.octet_length("text").alias("size"))
            .join(labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")),
                  "doc_id"))
    counts = {row.toxic: row.n for row in
              rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chance = {label: min(1.0, texts_per_class / n) for label, n in counts.items()}
    if len(chance) < 2:
        return pa.table({"text": pa.array([], pa.binary()), "toxic": pa.array([], pa.int32())}), chance
    # Each row's draw as a share of its label's chance: below 1 it is in the sample.
    place = F.col("draw") / (F.when(F.col("toxic") == 1, chance[1]).otherwise(chance[0]) * _DRAWS)
    drawn = (rows.select("*", place.alias("place")).where("place < 1").distinct()
             .orderBy("place", "doc_id").limit(4 * texts_per_class).toPandas())
    fits = drawn["size"].cumsum() <= most_bytes
    if not fits.all():
        share = float(drawn["place"][~fits].iloc[0])
        drawn, chance = drawn[fits], {label: c * share for label, c in chance.items()}
    chosen = docs.sparkSession.createDataFrame(
        drawn[["doc_id", "draw", "toxic"]], "doc_id long, draw long, toxic int")
    sample = (docs.select("doc_id", "text", hashed).join(F.broadcast(chosen), ["doc_id", "draw"])
              .dropDuplicates(["doc_id", "draw", "toxic"])
              .select("draw", "doc_id", F.col("text").cast("binary").alias("text"), "toxic"))
    return sample.toArrow().sort_by([("draw", "ascending"), ("doc_id", "ascending")]), chance


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS,
                       most_bytes: int = SAMPLE_BYTES) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1).

    Rows without a text or label are left out; repeated rows count once. About
    ``texts_per_class`` texts of each label are used, chosen by a hash of the
    row, fewer where they have more than ``most_bytes`` in total, and weighted
    so that the labels keep their shares.
    """
    sample, chance = _draw_sample(docs, labels, texts_per_class, most_bytes)
    weights = np.zeros(1 << WORD_BITS)
    if not sample.num_rows:  # nothing to tell apart
        return ToxicityModel(weights, 30.0 if chance.get(1) else -30.0)
    texts, labels = sample["text"].to_pylist(), sample["toxic"].to_numpy().astype(bool)
    importance = np.where(labels, 1 / chance[1], 1 / chance[0])
    importance /= importance.mean()

    steps = [slice(i, i + _TEXTS_A_STEP) for i in range(0, len(texts), _TEXTS_A_STEP)]
    parts = [Sentences(texts[step]) for step in steps]
    seen = np.zeros(1 << WORD_BITS, np.int64)
    for part in parts:
        of_text = np.repeat(part.texts, np.diff(part.begins, append=len(part.words)))
        pairs = np.unique(of_text << WORD_BITS | part.words)
        seen += np.bincount(pairs & (1 << WORD_BITS) - 1, minlength=1 << WORD_BITS)
    known = np.flatnonzero(seen >= _LEAST_TEXTS)
    number = np.zeros(1 << WORD_BITS, np.int64)  # 0: a word without weight
    number[known] = np.arange(1, len(known) + 1)
    for part in parts:
        part.words = number[part.words]

    # Adaptive gradient steps on the log loss of the noisy-or; a small constant
    # pull (L1) keeps the weights of words that tell nothing at zero.
    learned, squares = np.zeros(len(known) + 1), np.full(len(known) + 1, 1e-3)
    bias, bias_square = -6.0, 1e-3
    for _ in range(max(_PASSES, _STEPS // max(1, len(steps)))):
        for step, part in zip(steps, parts):
            toxic = labels[step]
            logits = part.logits(learned, bias)
            evidence = _evidence(logits, part.texts, len(toxic))
            slope = np.where(toxic, -1 / np.expm1(np.clip(evidence, 1e-6, 50)), 1.0)
            slope *= importance[step] / len(toxic)
            by_sentence = slope[part.texts] / (1 + np.exp(-logits))
            lengths = np.diff(part.begins, append=len(part.words))
            change = np.bincount(part.words, np.repeat(by_sentence, lengths), len(learned))
            change[0] = 0
            squares += change ** 2
            pace = _RATE / np.sqrt(squares)
            learned -= pace * change
            learned = np.sign(learned) * np.maximum(np.abs(learned) - pace * 2e-5, 0)
            bias_change = by_sentence.sum()
            bias_square += bias_change ** 2
            bias -= _RATE * bias_change / np.sqrt(bias_square)
    weights[known] = learned[1:]
    return ToxicityModel(weights, bias)


def toxicity(text: Column | str, model: ToxicityModel, spark) -> Column:
    """A struct of ``score`` (0 to 1) and ``sentences``, those that are toxic on
    their own. Null and texts without words score 0. The model, two megabytes,
    is broadcast."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf("score double, sentences array<string>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores, located = [], []
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                texts = batch.slice(at, _TEXTS_AT_ONCE).cast(pa.large_binary()).to_pylist()
                part, sentences = shared.value.score(texts)
                scores.extend(part)
                located += sentences
            yield pa.StructArray.from_arrays(
                [pa.array(scores, pa.float64()), pa.array(located, pa.list_(pa.string()))],
                names=["score", "sentences"])

    return judge(text)
