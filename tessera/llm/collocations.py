"""Phrases whose words stand together more often than chance would have it.

Words are numbered by frequency, so a pair of words is an address in a square
table whose first corner holds most occurrences. That corner is cut into tiles
that a task counts by direct address; all other pairs are counted by sorting
their addresses. Frequent pairs are numbered by frequency in turn, and two of
them that overlap are the next longer phrase, up to the longest length.

A phrase of ``length`` words is frequent only if its first and its last
``length - 1`` words are, so each step drops all other places of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text_encoder import portions
from tessera.operators.common import materialize

NUMBERED = 1 << 20       # most frequent words or phrases that get a number: 16 MB in each task
_TILE, _TILES = 1024, 2  # ids along the side of a tile, and tiles along the side of the corner
_SIEVE_BITS = 27         # 16 MB, used only where more are frequent than get a number
_BYTES_AT_ONCE = 2_000_000
_PAIRS_AT_ONCE = 500_000
_ROW_IDS = 128           # about 1 KB a row, so that Arrow batches, limited by rows, stay small
_HIGH = np.int64(1) << 62  # marks the ids of frequent phrases without a number

# Letters A to Z become small; marks and line ends that close a piece become
# line ends; tabs become spaces.
_READ_AS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t",
                           b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def _words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and for each the number of its piece."""
    data = "\n".join([text or "" for text in texts]).encode().translate(_READ_AS)
    letters = np.frombuffer(data, np.uint8)
    inside = (letters != 10) & (letters != 32)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, stops = edges[::2], edges[1::2]
    pieces = np.cumsum(letters == 10, dtype=np.int32)[starts]
    ends = np.concatenate([[0], np.cumsum(stops - starts)])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters[inside])])
    return words.dictionary_encode(), pieces


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Words and pieces of the texts of one language at a time."""
    for batch in batches:
        for part in portions(batch, 1, _BYTES_AT_ONCE):
            languages = part.column(0).dictionary_encode()
            for number, language in enumerate(languages.dictionary.to_pylist()):
                own = np.flatnonzero(languages.indices.to_numpy() == number)
                yield language, *_words(part.column(1).take(pa.array(own)).to_pylist())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, words, _ in _by_language(batches):
        n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        yield pa.RecordBatch.from_arrays(
            [pa.array([language]).take(pa.array(np.zeros(len(n), np.int64))),
             words.dictionary.cast(pa.binary()), pa.array(n)], names=["lang", "word", "n"])


def _word_keys(language: str, words: list[bytes]) -> np.ndarray:
    """The 62-bit hash by which tasks know a word; see :func:`_frequent_words`."""
    from xxhash import xxh64_intdigest

    head = language.encode() + b"\0"
    return np.fromiter((xxh64_intdigest(head + word, 42) >> 2 for word in words),
                       np.int64, len(words))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The address of two numbered phrases, or a hash where one has no number."""
    keys = left << 31 | right
    high = np.flatnonzero((left | right) >= _HIGH)
    if len(high):
        mixed = left[high].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ mixed >> np.uint64(29)) + right[high].view(np.uint64)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        keys[high] = (mixed >> np.uint64(2)).view(np.int64) | _HIGH
    return keys


class Numbering:
    """Ids of frequent words or phrases: the most frequent have their rank.

    Where more are frequent, the others keep their key as id. A sieve of bits
    tells whether a key may belong to one: it lets all of those pass, and a few
    more, whose counts then show that they are not frequent.
    """

    def __init__(self, frequent: DataFrame):
        top = frequent.orderBy(F.desc("n"), "key").limit(NUMBERED).select("key").toArrow()
        keys = top["key"].to_numpy()
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.sieve = None
        if len(keys) == NUMBERED:
            bit = F.col("key").bitwiseAND((1 << _SIEVE_BITS) - 1)
            parts = frequent.groupBy(F.shiftright(bit, 5).alias("part")).agg(
                F.bit_or(F.expr(f"shiftleft(1L, cast(key & 31 as int))")).alias("bits")).toArrow()
            self.sieve = np.zeros(1 << _SIEVE_BITS - 5, np.uint32)
            self.sieve[parts["part"].to_numpy()] = parts["bits"].to_numpy()

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """The id of each key; -1 for those that are not frequent."""
        ids = np.full(len(keys), -1, np.int64)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[at] == keys
            ids[known] = self.ranks[at[known]]
        if self.sieve is not None:
            bit = keys & (1 << _SIEVE_BITS) - 1
            passed = (self.sieve[bit >> 5] >> (bit & 31).astype(np.uint32) & 1 > 0) & (ids < 0)
            ids[passed] = keys[passed] | _HIGH
        return ids

    def add_ids(self, frequent: DataFrame) -> DataFrame:
        """``frequent`` with its ``id``."""
        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = shared.value.ids(batch.column("key").to_numpy())
                yield batch.append_column("id", pa.array(ids))

        shared = frequent.sparkSession.sparkContext.broadcast(self)
        return frequent.mapInArrow(number, frequent.select("*", F.lit(0).cast("long").alias("id"))
                                   .schema)


def _sequence(ids: np.ndarray, pieces: np.ndarray | None = None) -> pa.RecordBatch | None:
    """Ids in text order, with a single -1 wherever they break off.

    An id without a neighbour is in no longer phrase and is left out. Rows end
    at a -1, so rows that follow each other can be read as one.
    """
    if pieces is not None:  # the -1 between pieces
        ids = np.insert(ids, np.flatnonzero(np.diff(pieces)) + 1, -1)
    some = np.concatenate([[False], ids >= 0, [False]])
    keep = some[1:-1] & (some[:-2] | some[2:])
    keep[1:] |= keep[:-1] & ~some[1:-1][1:]
    kept = ids[keep]
    if not len(kept):
        return None
    if kept[-1] >= 0:
        kept = np.append(kept, -1)
    breaks = np.flatnonzero(kept < 0) + 1
    ends = breaks[np.unique(np.searchsorted(breaks, np.arange(_ROW_IDS, len(kept), _ROW_IDS)))]
    offsets = np.unique(np.concatenate([[0], ends, [len(kept)]])).astype(np.int32) * 8
    return pa.RecordBatch.from_arrays([pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(kept)])],
        names=["ids"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        rows = batch.column(0)
        if len(rows):
            _, offsets, data = rows.buffers()
            bounds = np.frombuffer(offsets, np.int32, len(rows) + 1, 4 * rows.offset)
            ids = np.frombuffer(data, np.int64, (bounds[-1] - bounds[0]) // 8, int(bounds[0]))
            yield ids[:-1], ids[1:]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(left: np.ndarray, right: np.ndarray, keys: np.ndarray, n: np.ndarray):
        told = keys < _HIGH  # an address tells both ids, so they need not be shuffled
        return pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array(left, mask=told), pa.array(right, mask=told), pa.array(n)],
            names=["key", "left", "right", "n"])

    def count() -> pa.RecordBatch:
        """Adds the corner's pairs to the tiles and returns the counts of the others."""
        left, right = map(np.concatenate, zip(*held))
        held.clear()
        dense = (left < side) & (right < side)
        a, b = left[dense], right[dense]
        tile = a // _TILE * _TILES + b // _TILE
        address = tile * _TILE ** 2 + a % _TILE * _TILE + b % _TILE
        for number in np.unique(tile).tolist():
            first = number * _TILE ** 2
            tiles[number] += np.bincount(address[tile == number] - first, minlength=_TILE ** 2)
        left, right = left[~dense], right[~dense]
        keys, first, n = np.unique(_pair_keys(left, right), return_index=True, return_counts=True)
        return rows(left[first], right[first], keys, n)

    side = _TILE * _TILES
    tiles = np.zeros((_TILES ** 2, _TILE ** 2), np.int64)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0
    for left, right in _neighbours(batches):
        both = (left >= 0) & (right >= 0)
        held.append((left[both], right[both]))
        waiting += len(held[-1][0])
        if waiting >= _PAIRS_AT_ONCE:
            yield count()
            waiting = 0
    if held:
        yield count()
    tile, inside = np.nonzero(tiles)
    left = tile // _TILES * _TILE + inside // _TILE
    right = tile % _TILES * _TILE + inside % _TILE
    yield rows(left, right, _pair_keys(left, right), tiles[tile, inside])


def _frequent_words(docs: DataFrame, path: str, least: int) -> tuple[DataFrame, DataFrame]:
    """Words with at least ``least`` occurrences, and all occurrences by language."""
    counts = materialize(docs.mapInArrow(_count_words, "lang string, word binary, n long")
                         .groupBy("lang", F.col("word").cast("string").alias("word"))
                         .agg(F.sum("n").alias("n")), f"{path}/words")
    key = F.shiftrightunsigned(F.xxhash64(F.concat_ws("\0", "lang", "word")), 2)
    return (counts.where(F.col("n") >= least).withColumn("key", key),
            counts.groupBy("lang").agg(F.sum("n").alias("total")))


def frequent_phrases(docs: DataFrame, path: str, least: int, longest: int
                     ) -> tuple[list[DataFrame], DataFrame]:
    """All phrases with at least ``least`` occurrences, one table for each length
    from 1 to ``longest``, and each language's ``total`` of word occurrences.

    A phrase has an id, its lang, words and count ``n``; ``firsts`` holds the
    counts of its first 1, 2, ... words and ``lasts`` those of its last ones;
    ``left`` and ``right`` are the ids of its first and its last length - 1 words.
    """
    words, totals = _frequent_words(docs, path, least)
    numbering = Numbering(words)
    shared = docs.sparkSession.sparkContext.broadcast(numbering)

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words, pieces in _by_language(batches):
            ids = shared.value.ids(_word_keys(language, words.dictionary.to_pylist()))
            row = _sequence(ids[words.indices.to_numpy()], pieces)
            if row:
                yield row

    sequence = materialize(docs.mapInArrow(number_words, "ids binary"), f"{path}/places-1")
    none = F.lit(None).cast("long")
    found = [materialize(numbering.add_ids(words).select(
        "id", "lang", F.array("word").alias("words"), "n", F.array("n").alias("firsts"),
        F.array("n").alias("lasts"), none.alias("left"), none.alias("right")), f"{path}/phrases-1")]
    for length in range(2, longest + 1):
        pairs = materialize(
            sequence.mapInArrow(_count_pairs, "key long, left long, right long, n long")
            .groupBy("key").agg(F.max("left").alias("left"), F.max("right").alias("right"),
                                F.sum("n").alias("n")).where(F.col("n") >= least)
            .select("key", F.coalesce("left", F.shiftright("key", 31)).alias("left"),
                    F.coalesce("right", F.col("key").bitwiseAND((1 << 31) - 1)).alias("right"), "n"),
            f"{path}/pairs-{length}")
        numbering = Numbering(pairs)
        first = found[-1].select(F.col("id").alias("left"), "lang", "words", "firsts")
        last = found[-1].select(F.col("id").alias("right"), F.element_at("words", -1).alias("word"),
                                "lasts")
        found.append(materialize(
            numbering.add_ids(pairs).join(first, "left").join(last, "right").select(
                "id", "lang", F.array_append("words", F.col("word")).alias("words"), "n",
                F.array_append("firsts", F.col("n")).alias("firsts"),
                F.array_append("lasts", F.col("n")).alias("lasts"), "left", "right"),
            f"{path}/phrases-{length}"))
        if length < longest:
            sequence = materialize(sequence.mapInArrow(_renumber(docs, numbering), "ids binary"),
                                   f"{path}/places-{length}")
    return found, totals


def _renumber(docs: DataFrame, numbering: Numbering):
    """Turns neighbouring phrases into the ids of the next longer ones."""
    shared = docs.sparkSession.sparkContext.broadcast(numbering)

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in _neighbours(batches):
            both = (left >= 0) & (right >= 0)
            ids = np.full(len(left), -1, np.int64)
            ids[both] = shared.value.ids(_pair_keys(left[both], right[both]))
            row = _sequence(ids)
            if row:
                yield row

    return renumber


def collocations(docs: DataFrame, path: str, least: int = 100, longest: int = 5,
                 most: int = 2000) -> DataFrame:
    """The strongest phrases of each language of ``docs`` (lang, text).

    A phrase is 2 to ``longest`` words in a row within a piece of text with at
    least ``least`` occurrences ``a``. Of all ways to cut it in two, the weakest
    counts: its score is 1000 a n / (l r), rounded down, where l and r are the
    occurrences of the parts and n those of all words of the language. Equal
    scores go to the shortest first part. Phrases that occur only inside a longer
    one are left out. A null lang is ``und``; null texts are empty.

    Returns the first ``most`` phrases of each language by score, a and phrase:
    lang, rank, phrase, a, l, r, n and score. Intermediate tables are kept in the
    new folder ``path``.
    """
    found, totals = frequent_phrases(
        docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), path, least, longest)
    phrases = None
    for shorter, longer in zip(found[1:], [*found[2:], None]):
        if longer is not None:  # phrases with a longer one that is as frequent
            counts = shorter.select("id", F.col("n").alias("own"))
            covered = [longer.select(F.col(side).alias("id"), "n").groupBy("id")
                       .agg(F.max("n").alias("n")).join(counts, "id").where("n >= own").select("id")
                       for side in ("left", "right")]
            shorter = shorter.join(covered[0].union(covered[1]), "id", "left_anti")
        phrases = shorter if phrases is None else phrases.unionByName(shorter)

    # Products may pass 64 bits.
    cuts = F.expr("""array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
        'score', (cast(n * 1000 as decimal(20)) * cast(total as decimal(18)))
                 div (cast(firsts[k - 1] as decimal(19)) * cast(lasts[size(words) - k - 1] as decimal(18))),
        'k', k, 'l', firsts[k - 1], 'r', lasts[size(words) - k - 1])))""")
    scored = phrases.join(F.broadcast(totals), "lang").select(  # one row for each language
        "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), cuts.alias("cut"),
        F.col("total").alias("n")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First within parts of a language, so that no task sorts all of its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = scored.withColumn("place", F.row_number().over(
        Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= most)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return first.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
