"""How the tokens of two tokenizers line up on the same texts.

Both tokenizers cut a text's bytes, so their tokens can be compared by where
they end. Ends that both share split a text into groups: the shortest runs of
tokens of one that cover the same bytes as a run of the other. Inside a group,
tokens are linked when their bytes overlap.

The shared ends are found by galloping: each end of the tokenizer with fewer
tokens is looked up among the other's ends, in steps that double until they pass
it and then halve. The differences between the places found are the ranges of
tokens that each token overlaps.

Neither tokenizer joins the end of a word with the space behind it. So texts are
cut there, and each distinct piece is aligned once, however often it occurs.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.text_encoder import byte_letters, portions, ragged_take
from tessera.operators.common import materialize

COMMON_PAIRS = 1 << 20   # id pairs whose counts every task holds: 16 MB
NO_PIECE = -1
_KEPT_PIECES = 200_000   # aligned pieces that a worker remembers: about 100 MB
_PIECES_A_TEXT = 200     # new pieces that are encoded together
_CHARACTERS_AT_ONCE = 2_000_000

_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, token_groups string, "
            "pairs array<long>, links array<int>")


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many of the rising ``ends`` are below each of ``wanted``.

    The search for each begins at ``start``, which must not lie past the result;
    the last of ``ends`` is at least as large as any wanted.
    """
    low, high, step = start.copy(), start.copy(), 1
    going = np.flatnonzero(ends[high] < wanted)
    while len(going):
        low[going] = high[going] + 1
        high[going] = np.minimum(high[going] + step, len(ends) - 1)
        step *= 2
        going = going[ends[high[going]] < wanted[going]]
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        below = ends[middle] < wanted[going]
        low[going[below]] = middle[below] + 1
        high[going[~below]] = middle[~below]
        going = going[low[going] < high[going]]
    return low


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for.

    Unless told otherwise, what is empty or has white space at an edge is no
    piece: its text has spaces that do not end a word.
    """

    def __init__(self, pieces: list[str], edges: bool):
        self.pieces, self.edges = pieces, edges

    def __missing__(self, piece: str) -> int:
        if not self.edges and (not piece or piece[0].isspace() or piece[-1].isspace()):
            self[piece] = NO_PIECE
        else:
            self[piece] = len(self.pieces)
            self.pieces.append(piece)
        return self[piece]


@functools.lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner of a worker process, kept between its tasks."""
    return Aligner(a_path, b_path)


class Aligner:
    """Aligns a byte-level BPE tokenizer file (a) with a sentencepiece model (b)."""

    def __init__(self, a_path: str, b_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(byte_of[letter] for letter in token if letter in byte_of)
        self.b_bytes = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            one_byte = _BYTE_PIECE.fullmatch(piece)
            self.b_bytes.append(bytes.fromhex(one_byte[1]) if one_byte
                                else piece.replace("▁", " ").encode())
        self.sizes = [np.array(list(map(len, found))) for found in (self.a_bytes, self.b_bytes)]
        self.pairs = len(self.a_bytes) * len(self.b_bytes)
        # Every id with each mark that may follow it, as the groups are written out.
        self.shown = [f"{i}{mark}" for i in range(max(map(len, self.sizes))) for mark in ",|;"]
        self.shown_sizes = np.array(list(map(len, self.shown)))
        self._forget()

    def _forget(self) -> None:
        self.pieces: list[str] = []
        self.numbers = _Numbers(self.pieces, edges=False)
        self.with_edges = _Numbers(self.pieces, edges=True)
        self.groups: list[str] = []                 # the groups of each piece, written out
        self.facts = np.empty((5, 0), np.int64)     # valid, then n_a, n_b, n_groups, n_links
        self.linked = np.empty(0, np.int64)         # the id pairs of all links, piece by piece

    def _tokens(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """The ids of each text, or None where they do not make up its bytes."""
        spaced = [" " + text for text in texts]
        a = self.a.encode_batch_fast(spaced, add_special_tokens=False)
        b = self.b.encode(texts, num_threads=1)
        found: list[tuple[list[int], list[int]] | None] = []
        for text, encoded, b_ids in zip(spaced, a, b):
            a_ids, data = encoded.ids, text.encode()
            same = (b"".join(map(self.a_bytes.__getitem__, a_ids)) == data
                    and b"".join(map(self.b_bytes.__getitem__, b_ids)) == data)
            found.append((a_ids, b_ids) if same else None)
        return found

    def _encode(self, pieces: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """The ids of all pieces on end, for both tokenizers, and which pieces count.

        Many pieces are encoded as one text; only if that fails, one by one.
        """
        texts: list[list[str]] = []
        edge = True
        for piece in pieces:
            before, edge = edge, piece[0].isspace() or piece[-1].isspace()
            if before or edge or len(texts[-1]) == _PIECES_A_TEXT:
                texts.append([])
            texts[-1].append(piece)
        ids, valid = ([], []), []
        for text, found in zip(texts, self._tokens([" ".join(text) for text in texts])):
            alone = [found] if found else self._tokens(text) if len(text) > 1 else [None]
            for one in alone:
                for all_ids, own in zip(ids, one or ((), ())):
                    all_ids.extend(own)
            valid += [True] * len(text) if found else [one is not None for one in alone]
        return [np.array(i, np.int64) for i in ids], np.array(valid, bool)

    def _learn(self) -> None:
        """Aligns the pieces that were numbered since the last call."""
        pieces = self.pieces[len(self.groups):]
        if not pieces:
            return
        ids, valid = self._encode(pieces)
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)]
        piece_ends = np.cumsum(valid * np.array([len(piece.encode()) + 1 for piece in pieces]))
        stops = [np.searchsorted(found, piece_ends, side="right") for found in ends]
        counts = [np.diff(stop, prepend=0) for stop in stops]

        few, many = (0, 1) if len(ids[0]) <= len(ids[1]) else (1, 0)
        rank = gallop(ends[few], ends[many], np.repeat(stops[many] - counts[many], counts[few]))
        shared = [np.zeros(len(i), bool) for i in ids]
        shared[few] = ends[many][rank] == ends[few]
        shared[many][rank[shared[few]]] = True
        first = np.concatenate([[0], rank + shared[few]])[:-1]
        overlaps = rank - first + 1
        pairs = [ids[0], ids[1]]
        pairs[few] = np.repeat(ids[few], overlaps)
        pairs[many] = ragged_take(ids[many], first, overlaps)
        self.linked = np.concatenate([self.linked, pairs[0] * len(self.b_bytes) + pairs[1]])

        # A group is written as its a ids, then its b ids, each with a mark behind it.
        group_ends = [np.concatenate([[0], np.flatnonzero(last) + 1]) for last in shared]
        group = [np.cumsum(last) - last for last in shared]
        written = np.empty(sum(map(len, ids)), np.int64)
        written[np.arange(len(ids[0])) + group_ends[1][group[0]]] = ids[0] * 3 + shared[0]
        written[np.arange(len(ids[1])) + group_ends[0][group[1] + 1]] = ids[1] * 3 + 2 * shared[1]
        text = "".join(map(self.shown.__getitem__, written.tolist()))
        text_ends = np.concatenate([[0], np.cumsum(self.shown_sizes[written])])
        at = 0
        for end in text_ends[stops[0] + stops[1]].tolist():
            self.groups.append(text[at:max(at, end - 1)])
            at = end

        sums = [np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], stops[few]])]
                for x in (shared[few], overlaps)]
        self.facts = np.hstack([self.facts, [valid, *counts, *map(np.diff, sums)]])

    def align(self, texts: list[str | None]) -> dict[str, object]:
        """Columns of :func:`align_tokenizers` for some texts, with each text's
        distinct id ``pairs`` and how many ``links`` each of them has."""
        if len(self.pieces) > _KEPT_PIECES:
            self._forget()
        found = []
        for text in texts:
            numbers = list(map(self.numbers.__getitem__, text.split(" "))) if text else []
            if NO_PIECE in numbers:
                numbers = list(map(self.with_edges.__getitem__, _WORD_GAP.split(text)))
            found.append(numbers)
        self._learn()
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        pieces = np.fromiter(itertools.chain.from_iterable(found), np.int64, int(lengths.sum()))
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        totals = np.stack([np.diff(np.concatenate([[0], np.cumsum(fact[pieces])])[bounds])
                           for fact in self.facts])
        whole = totals[0] == lengths
        totals *= whole
        groups = [";".join(map(self.groups.__getitem__, numbers)) if ok else ""
                  for numbers, ok in zip(found, whole.tolist())]
        del found

        pieces = pieces[np.repeat(whole, lengths)]
        counts = self.facts[4]
        linked = ragged_take(self.linked, (np.cumsum(counts) - counts)[pieces], counts[pieces])
        linked += np.repeat(np.arange(len(texts)) * self.pairs, totals[4])
        linked.sort()
        starts = np.flatnonzero(np.diff(linked, prepend=-1))
        pairs, links = linked[starts], np.diff(starts, append=len(linked))
        offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * self.pairs).astype(np.int32)
        return {"n_a": totals[1], "n_b": totals[2], "n_groups": totals[3], "n_links": totals[4],
                "token_groups": groups,
                "pairs": pa.ListArray.from_arrays(offsets, pairs % self.pairs),
                "links": pa.ListArray.from_arrays(offsets, links.astype(np.int32))}


def _documents_per_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, counts = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])


def _score_links(counts: DataFrame, a_size: int, b_size: int):
    """A function of (pairs, links) that sums up the counts of the most common pairs.

    It also tells how many links have their first id's highest count, and gives
    back the pairs it has no count for, with their links.
    """
    common = counts.orderBy(F.desc("n"), "pair").limit(COMMON_PAIRS).toArrow().sort_by("pair")
    best = np.zeros(a_size, np.int64)  # one number for each id of the first vocabulary
    highest = counts.groupBy(F.expr(f"pair div {b_size}L").alias("a")).agg(
        F.max("n").alias("n")).toArrow()
    best[highest["a"].to_numpy()] = highest["n"].to_numpy()
    shared = counts.sparkSession.sparkContext.broadcast(
        (common["pair"].to_numpy(), common["n"].to_numpy(), best))

    @arrow_udf("n_best long, count_sum long, others array<struct<pair: long, links: int>>")
    def score(pairs: pa.Array, links: pa.Array) -> pa.Array:
        known, known_n, best = shared.value
        bounds = pairs.offsets.to_numpy()
        pair, times = pairs.flatten().to_numpy(), links.flatten().to_numpy().astype(np.int64)
        bounds = bounds - bounds[0]
        at = np.minimum(np.searchsorted(known, pair), max(0, len(known) - 1))
        found = known[at] == pair if len(known) else np.zeros(0, bool)
        n = np.where(found, known_n[at], 0) if len(known) else np.zeros(0, np.int64)

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

        rest = pa.StructArray.from_arrays([pa.array(pair[~found]),
                                           pa.array(times[~found].astype(np.int32))],
                                          names=["pair", "links"])
        ends = np.concatenate([[0], np.cumsum(~found)])[bounds].astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(by_text(times * (found & (n == best[pair // b_size])))),
             pa.array(by_text(times * n)), pa.ListArray.from_arrays(ends, rest)],
            names=["n_best", "count_sum", "others"])

    return score


def align_tokenizers(docs: DataFrame, path: str, a_path: str, b_path: str) -> DataFrame:
    """Aligns the tokens of two tokenizers on ``docs`` (doc_id, text).

    ``a_path`` is a byte-level BPE file, which reads each text with a space in
    front; ``b_path`` is a sentencepiece model, which adds that space itself.
    Special tokens' strings are plain text. Null and empty texts, and texts that
    one of the tokenizers does not reproduce byte for byte, have no tokens.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, token_groups (the ids
    of each group, written ``a1,a2|b1;a3|b2``), and two measures of how usual the
    links are, where the count of an id pair is the number of documents that hold
    it linked: count_sum, over all links, and n_best, the links whose count no
    other link of the same first id exceeds. The new folder ``path`` keeps the
    aligned documents and the counts.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(a_path, b_path)
        for batch in batches:
            for part in portions(batch, 1, _CHARACTERS_AT_ONCE):
                columns = {"doc_id": part.column(0), **both.align(part.column(1).to_pylist())}
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED)
    rows.withColumn("row", F.monotonically_increasing_id()).write.option(
        "compression", "zstd").parquet(f"{path}/aligned")
    stored = docs.sparkSession.read.parquet(f"{path}/aligned")
    counts = materialize(stored.select("pairs").mapInArrow(_documents_per_pair, "pair long, n long")
                         .groupBy("pair").agg(F.sum("n").alias("n")), f"{path}/pairs")

    both = aligner(a_path, b_path)
    a_size, b_size = len(both.a_bytes), len(both.b_bytes)
    score = _score_links(counts, a_size, b_size)
    scored = stored.withColumn("found", score("pairs", "links"))
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "token_groups"]
    if counts.count() <= COMMON_PAIRS:
        return scored.select(*kept, "found.n_best", "found.count_sum")

    # Links of rarer pairs are joined with their counts.
    first = F.expr(f"pair div {b_size}L")
    best = counts.groupBy(first.alias("a")).agg(F.max("n").alias("best"))
    rare = (scored.select("row", F.explode("found.others").alias("other"))
            .select("row", "other.pair", "other.links").join(counts, "pair")
            .join(F.broadcast(best), first == F.col("a"))  # at most the first vocabulary
            .groupBy("row").agg(
                F.sum(F.when(F.col("n") == F.col("best"), F.col("links")).otherwise(0)).alias("b"),
                F.sum(F.col("n") * F.col("links")).alias("s")))
    none = F.lit(0).cast("long")
    return scored.join(rare, "row", "left").select(
        *kept, (F.col("found.n_best") + F.coalesce("b", none)).alias("n_best"),
        (F.col("found.count_sum") + F.coalesce("s", none)).alias("count_sum"))
