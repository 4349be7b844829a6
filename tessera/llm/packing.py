"""Packing documents into training sequences with a steady mix of sources.

Each source is a queue of documents. A sequence gives every queue its quantum,
the sequence length times the queue's share of all tokens, and what a queue
could not spend in whole tokens stays to its credit (its deficit) for the next
sequence. A source whose quantum is below a slice would be cut into crumbs:
such sources take turns, those of like size in one queue, and a queue whose
quantum is still below a slice saves its credit until it is worth one. The
credit after any number of sequences follows from that number alone, so every
task cuts its own documents without waiting for others, and the deficits carry
over between partitions as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text_encoder import ragged_take, text_encoder

SEQUENCE_TOKENS = 4096
SLICES = 64  # of a sequence; none is cut finer than that on purpose
_TURNS = 16  # queues for sources below a slice, each for sizes within a factor of 4

_PACKED = ("doc_id long, source string, start long, length long, doc_tokens long, "
           "sequence_id long, offset long, ids binary")


def slice_tokens(sequence_tokens: int) -> int:
    return max(2, sequence_tokens // SLICES)


class Quanta:
    """How many tokens each queue has spent after any number of sequences."""

    def __init__(self, totals: list[int], sequence_tokens: int):
        self.total, self.size = sum(totals), sequence_tokens
        self.slice = slice_tokens(sequence_tokens)
        self.exact = np.int64 if self.total.bit_length() < 31 else object
        self.totals = np.array(totals, self.exact)
        self.sequences = -(-self.total // sequence_tokens)
        self.saves = self.totals * self.size < self.slice * self.total
        steady = np.where(self.saves, 0, self.totals)
        self.steady_before = np.concatenate([[0], np.cumsum(steady)]).astype(self.exact)

    def before(self, sequences: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Tokens that all queues before each given one spend in its first ``n`` sequences.

        Saving queues spend whole slices, each as soon as its first token is
        due. The others share what is left; as the tokens before a queue are
        rounded, not its own, each stays within a token of its credit and the
        sequences are full.
        """
        steady = np.minimum(sequences.astype(self.exact) * self.size, self.total)
        filled, saved = steady, 0
        for queue in np.flatnonzero(self.saves & (self.totals > 0)):
            total = int(self.totals[queue])
            slices = -(-filled * total // (self.total * self.slice))
            spent = np.minimum(slices * self.slice, total)
            steady = steady - spent
            saved = saved + np.where(queues > queue, spent, 0)
        return (steady * self.steady_before[queues] // self.steady_before[-1] + saved
                ).astype(np.int64)

    def spent(self, sequences: np.ndarray) -> np.ndarray:
        """Tokens of each queue in the first ``n`` sequences, for each ``n``."""
        queues = np.arange(len(self.totals) + 1)
        n, queue = np.repeat(sequences, len(queues)), np.tile(queues, len(sequences))
        return np.diff(self.before(n, queue).reshape(len(sequences), -1), axis=1)


def encode_documents(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Writes the ids of ``docs`` (doc_id, text, source) to ``path`` and reads them.

    Returns part (the writing task), source, at (tokens of the source before
    the document in that part), doc_id, n and ids (little-endian, 2 bytes an id
    where the vocabulary allows, else 4).
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        width = "<u2" if max(encoder.size, end_id + 1) <= 1 << 16 else "<u4"
        part, reached = TaskContext.get().partitionId(), {}
        for batch in batches:
            for begin in range(0, batch.num_rows, 2500):
                rows = batch.slice(begin, 2500)
                values, offsets = encoder.encode(rows.column(1))
                ids = np.insert(values, offsets[1:], end_id).astype(width)
                ends = offsets[1:] + np.arange(1, len(offsets))
                counts = np.diff(ends, prepend=0)
                at = []
                for source, n in zip(rows.column(2).to_pylist(), counts.tolist()):
                    at.append(reached.get(source, 0))
                    reached[source] = at[-1] + n
                size = ids.dtype.itemsize
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(counts),
                    [None, pa.py_buffer(np.concatenate([[0], ends]) * size), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), part, np.int32)), rows.column(2),
                     pa.array(at, pa.int64()), rows.column(0), pa.array(counts),
                     binary.cast(pa.binary())],
                    names=["part", "source", "at", "doc_id", "n", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", "source")
    rows.mapInArrow(encode, "part int, source string, at long, doc_id long, n long, ids binary"
                    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pack_documents(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs all documents into sequences of ``sequence_tokens`` tokens.

    ``docs`` has doc_id, text and source; a null text is empty, a null source
    is a source of its own, rows with equal doc_ids stay separate documents.
    The encoded documents are kept in the new folder ``path``.

    Returns one row per piece of a document: doc_id, source, start (its tokens
    before the piece), length, doc_tokens, sequence_id, offset (its place in
    the sequence) and ids (little-endian unsigned 32-bit integers). Every
    sequence is full except the last. The sources' tokens are in proportion to
    their totals: up to a few tokens in each sequence for sources worth a slice
    (a 64th) of it, up to a few slices over any run of sequences for the others.
    """
    stored = encode_documents(docs, path, tokenizer_path, end_id)
    parts = stored.groupBy("part", "source").agg(F.sum("n").alias("n"))
    sources = parts.groupBy("source").agg(F.sum("n").alias("source_n"))
    total = sources.agg(F.sum("source_n")).first()[0] or 0
    least = slice_tokens(sequence_tokens)
    # at most SLICES rows
    large = [(row.source, row.source_n) for row in
             sources.where(F.col("source_n") * sequence_tokens >= least * total)
             .orderBy(F.desc("source_n"), "source").collect()]
    # Short sequences have room for fewer saving queues.
    turns = max(1, min(_TURNS, sequence_tokens // (4 * least)))
    below = F.lit(least * total / sequence_tokens) / F.greatest("source_n", F.lit(least))
    queue = F.least(F.greatest(F.floor(F.log2(below) / 2), F.lit(0)), F.lit(turns - 1)) + len(large)
    for number, (source, _) in enumerate(large):
        queue = F.when(F.col("source").eqNullSafe(F.lit(source)), number).otherwise(queue)
    sources = sources.withColumn("queue", queue.cast("int")).withColumn(
        "slot", F.pmod(F.xxhash64("source"), F.lit(1024)))

    # Where a source's turn begins in its queue's round: first over slots of
    # sources, then over the sources of one slot.
    slots = sources.groupBy("queue", "slot").agg(F.sum("source_n").alias("slot_n"),
                                                 F.min("source_n").alias("least_n"))
    rows = slots.groupBy("queue").agg(F.sum("slot_n").alias("n"), F.min("least_n").alias("least_n"))
    totals, rounds = [0] * (len(large) + turns), [1] * (len(large) + turns)
    for row in rows.collect():  # a round gives the smallest source a slice
        totals[row.queue] = row.n
        rounds[row.queue] = row.n if row.n == row.least_n else min(
            row.n, -(-least * row.n // row.least_n))
    slots = slots.withColumn("slots_before", F.sum("slot_n").over(
        Window.partitionBy("queue").orderBy("slot")) - F.col("slot_n")).drop("slot_n", "least_n")
    inside = F.sum("source_n").over(
        Window.partitionBy("queue", "slot").orderBy("source")) - F.col("source_n")
    turn = (sources.withColumn("inside", inside).join(slots, ["queue", "slot"])
            .select(F.col("source").alias("of_source"), "queue", "source_n",
                    (F.col("slots_before") + F.col("inside")).alias("turn")))
    begin = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    begins = (parts.withColumn("begin", begin)
              .join(turn, F.col("source").eqNullSafe(F.col("of_source")))
              .select(F.col("part").alias("in_part"), "of_source", "queue", "turn", "source_n",
                      "begin"))
    placed = (stored.join(begins, (F.col("part") == F.col("in_part"))
                          & F.col("source").eqNullSafe(F.col("of_source")))
              .select("queue", (F.col("begin") + F.col("at")).alias("at"),
                      "doc_id", "source", "n", "ids", "turn", "source_n"))
    quanta = Quanta(totals, sequence_tokens)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2500):
                yield _cut(batch.slice(begin, 2500), quanta, np.array(rounds, quanta.exact))

    return placed.mapInArrow(cut, _PACKED)


def _split(at: np.ndarray, length: np.ndarray, first: np.ndarray, last: np.ndarray,
           edge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
    """Cuts stretches of tokens at the edges of numbered portions.

    ``edge(i, k)`` is where portion k begins for stretch i; the portions
    ``first`` to ``last`` of a stretch cover it. Returns stretch, portion,
    begin and length of each part.
    """
    first = np.maximum(first, 0).astype(np.int64)
    counts = np.maximum(last.astype(np.int64) - first + 1, 1)
    stretch = np.repeat(np.arange(len(at)), counts)
    portion = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts - first, counts)
    begin = np.maximum(at[stretch], edge(stretch, portion))
    end = np.minimum((at + length)[stretch], edge(stretch, portion + 1))
    some = end > begin
    return stretch[some], portion[some], begin[some], (end - begin)[some]


def _places(queues: np.ndarray, at: np.ndarray, n: np.ndarray, turn: np.ndarray,
            source_n: np.ndarray, quanta: Quanta, rounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, start, length, sequence and offset of each piece of the documents."""
    exact = quanta.exact
    totals, size = quanta.totals[queues], rounds[queues]

    # from the source to its queue, by rounds
    def before(doc: np.ndarray, k: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        reached = np.minimum(k.astype(exact) * size[doc], totals[doc])
        return (reached * tokens[doc].astype(exact) // totals[doc]).astype(np.int64)

    def own(doc: np.ndarray, k: np.ndarray) -> np.ndarray:
        return before(doc, k, turn + source_n) - before(doc, k, turn)

    per_round = source_n * size
    doc, k, begin, length = _split(at, n, at * totals // per_round - 2,
                                   (at + n) * totals // per_round + 2, own)
    start = begin - at[doc]
    place = (np.minimum(k.astype(exact) * size[doc], totals[doc]).astype(np.int64)
             + before(doc, k + 1, turn) - before(doc, k, turn) + begin - own(doc, k))

    # saving queues by slices, as each slice lies in one sequence
    unit = np.where(quanta.saves[queues[doc]], quanta.slice, quanta.total)
    piece, k, begin, length = _split(place, length, place // unit, (place + length - 1) // unit,
                                     lambda i, k: k * unit[i])
    doc, start = doc[piece], start[piece] + begin - place[piece]

    # from the queue to the sequences
    queue, place = queues[doc], begin
    due = np.where(quanta.saves[queue], k * quanta.slice, place).astype(exact)
    until = np.where(quanta.saves[queue], due, place + length).astype(exact)
    per_sequence = quanta.totals[queue] * quanta.size

    def spent(i: np.ndarray, k: np.ndarray) -> np.ndarray:
        return quanta.before(k, queue[i] + 1) - quanta.before(k, queue[i])

    piece, sequence, begin, length = _split(
        place, length, due * quanta.total // per_sequence - 2,
        until * quanta.total // per_sequence + 2, spent)
    doc, start = doc[piece], start[piece] + begin - place[piece]
    # the slices of the queues before come first in the sequence
    offset = (quanta.before(sequence + 1, queue[piece]) - quanta.before(sequence, queue[piece])
              + begin - spent(piece, sequence))

    # what was cut but still lies together is one piece
    new = np.ones(len(doc), bool)
    new[1:] = ((doc[1:] != doc[:-1]) | (sequence[1:] != sequence[:-1])
               | (offset[1:] != (offset + length)[:-1]))
    heads = np.flatnonzero(new)
    return (doc[heads], start[heads], np.add.reduceat(length, heads), sequence[heads],
            offset[heads])


def _cut(rows: pa.RecordBatch, quanta: Quanta, rounds: np.ndarray) -> pa.RecordBatch:
    """Cuts documents where their source's share of a sequence ends."""
    queues, at, n, turn, source_n = (rows.column(i).to_numpy() for i in (0, 1, 4, 6, 7))
    doc, start, length, sequence, offset = _places(queues, at, n, turn, source_n, quanta, rounds)
    binary = rows.column(5)
    places = np.frombuffer(binary.buffers()[1], np.int32, len(binary) + 1, 4 * binary.offset)
    data = np.frombuffer(binary.buffers()[2], np.uint8)[places[0]:places[-1]]
    width = len(data) // int(n.sum())
    ids = data.view(f"<u{width}")
    pieces = ragged_take(ids, (places[doc] - places[0]) // width + start, length).astype("<u4")
    ends = np.concatenate([[0], np.cumsum(length)]) * 4
    ids = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(pieces)])
    taken = pa.array(doc)
    return pa.RecordBatch.from_arrays(
        [rows.column(2).take(taken), rows.column(3).take(taken), pa.array(start), pa.array(length),
         pa.array(n[doc]), pa.array(sequence), pa.array(offset), ids.cast(pa.binary())],
        names=["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
