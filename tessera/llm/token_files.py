"""Corpora as files of token ids.

Documents are encoded in ascending ``doc_id`` order, each followed by an end
id, and the ids are cut into blocks that the range coder packs one by one. A
file is a Parquet file with one row per block, so it can lie in any store that
Spark writes to, and any block can be read without the others:

* ``shard``, ``block``: the file's number in corpus order and the block's in it
* ``start``: ids of the shard before the block
* ``first_doc``: how many documents of the shard begin before the block's first id,
  less one when a document runs on into the block
* ``doc_ids``, ``lengths``: the documents in the block and how many of its ids are theirs
* ``payload``: the coded ids, with their number and checksum in front
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.range_coder import decode_blocks, encode_blocks
from tessera.llm.text_encoder import text_encoder

BLOCK_IDS = 8192
_BLOCKS_AT_ONCE = 1024  # coded side by side: about 100 MB of models and ids

_BLOCK_SCHEMA = ("shard int, block long, start long, first_doc long, doc_ids array<long>, "
                 "lengths array<int>, payload binary")
_PIECE_SCHEMA = "shard int, doc long, doc_id long, at long, n long, crc long, ids binary"


def _rows(name_values: dict, schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    fields = [field.strip().split(" ") for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(name_values[name], kinds[kind]) for name, kind in fields],
        names=[name for name, _ in fields])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      block_ids: int = BLOCK_IDS) -> None:
    """Writes the ids of ``docs`` (doc_id, text) to the new folder ``path``.

    A null text is an empty document, which still has its end id. Rows that
    share a doc_id, null included, each stay a document; nulls come first.
    """
    tie = F.xxhash64("text")
    ordered = (docs.select("doc_id", "text")
               .repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        vocabulary = max(encoder.size, end_id + 1)
        shard = TaskContext.get().partitionId()
        ids, doc_ids, ends = [np.empty(0, np.uint32)], [], np.empty(0, np.int64)
        written = {"ids": 0, "docs": 0, "block": 0}

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal ids, doc_ids, ends
            held = np.concatenate(ids)
            while len(held) >= _BLOCKS_AT_ONCE * block_ids or last and len(held):
                blocks = [held[i:i + block_ids] for i in range(
                    0, min(len(held), _BLOCKS_AT_ONCE * block_ids), block_ids)]
                rows = {name: [] for name in
                        ("shard", "block", "start", "first_doc", "doc_ids", "lengths")}
                for i, block in enumerate(blocks):
                    begin = written["ids"]
                    end = begin + len(block)
                    # documents with ids in [begin, end)
                    first = int(np.searchsorted(ends, begin, side="right"))
                    stop = int(np.searchsorted(ends, end, side="left")) + 1
                    bounds = np.minimum(ends[first:stop], end)
                    rows["shard"].append(shard)
                    rows["block"].append(written["block"] + i)
                    rows["start"].append(begin)
                    rows["first_doc"].append(written["docs"] + first)
                    rows["doc_ids"].append(doc_ids[first:stop])
                    rows["lengths"].append(np.diff(bounds, prepend=begin))
                    written["ids"] = end
                written["block"] += len(blocks)
                yield _rows(rows | {"payload": encode_blocks(blocks, vocabulary)}, _BLOCK_SCHEMA)
                held = held[sum(map(len, blocks)):].copy()
                past = int(np.searchsorted(ends, written["ids"], side="right"))
                written["docs"] += past
                doc_ids, ends = doc_ids[past:], ends[past:]
            ids = [held]

        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 2500):
                part = batch.slice(at, 2500)
                values, offsets = encoder.encode(part.column(1))
                ids.append(np.insert(values, offsets[1:], end_id))
                ends = np.concatenate([ends, total + offsets[1:] + np.arange(1, len(offsets))])
                total = int(ends[-1])
                doc_ids += part.column(0).to_pylist()
                if total - written["ids"] >= _BLOCKS_AT_ONCE * block_ids:
                    yield from flush(last=False)
        yield from flush(last=True)

    ordered.mapInArrow(code, _BLOCK_SCHEMA).write.parquet(path)


def read_token_pieces(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The ids of every document, in one piece per block that it has ids in.

    Returns shard, doc (the document's number in the shard), doc_id, at (ids of
    the shard before the piece), n, crc (crc32 of the piece) and ids
    (little-endian unsigned 32-bit integers; null without ``with_ids``).
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCKS_AT_ONCE):
                rows = batch.slice(at, _BLOCKS_AT_ONCE).to_pylist()
                out = {name: [] for name in ("shard", "doc", "doc_id", "at", "n", "crc", "ids")}
                for row, ids in zip(rows, decode_blocks([row["payload"] for row in rows])):
                    data, begin = ids.astype("<u4").tobytes(), 0
                    for i, (doc_id, n) in enumerate(zip(row["doc_ids"], row["lengths"])):
                        piece = data[4 * begin:4 * (begin + n)]
                        out["shard"].append(row["shard"])
                        out["doc"].append(row["first_doc"] + i)
                        out["doc_id"].append(doc_id)
                        out["at"].append(row["start"] + begin)
                        out["n"].append(n)
                        out["crc"].append(zlib.crc32(piece))
                        out["ids"].append(piece if with_ids else None)
                        begin += n
                yield _rows(out, _PIECE_SCHEMA)

    return spark.read.parquet(path).mapInArrow(pieces, _PIECE_SCHEMA)


def joined_crc32(pieces: list[tuple[int, int]]) -> int:
    """The crc32 of data from the (crc32, bytes) of its consecutive pieces."""
    total = 0
    for crc, size in pieces:
        zeros = bytes(size)
        total = zlib.crc32(zeros, total) ^ zlib.crc32(zeros) ^ crc
    return total


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files in ``path``, from the ids themselves:
    doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids"))
    # one row per file
    before = shards.select(
        "shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    whole = (read_token_pieces(spark, path, with_ids=False)
             .groupBy("shard", "doc").agg(
                 F.first("doc_id").alias("doc_id"), F.min("at").alias("at"),
                 F.sum("n").alias("n_tokens"),
                 F.sort_array(F.collect_list(F.struct("at", "crc", "n"))).alias("pieces"))
             .join(before, "shard")
             .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "pieces"))

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pieces[0]["crc"] if len(pieces) == 1 else
                     joined_crc32([(piece["crc"], 4 * piece["n"]) for piece in pieces])
                     for pieces in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return whole.mapInArrow(join_pieces,
                            "doc_id long, start long, n_tokens long, ids_crc32 long")
