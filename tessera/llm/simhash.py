"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through the number of set bits in each two-bit
segment. The Manhattan distance of two such count vectors never exceeds the
number of differing bits, so fingerprints that differ in few bits lie in the
same or neighbouring grid cells. The vector is cut into bands, one more than
half the allowed bits: one band at least is then off by one or less. Each
fingerprint visits its own cell and those one step up in every band, and the
fingerprints that meet in a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tessera.llm.components import connected_components, local_roots
from tessera.operators.common import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
_LOW_BITS = np.uint64(0x5555555555555555)
_ROWS_AT_ONCE = 200_000


def _fingerprint(text: bytes | None, shingle_words: int) -> int:
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    stops = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashes = np.array([xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts, stops)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text as a long.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set when over half the shingles' XXH64 values (seed 42), repeats
    included, have it. Fewer words than a shingle's make one shingle; a text
    without words, or null, has fingerprint zero.
    """
    @arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.view(pa.binary()) if batch.type == pa.string() else batch.cast(pa.large_binary())
            yield pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


def _cells(fingerprints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The grid cells that fingerprints visit, and the visitors' positions."""
    high, low = fingerprints >> np.uint64(1) & _LOW_BITS, fingerprints & _LOW_BITS
    counts = high ^ low | (high & low) << np.uint64(1)  # two bits hold each segment's 0, 1 or 2
    everyone = np.arange(len(fingerprints))
    for band in np.array_split(np.arange(32), max_bits // 2 + 1):
        mask = np.uint64(sum(3 << 2 * int(i) for i in band))
        own = counts & mask
        yield own, everyone
        if max_bits:
            for i in band:
                below_top = np.flatnonzero(own >> np.uint64(2 * i) & np.uint64(3) < 2)
                yield own[below_top] + np.uint64(1 << 2 * int(i)), below_top


def _linked(cells: np.ndarray, fingerprints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links that connect what is linked within cells; rows are sorted by cell.

    Row i is compared with row i + 1, i + 2 and so on while they share a cell.
    """
    distinct, item = np.unique(fingerprints, return_inverse=True)
    edges = np.flatnonzero(np.diff(cells)) + 1
    ends = np.append(edges, len(cells))[np.searchsorted(edges, np.arange(len(cells)), side="right")]
    left, right, held = [], [], 0
    root = np.arange(len(distinct))
    row, step = np.arange(len(cells)), 1
    while len(row := row[row + step < ends[row]]):
        near = np.bitwise_count(fingerprints[row] ^ fingerprints[row + step]) <= max_bits
        left.append(item[row[near]])
        right.append(item[row[near] + step])
        held += len(left[-1])
        if held > 2_000_000:  # only what they connect is kept
            root = local_roots(len(root), np.concatenate([*left, np.arange(len(root))]),
                               np.concatenate([*right, root]))
            left, right, held = [], [], 0
        step += 1
    root = local_roots(len(root), np.concatenate([*left, np.arange(len(root))]),
                       np.concatenate([*right, root]))
    tied = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays(
        [pa.array(distinct[tied].view(np.int64)), pa.array(distinct[root[tied]].view(np.int64))],
        names=["a", "b"])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct ``fingerprint`` values that connect all
    pairs within ``max_bits`` differing bits: every link is such a pair's or
    follows from several, and no task returns more links than fingerprints."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for cells, visitors in _cells(values, max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.view(np.int64)), pa.array(values[visitors].view(np.int64))],
                    names=["cell", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            last = np.searchsorted(cells, cells[-1]) if len(cells) else 0
            if last >= _ROWS_AT_ONCE:  # the last cell may go on in the next batch
                yield _linked(cells[:last], values[:last], max_bits)
                cells, values = cells[last:], values[last:]
        if len(cells):
            yield _linked(cells, values, max_bits)

    return (fingerprints.mapInArrow(visit, "cell long, fingerprint long")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, fingerprint: Column, path: str,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Groups ``docs``, which have a doc_id, by their ``fingerprint``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; a group is all that links reach. Returns ``document``
    (the input's columns), fingerprint, component_id (the group's smallest doc_id, null if
    it has none) and kept, which is true for one row of each group, also among
    repeated rows. ``path`` is a new folder for intermediate tables.
    """
    stored = materialize(
        docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"),
                    fingerprint.alias("fingerprint"), F.monotonically_increasing_id().alias("row")), f"{path}/rows")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    classes = materialize(stored.groupBy("fingerprint").agg(first.alias("first")),
                          f"{path}/fingerprints")
    groups = connected_components(
        fingerprint_links(classes.select("fingerprint"), max_bits), f"{path}/components")
    named = (classes.join(groups, classes.fingerprint == groups.node, "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")))
    firsts = named.groupBy("group").agg(F.min("first").alias("group_first"))
    named = named.join(firsts, "group").select(F.col("fingerprint").alias("key"), "group_first")
    return (stored.join(named, stored.fingerprint == named.key)
            .select("document", "fingerprint", F.col("group_first.id").alias("component_id"),
                    (F.col("row") == F.col("group_first.row")).alias("kept")))
