"""Near-duplicate embeddings by product quantisation.

Vectors of length one lie in the inverted list of their nearest coarse
centroid, and what remains after the centroid is kept as one code per subspace.
A query looks into every list that a vector within reach could be in, sums
table entries for the codes to get approximate distances, and compares only
vectors that may be close enough, exactly and in double precision. Both bounds
follow from the triangle inequality, so no link is lost to the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, local_roots
from tessera.operators.common import materialize

SAMPLE_VECTORS = 20_000   # about the most vectors that centroids and codes are fitted on
SUBSPACES, CODES = 8, 256
BLOCK_MEMBERS = 4096      # longer lists are searched in blocks of about this size
_QUERIES_AT_ONCE = 128


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _centres(points: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Lloyd's k-means from evenly spaced points."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(steps):
        near = _nearest(points, centres)
        sizes = np.bincount(near, minlength=len(centres))
        for column in range(points.shape[1]):
            sums = np.bincount(near, points[:, column], len(centres))
            centres[sizes > 0, column] = sums[sizes > 0] / sizes[sizes > 0]
    return centres


class VectorIndex:
    """Coarse centroids and residual codes for unit vectors of up to ``width`` numbers."""

    def __init__(self, sample: list[np.ndarray], width: int, lists: int, cosine: float):
        self.width = -(-width // SUBSPACES) * SUBSPACES
        self.reach = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
        points = self.units(sample)
        self.coarse = _centres(points, lists)
        rest = points - self.coarse[_nearest(points, self.coarse)]
        self.codes = [_centres(part, CODES) for part in np.split(rest, SUBSPACES, axis=1)]

    def units(self, vectors: list[np.ndarray]) -> np.ndarray:
        """Vectors at length one, with zeros after their last number."""
        out = np.zeros((len(vectors), self.width))
        for i, vector in enumerate(vectors):
            vector = np.asarray(vector, np.float64)
            vector = vector / np.abs(vector).max()
            out[i, :len(vector)] = vector / np.sqrt((vector ** 2).sum())
        return out

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's list, its codes, and how far the codes are off."""
        home = _nearest(units, self.coarse)
        parts = np.split(units - self.coarse[home], SUBSPACES, axis=1)
        codes = np.stack([_nearest(part, book) for part, book in zip(parts, self.codes)], axis=1)
        off = sum(((part - book[code]) ** 2).sum(axis=1)
                  for part, book, code in zip(parts, self.codes, codes.T))
        return home, codes.astype(np.uint8), np.sqrt(off)

    def probes(self, units: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, list) for every list that may hold a vector within reach: those
        whose border with the query's own list is no farther than that.

        Of two lists only one's vectors look into the other, which finds every
        pair between them. The parity of their numbers decides, so that each
        list is looked into by about half its neighbours.
        """
        far = (self.coarse ** 2).sum(axis=1) - 2 * units @ self.coarse.T
        beyond = far - far[np.arange(len(units)), home][:, None]
        gap = np.sqrt(((self.coarse[home][:, None] - self.coarse[None]) ** 2).sum(axis=2))
        place, home = np.arange(len(self.coarse)), home[:, None]
        looks = ((home + place) % 2 == (home < place)) | (home == place)
        return np.nonzero(looks & (beyond <= 2 * gap * self.reach + 1e-9))

    def candidates(self, queries: np.ndarray, place: int, codes: np.ndarray,
                   off: np.ndarray) -> np.ndarray:
        """Which members of a list may be within reach of each query."""
        parts = np.split(queries - self.coarse[place], SUBSPACES, axis=1)
        total = np.zeros((len(codes), len(queries)))
        for part, book, code in zip(parts, self.codes, codes.T):
            # one row per code, so that a member's lookup copies a whole row
            table = (book ** 2).sum(axis=1)[:, None] - 2 * book @ part.T + (part ** 2).sum(axis=1)
            total += table[code]
        return (total <= ((self.reach + off) ** 2 + 1e-12)[:, None]).T


def _search(index: VectorIndex, place: int, members: dict, queries: dict,
            cosine: float) -> pa.RecordBatch:
    """Counts the links between queries and the members of a list's block, and
    keeps as many links as it takes to connect what is linked.

    Vectors of the list itself are queries too, so their links count once from
    either end; links to queries from other lists count for both ends here.
    """
    ids = np.concatenate([members["id"], queries["id"]])
    distinct, item = np.unique(ids, return_inverse=True)
    member_item, query_item = item[:len(members["id"])], item[len(members["id"]):]
    root, linked = np.arange(len(distinct)), np.zeros(len(distinct), np.int64)
    guest_copies = np.where(queries["home"] == place, 0, queries["copies"])
    for at in range(0, len(query_item), _QUERIES_AT_ONCE):
        part = slice(at, at + _QUERIES_AT_ONCE)
        near = index.candidates(queries["unit"][part], place, members["code"], members["off"])
        near &= query_item[part][:, None] != member_item[None]
        query, member = np.nonzero(near)
        if len(query) > near.size // 16:
            exact = (queries["unit"][part] @ members["unit"].T)[query, member]
        else:
            exact = (queries["unit"][part][query] * members["unit"][member]).sum(axis=1)
        query, member = query[exact >= cosine], member[exact >= cosine]
        if len(query):
            for item, copies in ((query_item[part][query], members["copies"][member]),
                                 (member_item[member], guest_copies[part][query])):
                linked += np.bincount(item, copies, len(linked)).astype(np.int64)
            root = local_roots(len(root),
                               np.concatenate([query_item[part][query], np.arange(len(root))]),
                               np.concatenate([member_item[member], root]))
    tied = np.flatnonzero(root != np.arange(len(root)))
    found = np.flatnonzero(linked)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([distinct[tied], distinct[found]])),
         pa.array(np.concatenate([distinct[root[tied]], np.zeros(len(found), np.int64)])),
         pa.array(np.concatenate([np.zeros(len(tied), np.int64), linked[found]]))],
        names=["a", "b", "links"])


def near_duplicate_vectors(vectors: DataFrame, path: str, cosine: float = 0.98) -> DataFrame:
    """Links ``vectors`` (vec_id, embedding, label) of one label by cosine.

    Two vectors are linked when both have the same non-null label, the same
    length and a cosine of at least ``cosine``. Vectors that are null, empty or
    zero, or hold null or non-finite numbers, link with nothing. ``path`` is a new
    folder for intermediate tables.

    Returns one row per input row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id that links reach) and kept (whether that
    is the row's own).
    """
    spark = vectors.sparkSession
    usable = ("label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    rows = vectors.select("vec_id", "label", "embedding",
                          F.coalesce(F.expr(usable), F.lit(False)).alias("usable"))
    # Equal vectors are searched once; their number counts in the links.
    classes = materialize(
        rows.where("usable").groupBy("label", "embedding").agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()), f"{path}/distinct")
    count, width = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    drawn = F.pmod(F.xxhash64("embedding"), F.lit(1 << 20)) <= SAMPLE_VECTORS / count * (1 << 20)
    sample = classes.where(drawn).orderBy(F.xxhash64("embedding")).select("embedding").toArrow()
    if not sample.num_rows:
        sample = classes.limit(1).select("embedding").toArrow()
    lists = int(min(1024, max(1, (count // 64) ** 0.5 * 8)))
    index = spark.sparkContext.broadcast(
        VectorIndex(sample["embedding"].to_numpy(zero_copy_only=False), width, lists, cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = index.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                units = book.units(part.column(1).to_numpy(zero_copy_only=False))
                home, codes, off = book.encode(units)
                query, near = book.probes(units, home)
                begins = np.searchsorted(query, np.arange(len(units) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(home), pa.ListArray.from_arrays(begins, near),
                     part.column(2), part.column(3), pa.array([c.tobytes() for c in codes]),
                     pa.array(off), pa.array([u.tobytes() for u in units])],
                    names=["space", "home", "near", "id", "copies", "code", "off", "unit"])

    space = F.concat_ws(" ", F.col("label").cast("string"), F.size("embedding"))
    placed = materialize(
        classes.select(space.alias("space"), "embedding", "id", "copies").mapInArrow(
            place, "space string, home long, near array<long>, id long, copies long, "
                   "code binary, off double, unit binary"), f"{path}/placed")
    # Each vector is a member of its home list and a query to that and lists near it.
    visits = F.concat(F.array(F.struct(F.col("home").alias("list"), F.lit(False).alias("is_query"))),
                      F.transform("near", lambda place: F.struct(
                          place.alias("list"), F.lit(True).alias("is_query"))))
    entries = placed.withColumn("visit", F.explode(visits)).select(
        "space", "visit.*", "home", "id", "copies", "code", "off", "unit")
    blocks = (placed.groupBy("space", F.col("home").alias("list"))
              .agg(F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks")))
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = (entries.join(blocks, ["space", "list"])
             .withColumn("block", F.explode(F.when(F.col("is_query"), all_blocks).otherwise(
                 F.array(F.pmod(F.xxhash64("id"), "blocks"))))).drop("blocks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members = None, []

        def gathered(parts: list[pa.RecordBatch]) -> dict:
            table = pa.Table.from_batches(parts)
            return {**{name: table[name].to_numpy() for name in ("id", "home", "copies", "off")},
                    "code": np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8
                                          ).reshape(-1, SUBSPACES),
                    "unit": np.frombuffer(b"".join(table["unit"].to_pylist())
                                          ).reshape(table.num_rows, -1)}

        for batch in batches:
            keys = list(zip(*(batch[name].to_pylist()
                              for name in ("space", "list", "block", "is_query"))))
            bounds = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
            for start, stop in zip(bounds, bounds[1:]):
                part = batch.slice(start, stop - start)
                if keys[start][:3] != key:  # members come first in a block
                    key, members = keys[start][:3], []
                if keys[start][3]:
                    if not members:  # this block of the list got no members
                        continue
                    members = members if isinstance(members, dict) else gathered(members)
                    yield _search(index.value, key[1], members, gathered([part]), cosine)
                else:
                    members.append(part)

    found = materialize(
        dealt.repartition("space", "list", "block")
        .sortWithinPartitions("space", "list", "block", "is_query")
        .mapInArrow(search, "a long, b long, links long"), f"{path}/links")
    groups = connected_components(found.where("links = 0").select("a", "b"), f"{path}/components")
    links = found.where("links > 0").groupBy("a").agg(F.sum("links").alias("links"))
    named = (classes.join(groups, classes.id == groups.node, "left")
             .join(links, classes.id == links.a, "left")
             .withColumn("group", F.coalesce("component", "id")))
    firsts = named.groupBy("group").agg(F.min("first_id").alias("group_id"))
    named = named.join(firsts, "group").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of_embedding"), "group_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.when(F.col("usable"), F.col("group_id")).otherwise(F.col("vec_id"))
    return (rows.join(named, F.col("usable") & (F.col("label") == F.col("of_label"))
                      & (F.col("embedding") == F.col("of_embedding")), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")))
