import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, local_roots
from tessera.llm.simhash import near_duplicates, simhash
from tessera.llm.vectors import near_duplicate_vectors


def groups(items, linked):
    """The smallest item reachable from each, by plain search."""
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in items:
        for b in items:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in items}


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_simhash_fingerprints(spark):
    texts = [None, "", " \n", "One", "one TWO", "É é\xa0x b c d", "a b c d e f g a b c d" * 9,
             "x " * 40_000, "tab\tand\x0bline\x0cbreaks here now"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = dict(rows.select("i", simhash("text").alias("f")).collect())
    assert found == {i: signed(plain_fingerprint(text)) for i, text in enumerate(texts)}


@pytest.mark.parametrize("max_bits", [0, 1, 4, 5])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, folder, max_bits):
    rng = random.Random(max_bits)
    values = [0, 0, (1 << 64) - 1]
    for _ in range(25):  # chains of fingerprints that drift apart bit by bit
        value = rng.getrandbits(64)
        for _ in range(8):
            values.append(value)
            for _ in range(rng.randint(0, 7)):
                value ^= 1 << rng.randrange(64)
    rows = [(i, signed(value), "x") for i, value in enumerate(values)]
    docs = spark.createDataFrame(rows, "doc_id long, value long, component_id string")
    found = near_duplicates(docs.repartition(4), F.col("value"), folder, max_bits).collect()
    expected = groups(range(len(values)),
                      lambda a, b: (values[a] ^ values[b]).bit_count() <= max_bits)
    assert {row.document.doc_id: row.component_id for row in found} == expected
    assert all(row.kept == (row.document.doc_id == row.component_id) for row in found)


def test_one_row_of_repeated_documents_is_kept(spark, folder):
    rows = [(5, 9), (5, 9), (None, 9), (None, 1 << 40), (None, 1 << 40 | 7 << 50)]
    docs = spark.createDataFrame(rows, "doc_id long, value long")
    found = near_duplicates(docs, F.col("value"), folder, 0).collect()
    assert sorted((row.fingerprint, row.component_id or -1) for row in found) == [
        (9, 5), (9, 5), (9, 5), (1 << 40, -1), (1 << 40, -1)][:3] + [(1 << 40, -1), (1 << 40 | 7 << 50, -1)]
    assert sum(row.kept for row in found) == 3
    assert near_duplicates(docs.limit(0), F.col("value"), folder + "-none").count() == 0


def test_a_large_dense_group_gives_few_links(spark, folder):
    from tessera.llm.simhash import fingerprint_links

    values = [1 << i | 1 << j | 1 << k for i in range(0, 60, 2) for j in range(1, 60, 5)
              for k in range(i + 1, 60, 9)]
    docs = spark.createDataFrame([(v,) for v in sorted(set(values))], "fingerprint long")
    links = fingerprint_links(docs, 4)
    assert links.count() < 40 * docs.count()
    assert connected_components(links, folder).select("component").distinct().count() == 1


def test_components(spark, folder):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)]
    links += [(rng.randint(2000, 2400), rng.randint(2000, 2400)) for _ in range(250)]
    table = spark.createDataFrame([rng.choice([(a, b), (b, a)]) for a, b in links], "a long, b long")
    found = dict(connected_components(table, folder).collect())
    nodes = sorted({n for a, b in links for n in (a, b) if a != b})
    pairs = set(links) | {(b, a) for a, b in links}
    assert found == groups(nodes, lambda a, b: (a, b) in pairs)
    a, b = (np.array(x) for x in zip(*links))
    assert all(local_roots(2401, a, b)[n] == root for n, root in found.items())


def test_near_duplicate_vectors_equal_a_comparison_of_all_pairs(spark, folder):
    rng = np.random.default_rng(1)
    rows = []
    for label in (1, 2, None):
        for _ in range(40):
            base = rng.normal(size=20)
            for _ in range(rng.integers(1, 7)):
                rows.append((rng.normal(scale=rng.choice([0, 0.05, 0.12, 0.2]), size=20) + base,
                             label))
    rows = [([float(x) for x in np.float32(v)], label) for v, label in rows]
    rows += [(rows[0][0], 1)] * 30 + [([2 * x for x in rows[0][0]], 1), (rows[0][0], 2)]
    rows += [(None, 1), ([], 1), ([0.0] * 20, 1), ([math.nan] * 20, 1), ([math.inf] * 20, 1),
             ([None] + [1.0] * 19, 1), ([1.0, 2.0], 1), ([1.0, 2.0], 1), ([3e-30] * 20, 2)]
    table = spark.createDataFrame([(i, v, label, "x") for i, (v, label) in enumerate(rows)],
                                  "vec_id long, embedding array<float>, label int, links string")

    def usable(i):
        v, label = rows[i]
        return bool(label and v and None not in v and np.isfinite(v).all() and np.any(v))

    def linked(a, b):
        if not (usable(a) and usable(b)) or rows[a][1] != rows[b][1]:
            return False
        x, y = np.float64(rows[a][0]), np.float64(rows[b][0])
        return len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    found = near_duplicate_vectors(table.repartition(3), folder).collect()
    assert len(found) == len(rows)
    components = groups(range(len(rows)), linked)
    for row in found:
        others = sum(linked(row.vec_id, j) for j in range(len(rows)) if j != row.vec_id)
        assert (row.n_links, row.component_id) == (others, components[row.vec_id]), row
        assert row.kept == (row.vec_id == row.component_id)
    assert near_duplicate_vectors(table.limit(0), folder + "-none").count() == 0
