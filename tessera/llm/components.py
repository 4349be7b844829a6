"""Connected components of links that are too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.common import materialize


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """Returns ``node, component`` for every node of ``links`` (a, b: long).

    A component is named by its smallest node. Each pass ties every node's
    neighbours to the smallest of them, first the larger ones, then the
    smaller ones, until only links to the smallest node of the component
    remain. The number of links never grows, and each pass is written below
    ``path``, so lineage stays short.
    """
    current = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct(), f"{path}/links-0")
    before = None
    for step in range(1, 100):
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        larger = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a")
                   .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                           .alias("link")).select("link.*").where("a <> b").distinct())
        current = materialize(smaller, f"{path}/links-{step}")
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For links between the items 0..size-1 of one task: each item's smallest
    reachable item."""
    root = np.arange(size)
    while len(a):
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            break
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root
