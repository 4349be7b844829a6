"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import materialize


def word_count(text: Column | str) -> Column:
    """Runs of anything but ASCII white space in a text; none in a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source (source_size, weight).

    The targets share ``share`` times all sizes by weight. None exceeds
    ``most`` times its source's size: what is over goes to the others by
    weight. Sources are capped in the order in which a rising common level
    reaches their cap, so one pass over running sums finds the level.
    """
    cap = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    earlier = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    left = budget - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(earlier), F.lit(0))
    capped = sizes.withColumn("budget", budget).withColumn(
        "capped", left * F.col("weight") >= cap * weight_left)
    level = ((F.first("budget").over(everything)
              - F.sum(F.when(F.col("capped"), cap).otherwise(0.0)).over(everything))
             / F.nullif(F.sum(F.when(~F.col("capped"), F.col("weight")).otherwise(0))
                        .over(everything), F.lit(0)))
    return (capped.withColumn("level", level)
            .withColumn("target", F.when(F.col("capped"), cap)
                        .otherwise(F.least(cap, F.col("level") * F.col("weight"))))
            .drop("budget", "capped", "level"))


def mix_sources(docs: DataFrame, size: Column, path: str, weights: list[int], share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """Decides how many copies of each document a weighted mix takes.

    ``docs`` has a ``source``; ``size`` is a document's size. Sources in code
    point order, null last, weigh ``weights`` in turn. Each document expects
    its source's target over its source's size copies. These expectations are
    summed up along the source, and a document is taken once for each whole
    number that the sum, plus the source's random offset (0 to 1), passes in it.
    The offset is a hash of the source and ``seed``, so reruns agree.
    Documents run from large to small, so neighbours of equal size make up for
    each other and the words taken stay near the target.

    Returns ``document`` (the input's columns), size, source_size, target and
    copies. The sized rows are kept in the new folder ``path``. A source without words expects nothing and is not taken.
    """
    rows = materialize(
        docs.select(F.struct("*").alias("document"), "source", size.alias("size"))
        .withColumn("tie", F.xxhash64("document"))
        .withColumn("row", F.monotonically_increasing_id()), path)
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.count("*").alias("n"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))
    targets = source_targets(weighted, share, most).select(
        F.col("source").alias("of_source"), "source_size", "target", "n")

    # Only sizes and row ids are sorted; the documents join their copies at the end.
    # Rows are numbered within groups of like size, and the groups within their
    # source. Each size has as many groups as the root of the source's rows, so
    # neither a group nor the list of groups is long.
    placed = (rows.drop("document").join(targets, F.col("source").eqNullSafe(F.col("of_source")))
              .withColumn("grade", F.floor(F.log2(F.col("size") + 1.0) * 16))
              .withColumn("slot", F.pmod("tie", F.ceil(F.sqrt("n")))))
    group = ["of_source", "grade", "slot"]
    counts = (placed.groupBy(*group).agg(F.count("*").alias("rows"))
              .withColumn("before", F.sum("rows").over(
                  Window.partitionBy("of_source").orderBy(F.desc("grade"), "slot")) - F.col("rows"))
              .select(F.col("of_source").alias("g_source"), F.col("grade").alias("g_grade"),
                      F.col("slot").alias("g_slot"), "before"))
    numbered = placed.withColumn("number", F.row_number().over(
        Window.partitionBy(*group).orderBy(F.desc("size"), "tie")))
    expected = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    last = F.col("before") + F.col("number")
    steps = 1 << 20  # coarse enough to add to large sums without rounding
    offset = F.pmod(F.xxhash64("of_source", F.lit(seed)), F.lit(steps)) / F.lit(steps)
    copies = F.floor(expected * last + offset) - F.floor(expected * (last - 1) + offset)
    taken = (numbered.join(counts, F.col("of_source").eqNullSafe(F.col("g_source"))
                           & (F.col("grade") == F.col("g_grade")) & (F.col("slot") == F.col("g_slot")))
             .select("row", "size", "source_size", "target",
                     F.least(copies, F.ceil(expected)).alias("copies")))
    return rows.select("row", "document").join(taken, "row").drop("row")
