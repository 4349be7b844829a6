"""Collapsing logged snapshots of growing conversations, and rendering the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import materialize


def _prefix_digests(turns: DataFrame) -> DataFrame:
    """Adds ``length`` and a digest of all turns up to each one (``high``, ``low``).

    The digest is the exclusive or of two 64-bit hashes per turn that include
    its position, so it rolls along the conversation turn by turn.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("length", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("length").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    content = ["length", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return (placed.withColumn("high_1", F.xxhash64(*content))
            .withColumn("low_1", F.xxhash64(F.lit("low"), *content))
            .withColumn("high", F.expr("bit_xor(high_1)").over(so_far))
            .withColumn("low", F.expr("bit_xor(low_1)").over(so_far))
            .drop("high_1", "low_1"))


def render_conversations(turns: DataFrame, path: str) -> DataFrame:
    """Renders each conversation of ``turns`` (conv_id, turn, role, text) that no
    other continues.

    Chat logs often save a conversation again after every turn. A conversation
    whose turns all begin a longer one is dropped; of equal ones the smallest
    conv_id stays. Turns run by number, then role and text; repeated rows count
    once. A null role is written as ``unknown`` and a null text as nothing;
    turns without a conv_id belong to no conversation. ``path`` is a new folder
    for the digests.

    Returns conv_id, n_turns, copies (equal conversations, itself included) and
    text, with each turn as ``<|role|>``, a line break, its text and a line break.
    """
    clean = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    digests = materialize(
        _prefix_digests(clean).select("conv_id", "length", "high", "low"), path)
    key = ["length", "high", "low"]
    lengths = digests.groupBy("conv_id").agg(F.max("length").alias("n_turns"))
    marked = digests.join(lengths, "conv_id")
    whole = (marked.where("length = n_turns").groupBy(*key)
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")))
    continued = marked.where("length < n_turns").select(*key).distinct()
    kept = whole.join(continued, key, "left_anti").select(
        "conv_id", F.col("length").alias("n_turns"), "copies")
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"),
                    F.coalesce("text", F.lit("")), F.lit("\n"))
    order = F.struct("turn", "role", "text", line.alias("line"))
    return (clean.join(kept, "conv_id").groupBy("conv_id")
            .agg(F.first("n_turns").alias("n_turns"), F.first("copies").alias("copies"),
                 F.sort_array(F.collect_list(order)).alias("lines"))
            .select("conv_id", "n_turns", "copies",
                    F.array_join("lines.line", "").alias("text")))
