"""Cooldown chains of long runs, evaluated without a sequential pass.

Within a run (see :func:`tessera.operators.alarms.cooldown_runs`) the alarms
are the chain that starts at the run's first candidate and repeatedly steps
to the first candidate at least the cooldown later. Each candidate's next step
is found with a distributed as-of lookup; steps are then doubled (2, 4, 8, ...
at a time) with joins, and the chain is unfolded from its start using the
doubled steps, from the longest down. Every step is a join or a windowed pass
over (rule, run, time bucket), so a run of any length is spread over all
tasks; each level is written to the shared folder, which keeps lineage short.
The number of levels is the logarithm of the number of alarms in the longest
run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.common import materialize

KEY = ["rule_id", "_run"]
ID = ["_us", "partition", "offset"]
MICROS = 1_000_000
# Width of the time buckets of the as-of lookup, at least the cooldown.
BUCKET_SECONDS = 3600


def _next_candidate(rows: DataFrame) -> DataFrame:
    """``KEY, ID, nxt`` where ``nxt`` (a struct of ID) is the first candidate
    of the same run at least the cooldown after the row, or null."""
    width = F.greatest(F.col("_cd_us"), F.lit(BUCKET_SECONDS * MICROS))
    cands = rows.select(*KEY, *ID, "_cd_us", width.alias("_w"))
    as_target = cands.select(
        *KEY, F.col("_us").alias("_t"), F.lit(1).alias("_kind"), F.struct(*ID).alias("_cand"),
        F.lit(None).cast("struct<_us:bigint,partition:int,offset:bigint>").alias("_probe"), "_w",
    )
    as_probe = cands.select(
        *KEY, (F.col("_us") + F.col("_cd_us")).alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("struct<_us:bigint,partition:int,offset:bigint>").alias("_cand"),
        F.struct(*ID).alias("_probe"), "_w",
    )
    both = as_target.unionByName(as_probe).withColumn("_b", F.floor(F.col("_t") / F.col("_w")))
    following = Window.partitionBy(*KEY, "_b").orderBy("_t", "_kind", "_cand").rowsBetween(0, Window.unboundedFollowing)
    both = both.withColumn("_found", F.first("_cand", ignorenulls=True).over(following))
    firsts = both.where(F.col("_kind") == 1).groupBy(*KEY, "_b").agg(F.min("_cand").alias("_first"))
    later = Window.partitionBy(*KEY).orderBy("_b").rowsBetween(1, Window.unboundedFollowing)
    firsts = firsts.withColumn("_next_first", F.first("_first", ignorenulls=True).over(later))
    probes = both.where(F.col("_kind") == 0).join(firsts.select(*KEY, "_b", "_next_first"), [*KEY, "_b"], "left")
    return probes.select(
        *KEY, *[F.col(f"_probe.{c}").alias(c) for c in ID],
        F.coalesce(F.col("_found"), F.col("_next_first")).alias("nxt"),
    )


def chain_alarms(rows: DataFrame, work_dir: str) -> DataFrame:
    """The alarm rows (``KEY`` and ``ID``) of the runs in ``rows``.

    ``rows`` has ``rule_id, _run, _us, partition, offset, _cd_us`` with a
    cooldown above zero. Levels and chain sets are written under
    ``work_dir`` (a new folder).
    """
    jump = materialize(_next_candidate(rows), f"{work_dir}/level=0")
    levels = [jump]
    while jump.where(F.col("nxt").isNotNull()).limit(1).count() > 0:
        i = len(levels)
        step = jump.select(
            *[F.col(k).alias(f"_{k}") for k in KEY], F.struct(*ID).alias("_at"), F.col("nxt").alias("_then")
        )
        on = [F.col(k) == F.col(f"_{k}") for k in KEY] + [F.col("nxt") == F.col("_at")]
        doubled = jump.join(step, on[0] & on[1] & on[2], "left").select(*KEY, *ID, F.col("_then").alias("nxt"))
        jump = materialize(doubled, f"{work_dir}/level={i}")
        levels.append(jump)
    starts = rows.groupBy(*KEY).agg(F.min(F.struct(*ID)).alias("_s")).select(
        *KEY, *[F.col(f"_s.{c}").alias(c) for c in ID]
    )
    chain = materialize(starts, f"{work_dir}/chain={len(levels)}")
    for i in range(len(levels) - 1, -1, -1):
        step = levels[i].where(F.col("nxt").isNotNull())
        reached = chain.join(step, [*KEY, *ID]).select(*KEY, *[F.col(f"nxt.{c}").alias(c) for c in ID])
        # Steps of 2^i from chain positions that are multiples of 2^(i+1)
        # land on new positions, so the union needs no de-duplication.
        chain = materialize(chain.unionByName(reached), f"{work_dir}/chain={i}")
    return chain
