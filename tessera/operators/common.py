"""Helpers shared by operators: size-checked broadcast and materialisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task. Rules,
# models and query-term tables below it are broadcast; above it the join is a
# shuffle join and adaptive execution may still pick a broadcast at runtime.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so nothing larger is
    gathered; the input itself is evaluated once more for the check.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it :func:`is_small`."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to the new Parquet folder ``path`` and reads it back.

    Used where a result is read more than once: later readers start from the
    written table instead of recomputing the lineage, and a lost executor only
    costs the reads that were in flight.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
