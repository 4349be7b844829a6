"""Calendar arithmetic on instants that does not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def floor_ts(ts: Column, seconds: int | Column) -> Column:
    """Start of the UTC-aligned interval of ``seconds`` containing ``ts``."""
    width = seconds * MICROS_PER_SECOND if isinstance(seconds, int) else seconds * F.lit(MICROS_PER_SECOND)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def floor_millis(ms: Column, seconds: int) -> Column:
    """Start of the UTC-aligned interval containing epoch milliseconds ``ms``."""
    width = seconds * 1000
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(width)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))
