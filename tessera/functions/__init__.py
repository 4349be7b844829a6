"""Column expressions shared by the operators."""

from tessera.functions.text import (
    adjacent_pairs,
    checked_integer,
    index_terms,
    is_blank,
    strip,
    tokens,
    unicode_lower,
    word_bucket,
)
from tessera.functions.timeutil import floor_millis, floor_ts, utc_date

__all__ = [
    "adjacent_pairs",
    "checked_integer",
    "floor_millis",
    "floor_ts",
    "index_terms",
    "is_blank",
    "strip",
    "tokens",
    "unicode_lower",
    "utc_date",
    "word_bucket",
]
