"""Column expressions for splitting and normalising text.

All of them run inside the JVM, so they stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters Python's str.split() treats as whitespace: the Unicode
# White_Space property plus the four separators U+001C to U+001F. Java's \s
# misses most of them, so the class is spelled out.
WHITESPACE_CLASS = (
    r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)

TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"
BLANK_PATTERN = f"^[{WHITESPACE_CLASS}]*$"
EDGE_SPACE_PATTERN = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"
# Everything that is neither a Unicode letter, a Unicode number nor whitespace.
SYMBOL_PATTERN = rf"[^\p{{L}}\p{{N}}{WHITESPACE_CLASS}]"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_lower(text: Column | str) -> Column:
    """Unicode default lower case (final sigma, dotted capital I), the same on
    every machine.

    Plain ``lower`` follows the JVM's default locale (a Turkish locale turns
    ``I`` into dotless ``ı``); under the ICU root collation it does not. The
    result is collated back to binary, so grouping and comparison stay
    byte-exact.
    """
    return F.collate(F.lower(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


def tokens(text: Column | str) -> Column:
    """Words of ``text``: maximal runs of non-whitespace, never empty."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def is_blank(text: Column | str) -> Column:
    """True when ``text`` is empty or only whitespace."""
    return _col(text).rlike(BLANK_PATTERN)


def strip(text: Column | str) -> Column:
    """``text`` without leading and trailing whitespace."""
    return F.regexp_replace(_col(text), EDGE_SPACE_PATTERN, "")


def adjacent_pairs(words: Column | str) -> Column:
    """Array of ``struct(w1, w2)`` for each pair of neighbouring words."""
    w = _col(words)
    n = F.size(w)
    return F.when(
        n > 1,
        F.zip_with(
            F.slice(w, 1, n - 1),
            F.slice(w, 2, n - 1),
            lambda a, b: F.struct(a.alias("w1"), b.alias("w2")),
        ),
    ).otherwise(F.array().cast("array<struct<w1:string,w2:string>>"))


def index_terms(text: Column | str) -> Column:
    """Search words: lower-cased, symbols deleted, split at whitespace."""
    cleaned = F.regexp_replace(unicode_lower(text), SYMBOL_PATTERN, "")
    return tokens(cleaned)


def word_bucket(word: Column | str, buckets: int) -> Column:
    """Bucket of a word: its first code point modulo ``buckets``."""
    return F.pmod(F.ascii(_col(word)), F.lit(buckets)).cast("int")


def checked_integer(token: Column, what: str) -> Column:
    """``token`` as a long; the job fails on anything but an optionally signed
    run of decimal digits."""
    return F.when(token.rlike(INTEGER_PATTERN), token.cast("long")).otherwise(
        F.raise_error(F.concat(F.lit(f"not an integer in {what}: '"), token, F.lit("'")))
    )


def with_json_object(df: DataFrame, text: Column, schema: str, name: str) -> DataFrame:
    """``df`` with column ``name``: the JSON object that ``text`` is, read by the
    struct fields ``schema``, or null if it is not one object and nothing else.

    The parser reads the first value of a text and leaves what follows, so the
    text is read as the first of two items of an array. The one-item explode keeps
    later filters and projections from parsing a row again.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), f"array<struct<{schema}>>",
                        {"allowSingleQuotes": "false"})
    whole = F.when(F.size("_items") == 2, F.get("_items", F.lit(0)))
    return df.withColumn("_items", items).withColumn(name, F.explode(F.array(whole))).drop("_items")
