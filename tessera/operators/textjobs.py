"""Jobs over plain text lines: integer sums, positional counts and bigrams.

Integer parsing is strict: a token that is not an optionally signed run of
decimal digits fails the job, as does a person line with fewer than three
fields. Sums are computed per line inside the JVM (no explode), then combined
with a partial and final aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import adjacent_pairs, checked_integer, strip, tokens


def _total(per_line) -> list:
    return [F.coalesce(F.sum(per_line), F.lit(0).cast("long")).alias("total")]


def sum_lines(lines: DataFrame) -> DataFrame:
    """Sum of one integer per line (surrounding whitespace allowed): ``total``.
    No lines give 0; a blank or non-integer line fails the job."""
    return lines.agg(*_total(checked_integer(strip("value"), "line")))


def _token_sum(lines: DataFrame, even_only: bool) -> DataFrame:
    def add(acc, tok):
        n = checked_integer(tok, "token")
        return acc + (F.when(n % 2 == 0, n).otherwise(F.lit(0).cast("long")) if even_only else n)

    per_line = F.aggregate(tokens("value"), F.lit(0).cast("long"), add)
    return lines.agg(*_total(per_line))


def sum_tokens(lines: DataFrame) -> DataFrame:
    """Sum of every whitespace-separated integer: ``total``."""
    return _token_sum(lines, even_only=False)


def sum_even_tokens(lines: DataFrame) -> DataFrame:
    """Sum of the even integers among all tokens: ``total``."""
    return _token_sum(lines, even_only=True)


def numbers_explode(lines: DataFrame) -> DataFrame:
    """One row ``n`` per whitespace-separated integer; a bad token fails the
    job. (The sums above fold tokens per line instead of exploding them.)"""
    return lines.select(F.explode(tokens("value")).alias("_t")).select(checked_integer(F.col("_t"), "token").alias("n"))


def split_fields(lines: DataFrame, names: list[str]) -> DataFrame:
    """Names the first ``len(names)`` tokens of each line; extra tokens are
    ignored and a short line fails the job."""
    words = tokens("value")
    need = len(names)
    checked = F.when(F.size(words) >= need, words).otherwise(
        F.raise_error(F.concat(F.lit(f"expected {need} fields in line: '"), F.col("value"), F.lit("'")))
    )
    arr = lines.select(checked.alias("_w"))
    return arr.select(*[F.col("_w")[i].alias(n) for i, n in enumerate(names)])


def people_per_city(lines: DataFrame) -> DataFrame:
    """People per city from ``name language city`` lines: ``city, people``.
    A multi-word city counts under its first word; case matters."""
    people = split_fields(lines, ["name", "language", "city"])
    return people.groupBy("city").agg(F.count(F.lit(1)).alias("people"))


def bigram_counts(lines: DataFrame) -> DataFrame:
    """Adjacent word pairs within each line, case and punctuation kept:
    ``bigram`` (the two words joined by a space), ``n``."""
    pairs = lines.select(F.explode(adjacent_pairs(tokens("value"))).alias("p"))
    return (
        pairs.select(F.concat_ws(" ", "p.w1", "p.w2").alias("bigram"))
        .groupBy("bigram")
        .agg(F.count(F.lit(1)).alias("n"))
    )
