"""Jobs over folders of small text files, read from the ``text_files`` table
(``file_name, line_no, value``); a folder is a file-name prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import textjobs as ops
from tessera.sources.tables import read_table
from tessera.sources.text import lines_in_folder


def _folder(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    return lines_in_folder(read_table(spark, base_dir, "text_files"), folder)


def sum_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.sum_lines(_folder(spark, base_dir, "ints/"))


def sum_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.sum_tokens(_folder(spark, base_dir, "int_lists/"))


def sum_even_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.sum_even_tokens(_folder(spark, base_dir, "int_lists/"))


def people_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.people_per_city(_folder(spark, base_dir, "people/"))


def bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.bigram_counts(_folder(spark, base_dir, "prose/"))


SUM_LINES_SQL = """
SELECT CAST(COALESCE(SUM(CAST(trim(value) AS BIGINT)), 0) AS BIGINT) AS total
FROM text_files WHERE starts_with(file_name, 'ints/')
"""

_TOKENS_SQL = """
WITH toks AS (
  SELECT unnest(regexp_extract_all(value, '[^\\t-\\r\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+')) AS tok
  FROM text_files WHERE starts_with(file_name, 'int_lists/')
)
SELECT CAST(COALESCE(SUM(CAST(tok AS BIGINT)) FILTER (WHERE {cond}), 0) AS BIGINT) AS total FROM toks
"""
SUM_TOKENS_SQL = _TOKENS_SQL.replace("{cond}", "true")
SUM_EVEN_TOKENS_SQL = _TOKENS_SQL.replace("{cond}", "CAST(tok AS BIGINT) % 2 = 0")

PEOPLE_PER_CITY_SQL = """
WITH t AS (
  SELECT regexp_extract_all(value, '[^\\t-\\r\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+') AS w
  FROM text_files WHERE starts_with(file_name, 'people/')
)
SELECT w[3] AS city, COUNT(*) AS people FROM t GROUP BY 1
"""

BIGRAM_COUNTS_SQL = """
WITH t AS (
  SELECT regexp_extract_all(value, '[^\\t-\\r\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+') AS w
  FROM text_files WHERE starts_with(file_name, 'prose/')
), p AS (
  SELECT w[i] || ' ' || w[i + 1] AS bigram FROM t, range(1, len(w)) r(i)
)
SELECT bigram, COUNT(*) AS n FROM p GROUP BY 1
"""
