"""Text-line jobs on small hand-made inputs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.operators import textjobs as ops

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0       　"


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=WHITESPACE + "abé​,.", max_size=12), min_size=1, max_size=8))
def test_tokens_match_python_split(spark, texts):
    got = [r[0] for r in lines(spark, texts).select(tokens("value")).collect()]
    assert got == [t.split() for t in texts]


def test_sum_lines(spark):
    assert ops.sum_lines(lines(spark, ["4", "-9", "20"])).collect()[0].total == 15
    assert ops.sum_lines(lines(spark, [" +7 ", "　3\t"])).collect()[0].total == 10
    assert ops.sum_lines(lines(spark, [])).collect()[0].total == 0


@pytest.mark.parametrize("bad", ["x", "", "   ", "1.5", "1 2"])
def test_sum_lines_fails_on_bad_line(spark, bad):
    with pytest.raises(Exception):
        ops.sum_lines(lines(spark, ["1", bad])).collect()


def test_sum_tokens_and_even(spark):
    df = lines(spark, ["3 8  5", "", "-2 7", " \t "])
    assert ops.sum_tokens(df).collect()[0].total == 21
    assert ops.sum_even_tokens(df).collect()[0].total == 6
    assert ops.sum_tokens(lines(spark, [])).collect()[0].total == 0


def test_sum_tokens_fails_on_bad_token(spark):
    with pytest.raises(Exception):
        ops.sum_tokens(lines(spark, ["1 2", "3 x"])).collect()


def test_people_per_city(spark):
    df = lines(spark, ["ana es lima", "bo sv oslo", "cy en lima", "di en new york", "ed es Lima extra words"])
    got = {r.city: r.people for r in ops.people_per_city(df).collect()}
    assert got == {"lima": 2, "oslo": 1, "new": 1, "Lima": 1}


def test_people_per_city_fails_on_short_line(spark):
    with pytest.raises(Exception):
        ops.people_per_city(lines(spark, ["ana es lima", "bo sv"])).collect()


def test_bigram_counts(spark):
    df = lines(spark, ["Red fox runs ", "red fox", "alone", ""])
    got = {r.bigram: r.n for r in ops.bigram_counts(df).collect()}
    assert got == {"Red fox": 1, "fox runs": 1, "red fox": 1}


def test_bigram_counts_brute_force(spark):
    texts = ["a b a b", "b  a\tb", "x", "a b"]
    expected = {}
    for t in texts:
        w = t.split()
        for i in range(len(w) - 1):
            key = f"{w[i]} {w[i + 1]}"
            expected[key] = expected.get(key, 0) + 1
    got = {r.bigram: r.n for r in ops.bigram_counts(lines(spark, texts)).collect()}
    assert got == expected


def test_folder_filter_reaches_scan(spark, sf001):
    from tessera.plans import text_jobs

    df = text_jobs.sum_tokens(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(file_name,int_lists/)" in plan
    assert df.select(F.col("total")).collect()[0][0] is not None
