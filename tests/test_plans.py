"""Physical plans: no pairwise joins, no row-at-a-time Python, narrow scans."""

import pytest
from tessera.plans import  tweet_jobs


def test_top_k_per_group_limits_before_shuffle(spark, sf001):
    plan = tweet_jobs.top_retweets_per_language(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


WORDS = ["alpha", "Beta", "gamma", "delta!", "e-mail", "Été"]
