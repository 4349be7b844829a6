"""Tweet parsing and tweet analytics on small hand-made dumps."""

import json
import os

from tessera.operators import tweets as ops
from tessera.sources.tweets import ENRICHED_COLUMNS, parse_tweets, split_tweet_lines

# Made-up tweet dump lines for the tests, with the defects real dumps carry.
DUMP = [
    '{"id":1,"text":"Hola Mundo feliz","lang":"es","timestamp_ms":"1000","user":{"id":10,"name":"ana"}}',
    '{"id":2,"text":"RT hola\\nmundo","lang":"es","timestamp_ms":2000,"user":{"id":11,"name":"bo"},'
    '"retweeted_status":{"id":1,"text":"Hola Mundo feliz","user":{"id":10,"name":"ana"}}}',
    '{"id":9007199254740993,"text":"one","lang":"en","user":null}',
    '{"id":4,"text":null,"lang":"es"}',
    '{"id":5,"text":"no language key"}',
    '{"id":6,"text":"null language","lang":null}',
    "",
    '{"id":7,"lang":"es",',
    "[]",
    "42",
    "　 ",
    '{"delete":{"status":{"id":3}}}',
]


def dump(spark, lines=DUMP):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_parse_and_quarantine(spark):
    good, bad = split_tweet_lines(dump(spark), ENRICHED_COLUMNS)
    rows = good.collect()
    assert len(rows) == 7
    assert {r.line for r in bad.collect()} == {'{"id":7,"lang":"es",', "[]", "42"}
    ids = {r.tweet_id for r in rows}
    assert 9007199254740993 in ids
    deleted = [r for r in rows if r.tweet_id is None]
    assert len(deleted) == 1 and all(v is None for v in deleted[0])
    first = [r for r in rows if r.tweet_id == 1][0]
    assert first.timestamp_ms == 1000 and first.user_name == "ana"
    rt = [r for r in rows if r.tweet_id == 2][0]
    assert rt.text == "RT hola\nmundo" and rt.timestamp_ms == 2000
    assert (rt.retweeted_id, rt.retweeted_user_id, rt.retweeted_user_name) == (1, 10, "ana")


def test_language_counts(spark):
    got = {r.language: r.tweets for r in ops.language_counts(dump(spark)).collect()}
    assert got == {"es": 3, "en": 1, "unknown": 2}


def test_filters_and_counts(spark):
    tweets = parse_tweets(dump(spark))
    assert sorted(r.tweet_id for r in ops.tweets_by_language(tweets, "es").collect()) == [1, 2, 4]
    assert [(r.w1, r.w2, r.n) for r in ops.tweet_bigrams(tweets, "es").collect()] == [("hola", "mundo", 2)]
    assert [tuple(r) for r in ops.top_retweets(tweets, "es").collect()] == [(1, 1, 1)]
    assert [tuple(r) for r in ops.top_retweeted_users(tweets, "es").collect()] == [(1, 10, 1)]
    enriched = [tuple(r) for r in ops.top_retweets_enriched(parse_tweets(dump(spark), ENRICHED_COLUMNS), "es").collect()]
    assert enriched == [(1, 1, 1, "ana", "Hola Mundo feliz")]


def test_unicode_lowercase_rules(spark):
    # Made-up texts exercising final sigma and dotted capital I.
    lines = [
        json.dumps({"id": 1, "lang": "el", "text": "ΟΔΟΣ ΚΑΛΟΣ ΟΔΟΣ ΚΑΛΟΣ"}),
        json.dumps({"id": 2, "lang": "tr", "text": "İSTANBUL güzel İSTANBUL güzel"}),
    ]
    tweets = parse_tweets(dump(spark, lines))
    greek = {(r.w1, r.w2) for r in ops.tweet_bigrams(tweets, "el").collect()}
    assert ("οδος", "καλος") in greek
    turkish = {(r.w1, r.w2) for r in ops.tweet_bigrams(tweets, "tr").collect()}
    assert ("İSTANBUL".lower(), "güzel") in turkish


def test_bigrams_respect_whitespace_and_min_count(spark):
    lines = [
        json.dumps({"id": 1, "lang": "es", "text": "a b　a b"}),
        json.dumps({"id": 2, "lang": "es", "text": "b a"}),
        json.dumps({"id": 3, "lang": "en", "text": "a b a b"}),
    ]
    tweets = parse_tweets(dump(spark, lines))
    got = {(r.w1, r.w2): r.n for r in ops.tweet_bigrams(tweets, "es").collect()}
    assert got == {("a", "b"): 2, ("b", "a"): 2}
    every = {(r.language, r.w1, r.w2): r.n for r in ops.bigrams_all_languages(tweets).collect()}
    assert every[("en", "a", "b")] == 2 and every[("es", "a", "b")] == 2


def test_enriched_takes_newest_retweet(spark):
    def rt(i, name, text):
        return json.dumps({"id": i, "lang": "es", "text": f"RT {i}",
                           "retweeted_status": {"id": 99, "text": text, "user": {"id": 5, "name": name}}})

    lines = [rt(3, "old", "first"), rt(8, "new", None), rt(5, "mid", "x")]
    tweets = parse_tweets(dump(spark, lines), ENRICHED_COLUMNS)
    row = ops.top_retweets_enriched(tweets, "es").collect()[0]
    assert (row.retweets, row.user_name, row.text) == (3, "new", "RT 8")


def test_top_k_ties_by_smaller_id(spark):
    lines = [json.dumps({"id": 100 + i, "lang": "es", "retweeted_status": {"id": rid, "user": {"id": rid}}})
             for i, rid in enumerate([7, 3, 3, 7, 5, 9, 9, 9])]
    tweets = parse_tweets(dump(spark, lines))
    assert [(r.rank, r.retweeted_id) for r in ops.top_retweets(tweets, "es", k=3).collect()] == [(1, 9), (2, 3), (3, 7)]
    per_lang = ops.top_retweets_per_language(tweets, k=2).collect()
    assert [(r.rank, r.retweeted_id) for r in sorted(per_lang, key=lambda r: r.rank)] == [(1, 9), (2, 3)]


def test_deduplicate_keeps_whole_copies(spark):
    lines = [json.dumps({"id": 1, "text": "a", "lang": "es"}), json.dumps({"id": 1, "text": "b", "lang": "en"}),
             json.dumps({"id": 2, "text": "c"}), json.dumps({"id": 2, "text": "c"}), json.dumps({"text": "no id"})]
    rows = ops.tweets_deduplicate(parse_tweets(dump(spark, lines))).collect()
    assert sorted(r.tweet_id for r in rows) == [1, 2]
    one = [r for r in rows if r.tweet_id == 1][0]
    assert (one.text, one.language) in {("a", "es"), ("b", "en")}


def test_hourly_counts(spark):
    lines = [json.dumps({"id": i, "lang": lang, "timestamp_ms": ts, "user": {"id": u}})
             for i, (lang, ts, u) in enumerate([("es", 0, 1), ("es", 3599999, 1), ("es", 3600000, 2), (None, 5, 3), ("", 6, 4)])]
    rows = ops.tweets_hourly_by_language(parse_tweets(dump(spark, lines))).collect()
    got = {(r.hour.hour, r.language): (r.tweets, r.users) for r in rows}
    assert got == {(0, "es"): (2, 1), (1, "es"): (1, 1), (0, None): (1, 1), (0, ""): (1, 1)}


def test_distinct_users_exact_when_small(spark):
    lines = [json.dumps({"id": i, "lang": "es" if i % 2 else "en", "user": {"id": i % 37}}) for i in range(400)]
    got = {r.language: r.users for r in ops.distinct_users_by_language(parse_tweets(dump(spark, lines))).collect()}
    expected = {"es": len({i % 37 for i in range(400) if i % 2}), "en": len({i % 37 for i in range(400) if not i % 2})}
    assert got == expected


def test_heavy_hitters_against_brute_force(spark):
    texts = ["a b c"] * 50 + ["x y"] * 3 + [f"w{i} v{i}" for i in range(2000)]
    lines = [json.dumps({"id": i, "lang": "es", "text": t}) for i, t in enumerate(texts)]
    got = {(r.w1, r.w2): r.n for r in ops.bigram_heavy_hitters(parse_tweets(dump(spark, lines)), "es").collect()}
    total = 50 * 2 + 3 + 2000
    counts = {("a", "b"): 50, ("b", "c"): 50, ("x", "y"): 3}
    for pair, n in counts.items():
        if n >= 0.001 * total:
            assert got[pair] == n
    assert all(n >= 0.0005 * total for n in got.values())


def test_export_writes_one_file_with_nulls(spark, sf001):
    from tessera.plans import tweet_jobs

    df = tweet_jobs.tweets_by_language_export(spark, sf001)
    path = df.inputFiles()[0].replace("file:", "")
    folder = os.path.dirname(path)
    data_files = [f for f in os.listdir(folder) if not f.startswith((".", "_"))]
    assert data_files == [os.path.basename(path)]
    with open(path, encoding="utf-8") as fh:
        first = json.loads(fh.readline())
    assert list(first) == ["tweet_id", "text", "user_id", "user_name", "language", "timestamp_ms",
                           "retweeted_id", "retweeted_user_id"]
    assert df.where("language != 'es'").count() == 0


def test_ranked_export_order(spark, sf001):
    from tessera.plans import tweet_jobs

    rows = tweet_jobs.tweet_bigrams_ranked_export(spark, sf001).orderBy("rank").collect()
    keys = [(-r["count"], r.bigram[0], r.bigram[1]) for r in rows]
    assert keys == sorted(keys)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_language_identification_holdout_accuracy(spark, sf001):
    import tempfile

    from tessera.operators.langid import identify_languages
    from tessera.plans.tweet_jobs import _tweets

    tweets = ops.tweets_deduplicate(_tweets(spark, sf001))
    predictions, accuracy = identify_languages(tweets, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model")
    acc = accuracy.collect()[0]
    assert acc.held_out > 50 and acc.accuracy >= 0.9
    labels = {r.language for r in tweets.select("language").distinct().collect()}
    assert {r.language for r in predictions.collect()} <= labels
