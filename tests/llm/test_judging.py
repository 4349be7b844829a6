import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import language, toxicity
from tessera.llm.conversations import render_conversations
from tessera.llm.host_quality import host_failure_rates, judge_by_host, text_statistics
from tessera.llm.html_text import html_text, visible_text
from tessera.llm.mixing import mix_sources, word_count


def plain_targets(sizes, weights, share=1.5, most=2.0):
    """Raises a common level until the budget is spent, by resharing the excess."""
    budget, free, target = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while free:
        level = budget / sum(weights[i] for i in free)
        over = {i for i in free if level * weights[i] >= most * sizes[i]}
        if not over:
            for i in free:
                target[i] = level * weights[i]
            break
        for i in over:
            target[i] = most * sizes[i]
            budget -= target[i]
        free -= over
    return target


def test_sources_that_expect_less_than_half_a_copy_have_their_chance(spark, folder):
    docs = spark.range(400).select(F.col("id").cast("string").alias("source"))
    taken = [{row.document.source for row in mix_sources(
        docs, F.lit(10), f"{folder}-{seed}", [1], share=0.3, seed=seed).where("copies = 1").collect()}
        for seed in (1, 2)]
    assert all(80 < len(sources) < 160 for sources in taken) and taken[0] != taken[1]


def test_mixing(spark, folder):
    rng = random.Random(2)
    sources = [None, "a", "b", "é", "Z", "none"]
    rows = [(i, rng.choice(sources[:5] + ["a"] * 5), "w " * int(rng.paretovariate(1) * 5), "x")
            for i in range(3000)]
    rows += [(-1, "none", None, ""), (-2, "none", "", ""), (None, "a", "x \x0b\ny", "")] + rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    found = mix_sources(docs, word_count("text"), folder, [3, 1, 2]).collect()
    order = sorted(sources[1:], key=lambda s: s.encode()) + [None]
    sizes = Counter()
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    targets = dict(zip(order, plain_targets([sizes[s] for s in order], [3, 1, 2] * 2)))
    taken, largest = Counter(), Counter()
    assert len(found) == len(rows)
    for row in found:
        source = row.document.source
        assert row.target == pytest.approx(targets[source]) and row.source_size == sizes[source]
        assert 0 <= row.copies <= 2
        taken[source] += row.copies * row.size
        largest[source] = max(largest[source], row.size)
    assert all(abs(taken[s] - targets[s]) <= largest[s] + 2 for s in order)
    again = mix_sources(docs.repartition(5), word_count("text"), folder + "-again", [3, 1, 2])
    assert Counter(map(repr, again.collect())) == Counter(map(repr, found))
    assert mix_sources(docs.limit(0), word_count("text"), folder + "-none", [1]).count() == 0


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts in two invented languages; every tenth one is rude."""
    rng = random.Random(4)
    parts = {"aa": ["ka", "mo", "ti", "ru", "sen"], "bb": ["schö", "pf", "ung", "ach", "keit"]}
    rows = []
    for i in range(900):
        lang = rng.choice(["aa", "bb"])
        words = ["".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(80)]
        if i % 10 == 0:
            words[rng.randrange(80)] = rng.choice(["Blockhead", "nitwit"])
        text = "".join(w + (". " if k % 9 == 8 else " ") for k, w in enumerate(words))
        rows.append((i, text, lang, int(i % 10 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


ODD = [None, "", "123 !?", "x" * 100_000, "\n\n", "😀"]  # made up for the tests


def test_language_of_held_out_texts(spark, corpus):
    training = corpus.where("doc_id % 3 > 0").union(
        spark.createDataFrame([(1, None, "aa", 0), (2, "ka", None, 0)], corpus.schema))
    model = language.fit_language_model(training)
    found = corpus.where("doc_id % 3 = 0").select(
        "lang", language.identify_language("text", model, spark).alias("found")).collect()
    assert sum(row.lang == row.found.lang for row in found) > 0.98 * len(found)
    odd = spark.createDataFrame([(text,) for text in ODD], "text string").coalesce(1)
    langs = [row[0] for row in odd.select(language.identify_language("text", model, spark)).collect()]
    assert [found.lang == "und" for found in langs] == [True, True, True, False, True, True]
    assert all(0 <= found.score <= 1 for found in langs)
    nothing = language.fit_language_model(training.limit(0))
    assert nothing.predict(["some text", None])[0] == ["und", "und"]


def test_toxic_sentences_of_held_out_texts(spark, corpus):
    model = toxicity.fit_toxicity_model(corpus.where("doc_id % 3 > 0"), corpus)
    found = corpus.where("doc_id % 3 = 0").select(
        "toxic", toxicity.toxicity("text", model, spark).alias("found")).collect()
    right = sum(row.toxic == (row.found.score >= 0.5) for row in found)
    assert right > 0.98 * len(found)
    located = [s for row in found if row.toxic for s in row.found.sentences]
    assert located and all(re.search("Blockhead|nitwit", s) for s in located)
    odd = spark.createDataFrame([(text,) for text in ODD], "text string")
    scores = [row[0].score for row in odd.select(toxicity.toxicity("text", model, spark)).collect()]
    assert all(0 <= score < 0.5 for score in scores)
    one_class = toxicity.fit_toxicity_model(corpus, corpus.where("toxic = 0"))
    assert one_class.score([b"Blockhead", None])[0].max() < 0.5


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_text_statistics(spark):
    rng = random.Random(6)
    texts = ODD + ["a b c a b c a", "a a a a", "a b", "x y\nx y\n\n \n x y\nx y", "a\x0bb\x0cc\rd # <é>"]
    texts += [" ".join(rng.choices("abcd", k=rng.randint(1, 60))) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in text_statistics(rows).select("i", *names).collect():
        assert tuple(row)[1:] == plain_statistics(texts[row.i]), texts[row.i]


def test_hosts_lose_all_documents_when_most_fail(spark, folder):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [("bad", "short")] * 40 + [("bad", good)] * 5 + [("new", "short"), ("new", good)]
    rows += [(host, good) for host in ("a", "b", None) for _ in range(30)] + [("a", None)]
    docs = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(rows)],
                                 "doc_id long, source string, text string, failed int")
    found = judge_by_host(docs, folder).collect()
    assert len(found) == len(rows)
    for row in found:
        host, text = rows[row.document.doc_id]
        assert row.base_failed == (text != good)
        assert row.kept == (text == good and host != "bad")
    rates = {r.host: r.failure_rate for r in host_failure_rates(docs.select(
        F.col("source").alias("host"), (F.col("text") == "short").alias("failed"))).collect()}
    assert 0 < rates["a"] < rates["new"] < 0.5 < rates["bad"] < 40 / 45
    assert judge_by_host(docs.limit(0), folder + "-none").count() == 0


def test_only_the_longest_snapshots_are_rendered(spark, folder):
    # Invented turns.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "done")]
    talks = {1: turns[:1], 2: turns[:3], 3: turns, 4: turns, 5: turns[:2] + [("user", "")],
             6: turns[1:], 7: [("user", "hi there")]}
    rows = [(c, t, *turn, "x") for c, talk in talks.items() for t, turn in enumerate(talk)]
    rows += [rows[0], (None, 0, "user", "nobody's", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, length string")
    found = {row.conv_id: row for row in render_conversations(table, folder).collect()}
    assert sorted(found) == [3, 5, 6, 7] and found[3].copies == 2 and found[3].n_turns == 4
    assert found[3].text == ("<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n<|unknown|>\ndone\n")
    assert render_conversations(table.limit(0), folder + "-none").count() == 0


PAGES = {
    "<title>T</title><p>One <b>bold</b>word<p>Two<br>lines": "One boldword\n\nTwo\nlines",
    "<ul><li>a<li>b<ol><li>x</li><li>y</ol></ul>z": "- a\n- b\n  1. x\n  2. y\n\nz",
    "<table><tr><th>Name<th>Age<tr><td>Bo<td>3</table>": "Name  Age\nBo    3",
    "a<div hidden>no</div><p style='display:none'>no</p><script>'</p>'</script>&lt;b": "a\n\n<b",
    "<pre>  x\n   y</pre>": "  x\n   y",
    "<div title='a hidden gem'>a</div><nav class=\"menu hidden lg:flex\">b</nav>": "a\nb",
    "<p title='display:none'>a<p data-x=1 HIDDEN>b<p style=\"top:0; Display: none\">c": "a",
    "<html><head><title>T</title>\n<meta name=a><p>Text": "Text",
    "<head><style>p{}</style> bare <b>text</b></head>": "bare text",
    "<pre>\n<span>a</span>\n<span>b</span> <i>c</i>\n</pre>d": "a\nb c\n\nd",
    "<pre><a><b><i><u><s>x\n  y</s></u></i></b></a><br><br><br>z</pre>": "x\n  y\n\n\nz",
    f"<table><tr><td>{'word ' * 14}<td>x<tr><td>a<td>y</table>":
        "word " * 11 + "word  x\nword word\n" + "a".ljust(59) + "  y",
    "a < b <p": "a < b <p",
    "a <b>b</b> c <!-- no end": "a b c",
    "<svg><title>t</title><text>drawn</text></svg><select><option>a<option>b</select>": "drawn\na\nb",
    "<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b></div>": "yes",
    "<ol start=5><li>five<li>six</ol>": "5. five\n6. six",
    "<table><tr><td colspan=2>wide<td>c<tr><td rowspan=2>tall<td>b<td>c<tr><td>d<td>e</table>":
        "wide     c\ntall  b  c\n      d  e",
}


def test_visible_text(spark):
    for page, text in PAGES.items():
        assert visible_text(page) == text
    odd = [None, "", "<div>" * 5000 + "deep", "</td></table></p>", "<a href=\"x>y", "w " * 50_000]
    rows = spark.createDataFrame([(page,) for page in odd], "html string").coalesce(1)
    found = [row[0] for row in rows.select(html_text("html")).collect()]
    assert found[:4] == ["", "", "deep", ""] and len(found[5]) == 99_999


@pytest.mark.parametrize("part", ["</i>", "x <b ", "<div><li>", "<p>x", "<b '"])
def test_odd_pages_take_time_in_proportion(part):
    begin = time.process_time()
    visible_text(part * 20_000)
    assert time.process_time() - begin < 3
