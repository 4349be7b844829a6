import random
import re
from collections import Counter

import pytest

from tessera.llm import collocations as module
from tessera.llm.collocations import collocations

_SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(docs, least, longest, most):
    """Counts every phrase of every length and compares each with all longer ones."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(_SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[i:i + size])] += 1
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    covered = {(lang, words[i:i + size]) for (lang, words), n in frequent.items()
               for size in range(2, len(words)) for i in range(len(words) - size + 1)
               if n >= frequent[lang, words[i:i + size]]}
    rows = []
    for (lang, words), a in frequent.items():
        if (lang, words) not in covered:
            score, k = min((1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k)
                           for k in range(1, len(words)))
            rows.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]],
                         counts[lang, words[k:]]))
    found = []
    for lang in totals:
        own = sorted(row for row in rows if row[0] == lang)[:most]
        found += [(lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
                  for i, (_, score, a, phrase, left, right) in enumerate(own)]
    return sorted(found)


@pytest.mark.parametrize("numbered, tile", [(1 << 20, 1024), (6, 1024), (1 << 20, 2)])
def test_collocations_equal_counting_everything(spark, folder, monkeypatch, numbered, tile):
    monkeypatch.setattr(module, "NUMBERED", numbered)
    monkeypatch.setattr(module, "_TILE", tile)
    rng = random.Random(3)
    words = ["the", "The", "of", "New", "York", "city", "a", "a", "é", "É", "x-1", "\x0b", "end.", "no\xa0break",
             "tab\tbed", "well,known"]
    docs = [(rng.choice(["en", "de", None, "und"]), rng.choice([" ", "  ", " "]).join(
        rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(40)))
        + rng.choice(["", " once upon a time there"])) for _ in range(300)]
    docs += [("fr", None), ("fr", ""), (None, "rare words only"), ("en", "a " * 500)]
    table = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    found = sorted(map(tuple, collocations(table, folder, least=6, longest=5, most=40).collect()))
    assert found == plain_collocations(docs, 6, 5, 40) and len(found) > 80


def test_collocations_of_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], "lang string, text string, n long")
    assert collocations(docs, folder).collect() == []


def test_products_beyond_64_bits(spark, folder, monkeypatch):
    monkeypatch.setattr(module, "frequent_phrases", lambda *_: (
        [None, spark.sql("""select 1L id, 'en' lang, array('a', 'b') words, 7000000000001L n,
            array(9000000000000L, 7000000000001L) firsts, array(8000000000001L, 7000000000001L) lasts,
            0L left, 0L right""")],
        spark.sql("select 'en' lang, 90000000000000L total")))
    row = collocations(spark.createDataFrame([], "lang string, text string"), folder).first()
    assert row.score == 1000 * 7000000000001 * 90000000000000 // (9000000000000 * 8000000000001)
