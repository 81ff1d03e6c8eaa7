"""Collocations against a count of all phrases."""

import collections
import random
import re

from tillroll.llm import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def best_phrases(rows, least, top):
    counts, totals, found = collections.defaultdict(collections.Counter), collections.Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * count[p[i:i + k]]}
        ranked = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def made_rows():
    pick = random.Random(8)
    words = ["New", "york", "is", "a", "big", "city", "É", "é", "日本", "and", "x" * 300]
    text = lambda: "".join(pick.choice(words[:pick.randrange(2, len(words) + 1)]) + pick.choice([" ", " ", " ", "\t", ", ", ".", "\n", " ;; "]) for _ in range(pick.randrange(80)))
    rows = [(text(), pick.choice(["en", "en", "fr", None, "und"])) for _ in range(500)]
    return rows + [(None, "en"), ("", None), (".", "de"), ("in step", "en"), ("new york is a big city " * 3000, "en"), ("one two three four " * 40, "es")]


def test_phrases_equal_a_count_of_all(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(6)
    for least, top in ((30, 2000), (5, 7)):
        got = sorted(map(tuple, collocations.collocations(docs, least=least, top=top).collect()))
        assert got == best_phrases(rows, least, top) and got


def test_no_frequent_phrase_and_no_rows(spark):
    docs = spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")
    assert collocations.collocations(docs).collect() == []
    assert collocations.collocations(docs.limit(0)).collect() == []
