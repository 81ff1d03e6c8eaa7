"""Periodic runs against a search of every period."""

import hashlib
import random
import re
from fractions import Fraction

import pytest

from tillroll.llm import periodic_runs, queries


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            repeats = any(words[start:start + length - p] == words[start + p:start + length] for p in range(1, period))
            if length >= max(6, 4 * period) and not repeats:
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_text(seed: int) -> str:
    pick = random.Random(seed)
    words = [pick.choice(["ab", "abc", "abcdefghijklmnop"][seed % 3]) for _ in range(pick.randrange(300))]
    for _ in range(seed % 4):
        if len(words) > 8:
            start = pick.randrange(len(words))
            period = pick.randrange(1, (len(words) - start) // 3 + 2)
            for i in range(start + period, pick.randrange(start, len(words)) + 1):
                words[i] = words[i - period]
    return pick.choice([" ", "\n", " \t "]).join(words)


@pytest.fixture(scope="module")
def texts():
    odd = [None, "", " \n ", "x", "a a a a a", "a a a a a a", "a b " * 4, "la " * 5000, ("é 日本 z w v " * 700).strip(), "\x00 \x00 " * 6]
    return dict(enumerate([made_text(i) for i in range(400)] + odd + odd))


def test_runs_and_checksums_equal_a_search_of_every_period(spark, texts):
    rows = [(i, t, "own") for i, t in texts.items() if t is None or len(t) < 5000]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in queries.run_summary(docs).collect()}
    for key, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        figures = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert got[key] == (len(runs), *figures, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, left)))


def test_long_texts_and_long_periods(spark):
    pick = random.Random(3)
    unit = [str(pick.randrange(10**6)) for _ in range(30_000)]
    docs = spark.createDataFrame([(1, "start " + " ".join(unit * 5)), (2, "la " * 50_000)], "doc_id long, text string")
    got = {r.doc_id: (list(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.collapse_runs(docs).collect()}
    assert got == {1: ([(1, 150_000, 30_000)], "start " + " ".join(unit)), 2: ([(0, 50_000, 1)], "la")}


def test_no_rows(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
