import random

import numpy as np
from pyspark.sql import functions as F
from tests.llm.texts import documents, odd_texts

from peakwatch.llm import repetitions
from peakwatch.llm.repetitions import common_lengths, grammar, periodic_runs, runs_of


def brute_force(words: list) -> list[list[int]]:
    """Every stretch with period p that no neighbour extends, for its smallest p."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - start >= max(6, 4 * p):
                found.setdefault((start, end + p - start), p)
            start = end + 1
    return sorted([[s, n, p] for (s, n), p in found.items()], key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[bytes]:
    """Pieces of few words, some of them repeated, nested repeats included."""
    words = []
    for _ in range(rng.randrange(1, 8)):
        unit = [rng.choice("abc") for _ in range(rng.randrange(1, 7))]
        words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 40)] * rng.choice((1, 1, 1, 4, 5))
    return [w.encode() for w in words]


def test_runs_equal_brute_force():
    rng = random.Random(5)
    texts = [repetitive(rng) for _ in range(400)] + [[], [b"a"], [b"a"] * 5, [b"a"] * 6, [b"a"] * 5000, [b"a", b"b"] * 4]
    assert [r.tolist() for r in runs_of(texts)] == [brute_force(t) for t in texts]


def test_points_handled_in_parts_give_the_same_runs(monkeypatch):
    texts = [repetitive(random.Random(n)) for n in range(40)]
    whole = [r.tolist() for r in runs_of(texts)]
    monkeypatch.setattr(repetitions, "POINTS_AT_ONCE", 50)
    assert [r.tolist() for r in runs_of(texts)] == whole


def test_common_lengths_equal_comparison_by_symbol():
    rng = np.random.default_rng(1)
    symbols = np.r_[np.tile(rng.integers(0, 3, 40), 6), np.zeros(60, int), rng.integers(0, 3, 300), 3]
    one, other = rng.integers(0, len(symbols), (2, 4000))
    one, other = one[one != other], other[one != other]
    expected = []
    for i, j in zip(one, other, strict=True):
        n = 0
        while max(i, j) + n < len(symbols) and symbols[i + n] == symbols[j + n]:
            n += 1
        expected.append(n)
    assert common_lengths(grammar(symbols), one, other).tolist() == expected


def test_texts_collapse_to_one_period(spark):
    texts = odd_texts() + ["see " + "buy now " * 5 + "and go", "x " * 5, "x " * 6, "no no no no no no " * 2 + "yes"]
    docs = documents(spark, texts).withColumns({"runs": F.lit(1), "collapsed": F.lit(2), "key": F.lit(3)})
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    n = len(odd_texts())
    assert len(rows) == len(texts)
    assert [rows[i].collapsed for i in (0, 1, 2, n, n + 1, n + 2, n + 3)] == [
        "", "", "", "see buy now and go", "x x x x x", "x", "no yes"]
    assert [tuple(r) for r in rows[n].runs] == [(1, 10, 2)]
    assert rows[6].collapsed == "same line" and rows[7].collapsed == "a b c d e f g h"


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b " * 4] * 2).withColumn("doc_id", F.lit(None).cast("long"))
    assert [(r.doc_id, r.collapsed) for r in periodic_runs(docs).collect()] == [(None, "a b")] * 2
    assert periodic_runs(docs.limit(0)).count() == 0
