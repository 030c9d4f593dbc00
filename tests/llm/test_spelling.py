import random

import pytest
from pyspark.sql import functions as F

from peakwatch.llm import spelling
from peakwatch.llm.spelling import one_edit_apart, spelling_variants


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts: dict[str, int]) -> set[tuple]:
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if is_near(v, w)] for w in kept}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        forms[w] = best if best and kept[best] >= 5 * kept[w] else None
    out = set()
    for w in kept:
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, kept[w], len(near[w]), kept.get(forms[w])))
    return out


def made_up_counts() -> dict[str, int]:
    rng = random.Random(3)
    counts = {}
    for _ in range(40):
        word = "".join(rng.choice("abéß日😀") for _ in range(rng.randrange(5, 10)))
        n = rng.choice((4, 5, 700))
        while len(word) > 4 and n > 3:
            counts[word] = n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(("", "a", "é", word[at] * 2)) + word[at + 1:]
            n = n // rng.choice((1, 4, 5, 6)) if rng.random() < 0.9 else 3
    return counts


@pytest.mark.parametrize("part_words", [4_096, 3])
def test_variants_equal_brute_force(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)  # the small one splits most halves
    monkeypatch.setattr(spelling, "BLOCK_ROWS", 16)
    counts = made_up_counts()
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 9, "x")], "word string, times int, form string")
    rows = spelling_variants(words.withColumn("n", F.explode(F.sequence(F.lit(1), "times")))).collect()
    assert len(rows) == len({r.word for r in rows}) and {tuple(r) for r in rows} == brute_force(counts)
    assert any(r.form and r.form != r.root for r in rows)


def test_one_edit():
    assert one_edit_apart("letter", "leter") and one_edit_apart("leter", "letter") and one_edit_apart("letter", "lettex")
    assert one_edit_apart("letter", "letters") and one_edit_apart("letter", "aletter")
    assert not one_edit_apart("letter", "lettre") and not one_edit_apart("letter", "lttr")


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_long_runs_of_letters_only(spark):
    row = spark.createDataFrame([("Éclairs, don't x2abcdef_GHIJKLM short",)], "text string").select(
        F.transform(spelling.words_with_letters(F.col("text"), r"A-Za-z\x{C0}-\x{FF}"), spelling.in_small_letters))
    assert row.first()[0] == ["Éclairs", "abcdef", "ghijklm"]
