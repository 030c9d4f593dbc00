import re
from collections import defaultdict

from pyspark.sql import functions as F
from tests.llm.texts import documents, odd_texts, prose, saved

from peakwatch.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, places = WORD.findall(text), defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    covered = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_counts_equal_brute_force(spark, tmp_path):
    texts = odd_texts() + ["x y " + prose(5, 9) + " q " + prose(5, 9)]
    rows = quality.quality_verdicts(spark, saved(spark, tmp_path, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, *_, repeated = expected = counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (n_words < 20 or 100 * repeated > 30 * n_words)
        assert not (row.base_failed and row.kept)


def test_rules_reject_junk_and_keep_prose(spark):
    good = "The committee met on Tuesday, and its members agreed to publish all of the minutes within a week or so. " \
           "Nobody objected, although two of them had asked for more time."
    junk = [" ".join(f"{w}###" for w in good.split()), " ".join(f"{w}!!" for w in good.upper().split()),
            " | ".join(good.split()), " ".join(w for w in good.split() for _ in range(6)), "x" * 3000 + " " + good,
            "1234 5678 " * 40, None, ""]
    docs = documents(spark, [good, *junk, good])
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, len(junk) + 1]


def test_rule_order_does_not_change_the_verdict(spark):
    docs = documents(spark, odd_texts())
    rules = quality.default_rules(F.coalesce("text", F.lit("")))
    ordered = quality.order_rules(docs, rules)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in rules)
    one, other = (docs.select("doc_id", quality.passes(r).alias("k")).orderBy("doc_id").collect()
                  for r in (rules, ordered[::-1]))
    assert one == other


def test_empty_table(spark):
    assert quality.keep_good(documents(spark, [])).count() == 0
