import hashlib
from collections import Counter

from pyspark.sql import functions as F
from tests.llm.texts import documents, odd_texts, prose, saved

from peakwatch.llm import fingerprints as fp


def test_report_pairs_each_document_with_the_next(spark, tmp_path):
    texts = odd_texts()
    rows = {r.doc_id: r for r in fp.fingerprint_report(spark, saved(spark, tmp_path, texts)).collect()}
    assert len(rows) == len(texts)
    whole = [t or "" for t in texts]
    for i, text in enumerate(whole):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + whole[(i + 1) % len(whole)][:cut]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1
    assert rows[8].fingerprint == rows[9].fingerprint and rows[8].near_next == 1.0


def test_next_row_across_groups_of_ids(spark):
    ids = [None, 0, 1, 5, 5, 4096, 9000, 1_000_000]
    docs = spark.createDataFrame([(i, f"t{n}") for n, i in enumerate(ids)], "doc_id long, text string")
    for size in (1, 3, 4096):
        paired = {r.text: r.next_text for r in fp.with_next(docs, ["text"], size).collect()}
        assert paired == {f"t{n}": f"t{(n + 1) % len(ids)}" for n in range(len(ids))}
    assert fp.with_next(docs.limit(0), ["text"]).count() == 0


def test_likeness_estimates_generalised_jaccard(spark):
    def terms(text: str) -> Counter:
        words = text.split()
        return Counter(zip(words, words[1:], strict=False))

    errors = []
    base = [prose(seed, 600, 12) for seed in range(60)]
    other = [b[:int(len(b) * (seed % 10) / 10)] + " " + prose(seed + 100, 300, 12) for seed, b in enumerate(base)]
    pairs = spark.createDataFrame(list(zip(base, other, strict=True)), "a string, b string")
    for row in pairs.select("a", "b", fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("s")).collect():
        a, b = terms(row.a), terms(row.b)
        errors.append(row.s - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(errors) / len(errors)) < 0.04
    assert max(map(abs, errors)) < 0.3


def test_likeness_of_texts_with_heavily_repeated_terms(spark):
    def terms(text: str) -> Counter:
        words = text.split()
        return Counter(zip(words, words[1:], strict=False))

    pairs = [(f"r{seed} " * 300 + prose(seed, 60), f"r{seed} " * (300 - 20 * (seed % 10)) + prose(seed + 100, 60))
             for seed in range(40)]
    pairs += [("one two " * 9, "one two " * 3), ("a b", "a b c"), ("alone", "alone"), ("alone", "other")]
    errors = []
    for row in spark.createDataFrame(pairs, "a string, b string").select(
            "a", "b", fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("s")).collect():
        a, b = terms(row.a) or Counter([row.a]), terms(row.b) or Counter([row.b])
        errors.append(row.s - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(errors) / len(errors)) < 0.04
    assert max(map(abs, errors)) < 0.3


def test_texts_without_words(spark):
    rows = documents(spark, [None, "", "  "]).select(
        fp.as_string(fp.fingerprint(F.col("text"))).alias("f"),
        fp.likeness(fp.fingerprint(F.col("text")), F.lit(None).cast("array<int>")).alias("s")).collect()
    assert all(r.f == "" and r.s == 1.0 for r in rows)


def test_stopping_early_changes_no_winner(spark, monkeypatch):
    texts = [prose(seed, 10 + 20 * seed) for seed in range(40)] + ["alone", "a b a b a b", "same " * 500]
    docs = documents(spark, texts)

    def found() -> list[tuple]:
        return sorted((r.doc_id, r.f) for r in docs.select("doc_id", fp.fingerprint(F.col("text")).alias("f")).collect())

    early = found()
    monkeypatch.setattr(fp, "HORIZONS", fp.HORIZONS[-1:])
    assert found() == early
    assert all(len(winners) == fp.POSITIONS for _, winners in early)
