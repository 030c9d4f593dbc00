import re
from collections import defaultdict

from pyspark.sql import functions as F
from tests.llm.texts import documents, odd_texts, prose

from peakwatch.llm.passages import without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts: list[str | None]) -> dict[int, tuple[int, int, str]]:
    words = [WORD.findall(t or "") for t in texts]
    first = defaultdict(lambda: len(texts))
    for i, w in enumerate(words):
        for j in range(len(w) - 12):
            first[tuple(w[j:j + 13])] = min(i, first[tuple(w[j:j + 13])])
    out = {}
    for i, w in enumerate(words):
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_removed_words_equal_brute_force(spark):
    shared = prose(70, 60, 5000)
    texts = odd_texts() + [f"{prose(n, 40, 5000)} {shared} {prose(n + 9, 20, 5000)}" for n in range(20)]
    texts += [shared[:90], " ".join(shared.split()[5:18]), " ".join(shared.split()[5:17]), shared + "\n" + shared, prose(2, 30_000)]
    rows = without_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == brute_force(texts)


def test_rows_without_id_repeated_ids_and_empty_tables(spark):
    text = prose(1, 50)
    docs = documents(spark, [text, text])
    docs = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = without_repeated_passages(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_removed) for r in rows) == [
        (False, 0, 0), (False, 0, 0), (False, 1, 50), (False, 1, 50), (True, 0, 0), (True, 0, 0)]
    assert without_repeated_passages(docs.limit(0)).count() == 0
