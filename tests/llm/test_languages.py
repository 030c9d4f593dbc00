import os
import random

import numpy as np
from pyspark.sql import functions as F
from tests.llm.texts import documents, odd_texts

from peakwatch.llm.languages import (LanguageModel, documents_with_language, identify_languages, learn_languages,
                                     letter_groups, mixture)

# Three made-up languages: each has its own syllables.
SYLLABLES = {"aa": "ka lo mi tu ne".split(), "bb": "sch ung er ein ich".split(), "cc": "żó łą śc ęd oń".split()}


def spoken(language: str, seed: int, n_words: int = 60) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words))


def labelled(spark, n: int = 40):
    return spark.createDataFrame([(spoken(x, i), x, i) for x in SYLLABLES for i in range(n)], "text string, lang string, key long")


def test_mixed_texts_get_their_languages_and_shares(spark):
    model = learn_languages(labelled(spark))
    assert model.languages == ["aa", "bb", "cc"]
    for x in SYLLABLES:
        assert model.identify(spoken(x, 900)) == [(x, 1.0)]
    both = model.identify(spoken("bb", 901, 300) + " " + spoken("aa", 901, 100))
    assert [x for x, _ in both] == ["bb", "aa"]
    letters = [sum(map(len, spoken(x, 901, n).split())) for x, n in (("bb", 300), ("aa", 100))]
    assert abs(both[0][1] - letters[0] / sum(letters)) < 0.05
    assert len(model.identify(" ".join(spoken(x, 902, 80) for x in SYLLABLES))) == 3


def test_mixture_is_the_most_likely_one():
    rng = np.random.default_rng(2)
    chances, times = rng.random((50, 2)), rng.integers(1, 9, 50)
    shares, likelihood = mixture(chances, times)
    grid = [float(times @ np.log(chances @ [s, 1 - s])) for s in np.linspace(0, 1, 1001)]
    assert likelihood >= max(grid) - 0.05 and abs(np.argmax(grid) / 1000 - shares[0]) < 0.05


def test_groups_ignore_case_and_what_no_letter_is():
    assert [x.tolist() for x in letter_groups("Ab, 1 cD")] == [x.tolist() for x in letter_groups("aB\n-?! Cd")]
    assert len(letter_groups(" 12 ½ ²%_ ")[0]) == 0


def test_odd_texts_and_columns(spark):
    docs = documents(spark, odd_texts() + ["½ 12 ²"]).withColumns({"languages": F.lit(1), "key": F.lit(1)})
    rows = {r.doc_id: r.languages for r in identify_languages(docs, learn_languages(labelled(spark))).collect()}
    assert len(rows) == len(odd_texts()) + 1
    assert {i for i, x in rows.items() if not x} == {0, 1, 2, len(odd_texts())}
    assert all(0 < s.share <= 1 for x in rows.values() for s in x)
    assert identify_languages(docs.limit(0), LanguageModel([], np.zeros((1 << 16, 0)))).count() == 0


def test_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null and text rlike '[a-z]{3}'")
    rows = documents_with_language(spark, folder).where("held_out").join(known, "doc_id")
    right, total = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.95


def test_nothing_to_learn_from(spark, tmp_path):
    documents(spark, ["some text", None]).withColumn("lang", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/documents.parquet")
    assert {(r.lang_pred, r.score) for r in documents_with_language(spark, str(tmp_path)).collect()} == {("und", 0.0)}
