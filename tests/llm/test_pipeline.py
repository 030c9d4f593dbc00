from tests.llm.texts import SCHEMA, odd_texts, saved

import corpus_pipeline
from peakwatch.llm import mixing, packing

SENTENCES = ["The council met on Tuesday and agreed to publish its minutes within a week.",
             "Nobody objected to the plan, although two members had asked for more time.",
             "Rain fell over the northern hills while farmers waited for a dry afternoon."]


def article(n: int) -> str:
    return f"Shared notice\nReport {n} from district {n * 7}. " + " ".join(
        f"{s[:-1]} in year {n * 31 + i}." for i, s in enumerate(SENTENCES))


def test_all_stages_on_odd_documents(spark, tmp_path):
    texts = odd_texts() + [article(n) for n in range(40)] + [article(3), article(3) + " Really."]
    folder = saved(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    articles = set(range(12, 52))
    assert articles | {52, 53} <= set(kept["quality rules"]) and not {0, 1, 2, 3, 6} & set(kept["quality rules"])
    assert not any("Shared notice" in t for i, t in kept["line dedup"].items() if i % 4)
    assert set(kept["near duplicates"]) >= articles and not {52, 53} & set(kept["near duplicates"])
    assert kept["source mixing"] == kept["near duplicates"]


def test_columns_of_the_documents_may_have_any_name(spark, tmp_path):
    names = ["slot", "block", "place", "size", "lines_removed", "_kept", "kept", "page", "host", "others", "document", "rows", "stays"]
    docs = spark.createDataFrame([(i, article(i), "en", "a", 1) for i in range(9)], SCHEMA)
    docs = docs.selectExpr("*", *[f"doc_id + {i} AS {name}" for i, name in enumerate(names)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    rows = docs.collect()
    assert len(rows) == 9 and all(r[name] == r.doc_id + i for r in rows for i, name in enumerate(names))


def test_run_packs_what_is_left(spark, tmp_path):
    folder = saved(spark, tmp_path, [article(n) for n in range(12)])
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(range(12))
    empty = tmp_path / "empty"
    assert corpus_pipeline.run(spark, saved(spark, empty, [])).count() == 0


def test_sequences_follow_the_mixed_order_of_several_files(spark, tmp_path):
    text = "the " * (packing.CAPACITY - 1)  # fills a sequence together with its end token
    docs = spark.createDataFrame([(i, text, "en", "a" if i < 60 else "b", len(text)) for i in range(90)], SCHEMA)
    mixed = mixing.mix(docs, "n_chars").orderBy("slot", "place", "doc_id")
    order = [r.doc_id for r in mixed.collect()]
    mixed.select(docs.columns).repartition(7, "doc_id").write.parquet(f"{tmp_path}/mixed")
    packed = corpus_pipeline.packed_sequences(spark, spark.read.parquet(f"{tmp_path}/mixed"), str(tmp_path))
    assert [r.doc_id for r in packed.orderBy("sequence_id").select("doc_id").collect()] == order
