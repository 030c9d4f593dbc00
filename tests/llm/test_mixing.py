import pytest
from pyspark.sql import functions as F
from tests.llm.texts import documents, odd_texts

from peakwatch.llm import mixing


def test_every_source_stays_within_one_block_of_its_target():
    for weights in ({"a": 1, "b": 1, "c": 1}, {"a": 0.7, "b": 0.2, None: 0.1}, {"a": 97, "b": 1, "c": 1, "d": 1},
                    {f"s{i}": i * i + 1 for i in range(40)}):
        quotas = mixing.slot_quotas(weights, 997)
        assert sum(quotas.values()) == 997
        served = dict.fromkeys(quotas, 0)
        for slot, (source, block, at) in enumerate(mixing.schedule(quotas)):
            assert (at, block) == (slot, served[source])
            served[source] += 1
            for name, quota in quotas.items():
                assert abs(served[name] - (slot + 1) * quota / 997) < 1
        assert served == quotas


def test_rows_are_whole_and_follow_the_weights(spark):
    rows = [(i, "big" if i % 4 else "small", 10, "x") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, block string").drop("block")
    out = mixing.mix(docs, "size", weights={"big": 1, "small": 1}, block_size=100, period=10, rows_per_chunk=300)
    ordered = out.orderBy("slot", "place").collect()
    assert sorted(r.doc_id for r in ordered) == list(range(4000))
    assert len({(r.source, r.place) for r in ordered}) == 4000
    for n in range(100, 2000, 100):  # until the small source is used up
        assert abs(sum(r.source == "small" for r in ordered[:n]) - n / 2) <= 10


@pytest.mark.parametrize("sources", [5_000, 20_000])
def test_any_number_of_sources_meets_its_weights(spark, sources):
    docs = spark.range(4 * sources).select(
        "id", F.when(F.col("id") % 2 == 0, "s0").otherwise(F.concat(F.lit("s"), 1 + F.floor(F.col("id") / 2) % (sources - 1))).alias("source"),
        F.lit(100).alias("size"), F.lit("x").alias("slot"))
    weights = {"s0": 0.5, "s1": 0.1} | {f"s{i}": 0.4 * (1 + i % 3) / (2 * (sources - 2)) for i in range(2, sources)}
    out = mixing.mix(docs, "size", key="id", weights=weights, block_size=100).groupBy("source").agg(
        F.count("*").alias("n"), F.min("slot").alias("first"), F.max("slot").alias("last")).collect()
    assert len(out) == sources and sum(r.n for r in out) == 4 * sources
    found = {r.source: r for r in out}
    # A source with share w runs its n blocks in n / w slots.
    n, last = found["s0"].n, found["s0"].last
    assert abs(n / (last + 1) - 0.5) < 0.02
    light, heavy = ([r.last - r.first for r in out if r.source not in ("s0", "s1") and r.n == 2
                     and int(r.source[1:]) % 3 == k] for k in (0, 2))
    for spans, weight in ((light, 1), (heavy, 3)):
        expected = 2 * (sources - 2) / 0.4 / weight  # from one block to the next
        assert all(abs(s / expected - 1) < 0.1 for s in spans) and spans


def test_odd_rows(spark):
    docs = documents(spark, odd_texts())
    docs = docs.unionByName(docs)
    out = mixing.mix(docs, "n_chars")
    assert out.count() == docs.count()
    assert mixing.mix(docs.limit(0), "n_chars").count() == 0
    with pytest.raises(ValueError):
        mixing.slot_quotas({"a": 1, "b": 1}, 1)
