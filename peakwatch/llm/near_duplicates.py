"""Groups documents whose sets of five-word shingles overlap by three quarters or more.

Two sets with Jaccard similarity t share a shingle among the first
n - ceil(t n) + 1 shingles of either, whatever the order in which all shingles are
ranked. Several orders, each rare shingles first, must all agree before two sets are
compared. Equal sets are joined beforehand, and sets already known to be connected
are not compared again, so a large group of copies costs a few comparisons per copy: all
are first compared with the one whose shingles the others hold most.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm import grams
from peakwatch.llm.tables import read_table
from peakwatch.session import checkpoint_root, new_run_dir

SHINGLE_WORDS = 5
# Similarity in per cent from which two documents are linked.
PER_CENT = 75
# Rounds in which each set is compared with one leader per shared shingle.
LEADER_ROUNDS = 1

_SETS = ("doc_id long, n_shingles long, equal_key long, oddity double, shared array<long>, "
         "first_order array<long>, second_order array<int>, third_order array<int>")


def shingles(text: str) -> np.ndarray:
    """Distinct shingle hashes; a text of fewer than five words is one shingle."""
    words = text.encode("utf-8", "surrogatepass").translate(grams.LOWER).split()
    return np.unique(grams.gram_hashes(words, min(SHINGLE_WORDS, len(words)) or 1))


def shared_shingles(docs: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    """For each document its number of shingles and, if it can have a partner, the
    shingles that other documents hold too and its first ones in three orders."""
    def grams_of(content: str) -> tuple[np.ndarray, np.ndarray, int]:
        found = shingles(content)
        return found, np.zeros(len(found), np.uint32), len(found)

    def count_holders(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iat[0] < 0:
            return rows
        hashes, owners, _ = grams.opened(rows)
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, np.int64)
        holders = np.repeat(np.diff(np.r_[starts, len(hashes)]), np.diff(np.r_[starts, len(hashes)]))
        kept = np.flatnonzero(holders > 1)
        kept = kept[np.argsort(owners[kept], kind="stable")]
        return pd.DataFrame(grams.messages(-1 - grams.home_of(owners[kept], buckets), hashes[kept], owners[kept],
                                           holders[kept].astype(np.uint32)), columns=["bucket", "grams", "owners", "extra"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, owners, numbers = grams.opened(rows)
        order = np.argsort(owners, kind="stable")
        hashes, owners, numbers = hashes[order], owners[order], numbers[order].astype(np.int64)
        cuts = np.flatnonzero(np.diff(owners)) + 1
        out = []
        for own, h, n in zip(np.split(owners, cuts), np.split(hashes, cuts), np.split(numbers, cuts), strict=True):
            sizes = h == 0  # the message with the size of the set has no hash
            size, (h, at) = int(n[sizes].max(initial=0)), np.unique(h[~sizes].astype(np.int64), return_index=True)
            size, n = max(size, len(h)), n[~sizes][at]
            if not size or 100 * len(h) < PER_CENT * size:
                out.append((int(own[0]), size, None, None, None, None, None, None))
                continue
            # Shingles that only this document holds are rarest, so they take the first places.
            length = size - -(-PER_CENT * size // 100) + 1 - (size - len(h))
            firsts = [h[np.lexsort((h.astype(np.uint64) * np.uint64(odd), n))[:length]] for odd in
                      (1, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
            equal = grams.xxh3_64_intdigest(h.tobytes()) >> 1 if len(h) == size else -int(own[0]) - 1
            # Low for a text that its copies were made from: others hold all of its shingles.
            oddity = size / float(n.sum())
            # The other orders only rule pairs out, for which half of each hash is enough.
            out.append((int(own[0]), size, equal, oddity, h, firsts[0], *[f.astype(np.int32) for f in firsts[1:]]))
        return pd.DataFrame(out, columns=[c.split()[0] for c in _SETS.split(", ")])

    dealt = grams.deal(docs, key, text, buckets, grams_of)
    counted = dealt.groupBy("bucket").applyInPandas(count_holders, grams.MESSAGE)
    return counted.groupBy("bucket").applyInPandas(gather, _SETS)


def _similar(a: Column, b: Column) -> Column:
    both = F.size(F.array_intersect(a["shared"], b["shared"]))
    return 100 * both >= PER_CENT * (a["n_shingles"] + b["n_shingles"] - both)


def _possible(a: Column, b: Column, left: str) -> Column:
    """Whether two sets can be similar enough if they share at most ``left`` shingles of each."""
    most = F.least(a[left], b[left])
    return 100 * most >= PER_CENT * (a["n_shingles"] + b["n_shingles"] - most)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that agree in the other orders and are similar enough.

    Only sets that occur in a pair are moved. Their ids are written first, so that Spark
    knows their size when it chooses how to join.
    """
    pairs = pairs.checkpoint()
    path = f"{new_run_dir(pairs.sparkSession, 'pairs')}/ids"
    pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().write.parquet(path)
    packed = sets.select("doc_id", F.struct("n_shingles", "shared", "second_order", "third_order").alias("set")).join(
        pairs.sparkSession.read.parquet(path), "doc_id", "left_semi")
    both = (pairs.join(packed.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a")
            .join(packed.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b"))
    a, b = F.col("set_a"), F.col("set_b")
    agree = F.arrays_overlap(a["second_order"], b["second_order"]) & F.arrays_overlap(a["third_order"], b["third_order"])
    return both.where(F.when(agree, _similar(a, b)).otherwise(False)).select("a", "b").checkpoint()


def connect(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (doc_id, label) after merging the groups that ``links`` (a, b) connect.

    Every group takes the smallest label that it can reach; each round halves the
    remaining distance.
    """
    named = (links.join(labels.select(F.col("doc_id").alias("a"), F.col("label").alias("x")), "a")
             .join(labels.select(F.col("doc_id").alias("b"), F.col("label").alias("y")), "b").where("x != y"))
    edges = named.select("x", "y").union(named.select("y", "x")).distinct().checkpoint()
    groups = edges.select(F.col("x").alias("group")).distinct().withColumn("least", F.col("group")).checkpoint()
    while True:
        near = edges.join(groups.withColumnRenamed("group", "y"), "y").groupBy("x").agg(F.min("least").alias("near"))
        stepped = groups.join(near, groups["group"] == near["x"]).select(
            "group", F.least("least", "near").alias("next"), "least")
        jump = groups.select(F.col("group").alias("next"), F.col("least").alias("beyond"))
        stepped = stepped.join(jump, "next").select(
            "group", F.least("next", "beyond").alias("least"), (F.least("next", "beyond") != F.col("least")).alias("moved")
        ).checkpoint()
        groups = stepped.select("group", "least")
        if not stepped.where("moved").limit(1).count():
            break
    return (labels.join(groups, labels["label"] == groups["group"], "left")
            .select("doc_id", F.coalesce("least", "label").alias("label")).checkpoint())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id connected by links.

    Repeated rows of an id are one document and give one row. Rows without an id are
    left out. Null and empty texts have no shingles and no links.
    """
    checkpoint_root(docs.sparkSession)
    buckets = grams.bucket_count(docs, text)
    every = shared_shingles(docs, key, text, buckets).checkpoint()
    linkable = every.where(F.col("shared").isNotNull())
    leaders = linkable.groupBy("equal_key").agg(F.min("doc_id").alias("leader"))
    classes = linkable.select("doc_id", "equal_key").join(leaders, "equal_key").select("doc_id", "leader").checkpoint()
    sets = linkable.join(classes.where("doc_id = leader").select("doc_id"), "doc_id")
    size = F.struct("oddity", "doc_id", "n_shingles", F.size("shared").alias("n_held"))
    ranked = sets.select("doc_id", size.alias("set"), F.posexplode("first_order").alias("place", "shingle"))
    # A shingle can be the first that two sets share only if enough shingles follow it.
    ranked = ranked.withColumn("set", F.col("set").withField("n_left", F.col("set.n_held") - F.col("place"))).drop("place")
    labels = sets.select("doc_id", F.col("doc_id").alias("label")).checkpoint()

    def open_shingles(labels: DataFrame) -> DataFrame:
        """Places of first shingles that sets of different groups hold."""
        placed = ranked.join(labels, "doc_id")
        several = placed.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        return placed.join(several.select("shingle"), "shingle")

    for _ in range(LEADER_ROUNDS):
        places = open_shingles(labels)
        first = places.groupBy("shingle").agg(F.min(F.struct("set", "label")).alias("lead"))
        pairs = places.join(first, "shingle").where(
            (F.col("label") != F.col("lead")["label"]) & _possible(F.col("set"), F.col("lead")["set"], "n_held"))
        pairs = pairs.select(F.col("lead")["set"]["doc_id"].alias("a"), F.col("doc_id").alias("b")).distinct()
        labels = connect(labels, verified(pairs, linkable))
    one, other = (open_shingles(labels).select(*[F.col(c).alias(f"{c}_{side}") for c in ("shingle", "doc_id", "label", "set")])
                  for side in "ab")
    pairs = one.join(other, (F.col("shingle_a") == F.col("shingle_b")) & (F.col("doc_id_a") < F.col("doc_id_b"))
                     & (F.col("label_a") != F.col("label_b")) & _possible(F.col("set_a"), F.col("set_b"), "n_left"))
    pairs = pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()
    labels = connect(labels, verified(pairs, linkable))

    component = classes.join(labels.withColumnRenamed("doc_id", "leader"), "leader").select("doc_id", "label")
    return every.select("doc_id", "n_shingles").join(component, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies to which it belongs."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
