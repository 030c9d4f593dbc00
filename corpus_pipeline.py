"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns the same columns;
the last returns pieces of training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm import boilerplate, mixing, near_duplicates, packing, quality
from peakwatch.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def without_source_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats; ``n_chars`` follows the text."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    cleaned = boilerplate.drop_boilerplate(docs.select("source", "text", others), "source")
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return cleaned.select(*[new.get(f.name, F.col("others")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once.

    Documents without an id cannot be compared and all stay. The ids of copies and of
    repeated rows are written first: Spark then knows their size, and moves the texts
    of all documents only when there are too many ids to broadcast.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    rows = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
    path = f"{new_run_dir(spark, 'copies')}/ids"
    (groups.join(rows, "doc_id").where("doc_id != component_id or rows > 1")
     .select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays")).write.parquet(path))
    listed = spark.read.parquet(path)
    repeated = docs.join(listed.where("stays"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(listed, "doc_id", "left_anti").unionByName(repeated).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that mixes the sources by weight."""
    sized = docs.select("doc_id", "source", F.length("text").alias("size"), F.struct("*").alias("document"))
    return mixing.mix(sized, "size").orderBy("slot", "place", "doc_id").select("document.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of fixed length, numbered in mixed order.

    Files are not read in the order in which they were written, so the order is made again.
    """
    return packing.pack(mixed_sources(spark, docs, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_source_boilerplate),
    ("near duplicates", one_of_each_group),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``, each to the written result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
