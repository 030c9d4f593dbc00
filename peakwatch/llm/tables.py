"""Readers and column helpers that the text jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A run of the ASCII white space that separates words: space and \t \n \v \f \r.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it.

    Inside higher-order functions Spark would otherwise evaluate ``value`` again
    for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")
