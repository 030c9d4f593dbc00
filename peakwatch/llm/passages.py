"""Removes passages that an earlier document already holds.

A passage is any run of 13 words or more. The hashes of all 13-word windows meet in
buckets, where every document but the first holder of a window learns that the window
is a repetition. Overlapping repetitions together make the maximal removed spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm import grams
from peakwatch.llm.tables import read_table

# Words from which a repeated passage is removed.
WINDOW_WORDS = 13


def words_and_windows(text: str, window: int) -> tuple[list[bytes], np.ndarray]:
    words = text.encode("utf-8", "surrogatepass").split()
    return words, grams.gram_hashes(words, window)


def first_and_later(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the smallest owner of each hash, and of all larger owners."""
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    first = np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)]
    later = owners > owners[first][np.cumsum(first) - 1]
    return np.sort(order[first]), np.sort(order[later])


def repeated_windows(docs: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """``doc_id`` and the hashes of its windows that a document with a smaller id holds.

    Each task sends only its first holder of a window to the window's bucket. Eight more
    bits of a hash travel as its number, so that 56 bits and the bucket tell windows apart.
    """
    buckets = grams.bucket_count(docs, text)

    def grams_of(content: str) -> tuple[np.ndarray, np.ndarray, None]:
        found = np.unique(words_and_windows(content, window)[1])
        return found, found >> np.uint64(48) & np.uint64(255), None

    def later_holders(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iat[0] < 0:
            return rows
        hashes, owners, upper = grams.opened(rows)
        _, later = first_and_later(hashes | upper.astype(np.uint64) << np.uint64(48), owners)
        return pd.DataFrame(grams.messages(-1 - grams.home_of(owners[later], buckets), hashes[later], owners[later],
                                           upper[later]), columns=["bucket", "grams", "owners", "extra"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, owners, _ = grams.opened(rows)
        order = np.argsort(owners, kind="stable")
        hashes, owners = hashes[order], owners[order]
        cuts = np.flatnonzero(np.diff(owners)) + 1
        return pd.DataFrame([(int(o[0]), h.tobytes()) for o, h in zip(
            np.split(owners, cuts), np.split(hashes, cuts), strict=True)], columns=["doc_id", "repeated"])

    return (grams.deal(docs, key, text, buckets, grams_of, first_and_later)
            .groupBy("bucket").applyInPandas(later_holders, grams.MESSAGE)
            .groupBy("bucket").applyInPandas(gather, "doc_id long, repeated binary"))


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                              window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words joined by single spaces.

    One row per row. Rows with the same id never count as repetitions of each other;
    rows without an id keep all words and do not count as earlier documents. A null
    or empty text has no words.
    """
    def cut_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for content, repeated in zip(batch.column(1), batch.column(2), strict=True):
                known = repeated.as_py()
                words = (content.as_py() or "").encode("utf-8", "surrogatepass").split()
                totals.append(len(words))
                stays = np.ones(len(words), bool)
                if known:
                    sent = grams.gram_hashes(words, window) & np.uint64((1 << 48) - 1)
                    starts = np.flatnonzero(np.isin(sent, np.frombuffer(known, np.uint64)))
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[starts] += 1
                    edges[starts + window] -= 1
                    stays = np.cumsum(edges)[:-1] == 0
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(w for w, s in zip(words, stays.tolist(), strict=True) if s) if removed[-1]
                            else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.join(repeated_windows(docs, key, text, window), "doc_id", "left").mapInArrow(
        cut_task, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    return without_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
