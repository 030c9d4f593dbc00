"""Tells which languages a text is written in, and how much of it is in each.

Labelled texts give every language a distribution over groups of three letters. A text
is taken as a mixture: expectation maximisation finds the shares of the languages under
which its letters are most likely. Another language always fits a little better, so each
one has to pay for itself: the set with the best likelihood after a penalty is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm.tables import read_table

# Labelled texts that are learned from for each language, on average; a fixed amount tells
# letters apart as well as any number of texts. They are drawn by a hash of the whole row.
LEARN_TEXTS = 4_000
# Letters in a group, and numbers that groups are hashed to.
GROUP_LETTERS, GROUPS = 3, 1 << 16
# Added to each count, so that no group is impossible.
UNSEEN = 0.1
# Steps of expectation maximisation at most, and the change of shares that ends it.
STEPS, SETTLED = 40, 1e-3
# Documents with this remainder of crc32(id) by FOLDS are held out of learning.
FOLDS, HELD_OUT = 4, 2

UNKNOWN = "und"
_letters: list[np.ndarray] = []


def is_letter(points: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0][points]


def letter_groups(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the groups around each letter and how often they occur; all other characters are alike."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.pad(np.where(is_letter(points), points, 0), 1).astype(np.uint64)
    before, middle, after = points[:-2], points[1:-1], points[2:]
    mixed = ((before * np.uint64(0x1F123BB5) + middle) * np.uint64(0x5851F42D) + after) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique((mixed >> np.uint64(48))[middle > 0].astype(np.int64), return_counts=True)


@dataclass
class LanguageModel:
    """Languages and the log probability of each group (rows) in each of them (columns)."""
    languages: list[str]
    log_chances: np.ndarray

    def identify(self, text: str | None) -> list[tuple[str, float]]:
        """The languages of a text with their shares, the largest first; none without a letter."""
        groups, times = letter_groups(text or "")
        if not len(groups) or not self.languages:
            return []
        logs = self.log_chances[groups]
        top = logs.max(axis=1)
        chances, constant = np.exp(logs - top[:, None]), float(times @ top)
        # A letter is in several groups, so likelihoods count it as often.
        penalty = GROUP_LETTERS * np.log(times.sum()) / 2
        alone = times @ logs
        kept = np.arange(len(self.languages))
        shares, likelihood = mixture(chances, times)
        if alone.max() >= likelihood + constant - penalty:  # then no other set can be better
            return [(self.languages[int(alone.argmax())], 1.0)]
        while len(kept) > 1:
            fewer = np.delete(kept, shares.argmin())
            new_shares, new_likelihood = mixture(chances[:, fewer], times)
            if new_likelihood < likelihood - penalty:
                break
            kept, shares, likelihood = fewer, new_shares, new_likelihood
        return [(self.languages[kept[i]], float(shares[i])) for i in np.argsort(-shares, kind="stable")]


def mixture(chances: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, float]:
    """The most likely shares of the columns, and the log likelihood with them."""
    total, shares = times.sum(), np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(STEPS if len(shares) > 1 else 0):
        old = shares
        shares = shares * (times / (chances @ shares) @ chances) / total
        if np.abs(shares - old).max() < SETTLED:
            break
    with np.errstate(divide="ignore"):
        return shares / shares.sum(), float(times @ np.log(chances @ shares))


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """A model of all values of ``language``, from about ``LEARN_TEXTS`` whole texts of each."""
    rows = docs.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language"),
                       F.xxhash64(*docs.columns).alias("draw")).where("text is not null and language is not null")
    counts = {r.language: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((GROUPS, 0)))
    drawn = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, LEARN_TEXTS / n))])
    sample = rows.where(F.pmod("draw", F.lit(1 << 20)) < F.element_at(drawn, F.col("language")) * (1 << 20))

    def count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for content, name in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                groups, times = letter_groups(content.as_py())
                sums.setdefault(name, np.zeros(GROUPS, np.int64))[groups] += times
        for name, times in sums.items():
            groups = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(groups), pa.string()), pa.array(groups), pa.array(times[groups])],
                names=["language", "letters", "n"])

    learned: pd.DataFrame = (sample.select("text", "language").mapInArrow(count_groups, "language string, letters long, n long")
                             .groupBy("language", "letters").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(set(learned["language"]))
    times = np.full((GROUPS, len(names)), UNSEEN)
    times[learned["letters"].to_numpy(int), np.searchsorted(names, learned["language"].to_numpy(str))] += learned["n"]
    return LanguageModel(names, np.log(times / times.sum(axis=0)))


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ``languages`` of each text, a list of ``language`` and ``share``, the largest first.

    One row per row. The list is empty for a null text and one without letters. Only the
    text decides; the model holds ``GROUPS`` numbers for each language and goes to all tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("language", pa.string()), ("share", pa.float64())]))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"language": n, "share": s} for n, s in shared.value.identify(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["key", "languages"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(
        identify, f"key {rows.schema['key'].dataType.simpleString()}, languages array<struct<language: string, share: double>>"
    ).withColumnRenamed("key", key)


def is_held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def documents_with_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its main language; about one in four is held out of learning."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    main = F.try_element_at("languages", F.lit(1))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.coalesce(main["language"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")
