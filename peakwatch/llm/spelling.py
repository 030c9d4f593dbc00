"""Groups the spelling variants of words: rare forms next to a much more frequent one.

Two words are near if one inserted, deleted or replaced letter tells them apart. Their
letter counts then differ by one or two in all, so products of blocks of letter counts
give the few pairs worth a comparison. Only words of equal or neighbouring length that
share their first or last half can be near: they meet by this half. A half that very
many words share is split, and each two of its parts meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.session import new_run_dir

# Letters and occurrences that a word has at least.
LEAST_LETTERS, LEAST_OCCURRENCES = 6, 5
# How many times as frequent as a word the form that it belongs to is at least.
TIMES_AS_FREQUENT = 5
# Words with a common half that meet in one part, and rows of a block of letter counts.
PART_WORDS, BLOCK_ROWS = 4_096, 256
# Columns of letter counts. Letters that share one only let more pairs through.
MOST_LETTERS = 256

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_with_letters(text: Column, letters: str, least: int = LEAST_LETTERS) -> Column:
    """The longest runs of ``letters``, the inside of a character class, of ``least`` or more."""
    return F.regexp_extract_all(text, F.lit(f"([{letters}]{{{least},}})"), 1)


def in_small_letters(word: Column) -> Column:
    """The word with A to Z in lower case and all else unchanged."""
    return F.translate(word, CAPITALS, SMALL)


def one_edit_apart(one: str, other: str) -> bool:
    """Whether one inserted, deleted or replaced character makes two different words equal."""
    if len(one) > len(other):
        one, other = other, one
    at = next((i for i, (x, y) in enumerate(zip(one, other, strict=False)) if x != y), len(one))
    return one[at + (len(one) == len(other)):] == other[at + 1:]


def letter_counts(words: list[str]) -> np.ndarray:
    """A row for each word with the number of each of its letters."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.unique(points, return_inverse=True)[1] % MOST_LETTERS
    width = int(letters.max(initial=0)) + 1
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * width + letters, minlength=len(words) * width).reshape(-1, width).astype(np.float32)


def near_pairs(rows: pd.DataFrame) -> list[tuple[int, int]]:
    """Places of near words with a common half in ``rows``, which are sorted by ``meeting``."""
    words, shorter, at_end, part, cross = (rows[c].tolist() for c in ("word", "shorter", "at_end", "part", "cross"))
    meeting = np.cumsum((rows["meeting"] != rows["meeting"].shift()).to_numpy())
    ends = np.searchsorted(meeting, meeting, side="right")
    counts = letter_counts(words)
    squares = (counts ** 2).sum(axis=1)
    found = []
    for start in range(0, len(words), BLOCK_ROWS):
        stop = min(start + BLOCK_ROWS, len(words))
        end = ends[stop - 1]
        distances = squares[start:stop, None] + squares[start:end] - 2 * (counts[start:stop] @ counts[start:end].T)
        close = (distances <= 2) & (meeting[start:stop, None] == meeting[start:end])
        for i, j in zip(*(x.tolist() for x in np.nonzero(np.triu(close, 1))), strict=True):
            i, j = start + i, start + j
            one, other, least = words[i], words[j], shorter[i]
            # Longer words of this meeting have one of their own. Parts of a split half
            # meet with themselves elsewhere, and words that share both halves by the first.
            if (min(len(one), len(other)) == least and cross[i] == (part[i] != part[j])
                    and not (at_end[i] and one[:least // 2] == other[:least // 2]) and one_edit_apart(one, other)):
                found.append((i, j))
    return found


def _meetings(counted: DataFrame) -> DataFrame:
    """Each word once for every half by which it can meet a near word, split halves included."""
    def meeting(shorter: Column, at_end: bool) -> Column:
        half = F.floor(shorter / 2).cast("int")
        common = F.right("word", shorter - half) if at_end else F.substring(F.col("word"), F.lit(1), half)
        return F.struct(shorter.cast("int").alias("shorter"), F.lit(at_end).alias("at_end"), common.alias("common"))

    length = F.length("word")
    halves = counted.select("word", "n", F.explode(F.array(
        *[meeting(length - less, at_end) for less in (0, 1) for at_end in (False, True)])).alias("half"))
    halves = halves.select("word", "n", "half.*")
    key = ["shorter", "at_end", "common"]
    crowded = (halves.groupBy(key).count().where(F.col("count") > PART_WORDS)
               .select(*key, F.ceil(F.col("count") / PART_WORDS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    placed = halves.join(crowded, key, "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
    each = placed.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    return each.select("word", "n", "shorter", "at_end", "part", (F.col("part") != F.col("other")).alias("cross"),
                       F.concat_ws(" ", "shorter", "at_end", low, high, "common").alias("meeting"))


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for each word and each near word, from distinct ``word`` and ``n``."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # The last meeting may go on in the next batch.
            whole = int((rows["meeting"] != rows["meeting"].iat[-1]).sum())
            rest = rows.iloc[whole:].reset_index(drop=True)
            if whole:
                yield both_ways(rows.iloc[:whole])
        if rest is not None:
            yield both_ways(rest)

    def both_ways(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = np.array(near_pairs(rows), np.int64).reshape(-1, 2)
        one, other = np.r_[pairs[:, 0], pairs[:, 1]], np.r_[pairs[:, 1], pairs[:, 0]]
        words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        return pd.DataFrame({"word": words[one], "near": words[other], "near_n": n[other]})

    return (_meetings(counted).repartition("meeting").sortWithinPartitions("meeting")
            .mapInPandas(compare, "word string, near string, near_n long"))


def last_forms(links: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``: where its forms lead in the end, from ``word`` and ``form``.

    A form is several times as frequent as its word, so forms never lead back. Each step
    doubles the distance looked ahead and is written to ``folder``.
    """
    spark, step = links.sparkSession, 0
    reached = links.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        path = f"{folder}/roots-{step}"
        (reached.join(further, "root", "left")
         .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
         .write.parquet(path))
        reached, step = spark.read.parquet(path), step + 1
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_n: int = LEAST_OCCURRENCES,
                      times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Every frequent word with the form that it is a variant of, from one row for each occurrence.

    ``words`` has a column ``word``; other columns are ignored, as are null and short
    words. Returns ``word``, its ``form``: the near word with the largest count, if that
    is at least ``times`` as large as its own, the first in code-point order of equals;
    ``root``: the last of the forms reached from it, or itself; ``n``, ``n_near``: the
    number of near words, and ``form_n``. Without a form, ``form`` and ``form_n`` are null.
    """
    spark = words.sparkSession
    folder = new_run_dir(spark, "spelling")
    (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
     .where(F.col("n") >= least_n).write.parquet(f"{folder}/words"))
    counted = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    (counted.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n"))
     .write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    roots = last_forms(forms.where("form is not null"), folder)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
