"""Scores texts with a model that predicts them bit by bit.

Several predictors each look up how often a bit was 0 or 1 in a hashed context: the last
two or four bytes, the word so far, and the word so far with the word before it. A
logistic mixer combines them with weights that depend on the place in the byte. The sum
over all bits is the text's log probability, and gives its bits per byte.

The model learns from all training documents. Tasks count the bits of their own texts, and
the counts are added up. A second pass fits the weights; there each bit is predicted from
the counts of all others, as if its text were new. All sums are of whole numbers, so scores
do not depend on how the table is split.

The plain word-frequency score beside it counts the words of the same documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm import grams
from peakwatch.llm.tables import read_table
from peakwatch.session import checkpoint_root

# Counters of each predictor: a fixed size, whatever the size of the corpus.
SLOT_BITS, PREDICTORS = 21, 4
# Tables of counts made for each core, however long the texts are.
TABLES_PER_CORE = 3
# Bytes that are looked at together.
SCORED_BYTES = 1 << 16
# Bytes of a long text that a later part of it sees as context.
CONTEXT_BYTES = 256
# Last bytes of a word that count as the word so far.
WORD_BYTES = 32
# Weight of every predictor before the mixer learns.
FIRST_WEIGHT = 0.4
# Added to each count, so that no bit is impossible.
UNSEEN = 0.15
# Mean number of distinct words, counted once per document, in a bucket.
WORDS_PER_BUCKET = 4_000_000
# Documents with this remainder of crc32(id) by FOLDS are held out of training.
FOLDS, HELD_OUT = 7, 2

_SUMS = np.dtype([("doc_id", "<i8"), ("tokens", "<i8"), ("known", "<i8"), ("log_counts", "<f8"), ("types", "<i8")])
# Stands between texts: the first byte is the end that is scored, the others hide the text before.
_END = bytes(6)
# Log ratios are kept as whole multiples of 1 / _RATIO_STEPS, so that the tables stay in the processor's cache.
_RATIO_STEPS = 16
# Weighted log ratios of four bits travel in one number, as multiples of 1 / _SUM_STEPS above _ZERO. Those of
# all predictors can be added without a carry from one bit to the next.
_SUM_STEPS, _ZERO = 512, 8192
# What a bit costs by the sum of its log ratios. No bit is certain.
_COSTS = np.log2(1 + np.exp(-np.clip((np.arange(1 << 16) - PREDICTORS * _ZERO) / _SUM_STEPS, -12, 12))).astype(np.float32)
# Counters of a context for the 16 values of half a byte.
_LINE = 16
# Parts in which tables of counts are added up.
_SLICE_BITS = 14
# Mean number of words of a bucket that are counted together.
_SHARE = 1 << 18
_BLANK = np.isin(np.arange(256), [0, 9, 10, 11, 12, 13, 32])
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def is_held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def contexts(data: np.ndarray) -> list[np.ndarray]:
    """A hash for each byte and predictor of what stands before that byte."""
    seen = np.concatenate([np.zeros(4, np.uint64), data.astype(np.uint64)])
    two = seen[3:-1] | seen[2:-2] << np.uint64(8)
    four = two | seen[1:-3] << np.uint64(16) | seen[:-4] << np.uint64(24)
    # Hashes of the words so far are differences of one running sum.
    base, inverse = int(_ODD), pow(int(_ODD), -1, 1 << 64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers(base, len(data)))])
    begin = np.maximum.accumulate(np.where(_BLANK[data], np.arange(1, len(data) + 1), 0))
    begin = np.concatenate([[0], begin[:-1]])
    since = np.maximum(begin, np.arange(len(data)) - WORD_BYTES)
    word = (sums[:-1] - sums[since]) * _powers(inverse, len(data) + 1)[since]
    before = np.where(begin > 0, word[begin - 1], np.uint64(0))
    mixed = []
    for number, context in enumerate((two, four, word, word * np.uint64(31) + (before ^ before >> np.uint64(29)) * _ODD)):
        context = (context + np.uint64(number + 1)) * _ODD
        mixed.append(context ^ context >> np.uint64(32))
    return mixed


def slots(data: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each half of a byte and predictor, the counters of the values that ``data`` has there."""
    bases = contexts(data)
    for half in (0, 1):
        high = data >> np.uint8(4)
        salt = (high + np.uint8(17) if half else np.uint8(1)) * _ODD
        value = (data & np.uint8(15) if half else high) + np.uint64(half << (SLOT_BITS - 1))
        for number, base in enumerate(bases):
            line = (base ^ salt) * _MIX >> np.uint64(69 - SLOT_BITS) << np.uint64(4)
            yield half, number, (line | value).view(np.int64)


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log ratios of ones to zeros before each bit of half a byte, from the counts of its values.

    The first row holds them for all, the others without one zero and without one one.
    """
    by_value = counts.reshape(-1, _LINE)
    found = np.zeros((3, *by_value.shape), np.int8)
    for bit in range(4):
        pairs = by_value.reshape(len(by_value), 1 << bit, 2, -1).sum(axis=3)
        zeros, ones = pairs[:, :, 0] + UNSEEN, pairs[:, :, 1] + UNSEEN
        for row, (less_zeros, less_ones) in enumerate(((0, 0), (1, 0), (0, 1))):
            ratio = np.log(np.maximum(ones - less_ones, UNSEEN) / np.maximum(zeros - less_zeros, UNSEEN))
            found[row, :, 1 << bit:2 << bit] = np.clip(np.rint(ratio * _RATIO_STEPS), -127, 127)
    return found.reshape(3, -1)


def by_value(if_zero: np.ndarray, if_one: np.ndarray) -> np.ndarray:
    """What stands before each of the four bits of half a byte, together for each of its values."""
    if_zero, if_one = (t.reshape(PREDICTORS, -1, _LINE) for t in (if_zero, if_one))
    found = np.empty((*if_zero.shape, 4), if_zero.dtype)
    for value in range(_LINE):
        for bit in range(4):
            known = if_one if value >> 3 - bit & 1 else if_zero
            found[:, :, value, bit] = known[:, :, 1 << bit | value >> 4 - bit]
    return found.view(f"<u{4 * found.itemsize}").reshape(PREDICTORS, -1)


def pieces(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Texts together, long ones in parts, with the number of each text and the places that it has.

    The byte after a text is its end. Bytes outside of all places are only context.
    """
    held, places = bytearray(_END), []
    for i, text in enumerate(texts):
        for start in range(0, len(text) + 1, SCORED_BYTES):
            first = max(0, start - CONTEXT_BYTES)
            part = text[first:start + SCORED_BYTES]
            is_last = start + SCORED_BYTES > len(text)
            places.append((i, len(held) + start - first, len(held) + len(part) + is_last))
            held += part + _END
            if len(held) >= SCORED_BYTES:
                yield np.frombuffer(bytes(held), np.uint8), places
                held, places = bytearray(_END), []
    if places:
        yield np.frombuffer(bytes(held), np.uint8), places


def _context_only(data: np.ndarray, places: list[tuple[int, int, int]]) -> np.ndarray:
    others = np.ones(len(data), bool)
    for _, begin, end in places:
        others[begin:end] = False
    return np.flatnonzero(others)


def count_values(texts: Iterable[bytes]) -> np.ndarray:
    """How often each value of half a byte stands in each context, by predictor and slot."""
    counts = np.zeros((PREDICTORS, 1 << SLOT_BITS), np.int64)
    for data, places in pieces(texts):
        others = _context_only(data, places)
        for _, number, slot in slots(data):
            np.add.at(counts[number], slot, np.int64(1))
            np.subtract.at(counts[number], slot[others], np.int64(1))
    return counts


class TextModel:
    """Log ratios of ones to zeros by predictor and slot, and the weights that mix them."""

    def __init__(self) -> None:
        self.weights = np.full((8, PREDICTORS), FIRST_WEIGHT)
        # Of all texts, and without the zero or the one that is predicted.
        self.ratios, self.without_zero, self.without_one = np.zeros((3, PREDICTORS, 1 << SLOT_BITS), np.int8)

    @cached_property
    def weighted(self) -> np.ndarray:
        """Weighted log ratios for the bits of each value."""
        places = np.array([0, 0, 1, 1, *4 * [2], *8 * [3]])
        weights = np.stack([self.weights[places], self.weights[4 + places]]).transpose(2, 0, 1)[:, :, None]
        ratios = self.ratios.reshape(PREDICTORS, 2, -1, _LINE) * (weights * (_SUM_STEPS / _RATIO_STEPS)).astype(np.float32)
        ratios = np.clip(np.rint(ratios), 1 - _ZERO, _ZERO - 1).astype(np.int16)
        return by_value((_ZERO - ratios).view(np.uint16), (_ZERO + ratios).view(np.uint16))

    @cached_property
    def others(self) -> np.ndarray:
        """Log ratios in favour of the bits of each value, from the counts of all other bits."""
        return by_value(-self.without_zero, self.without_one)

    def bits(self, data: np.ndarray) -> np.ndarray:
        """The bits that each byte of ``data`` costs after those before it."""
        sums = np.zeros((2, len(data)), np.uint64)
        for half, number, slot in slots(data):
            sums[half] += self.weighted[number].take(slot, mode="clip")
        cost = _COSTS.take(sums.view(np.uint16).reshape(2, -1, 4), mode="clip")
        halves = cost[0] + cost[1]
        return halves[:, 0] + halves[:, 1] + halves[:, 2] + halves[:, 3]

    def slopes(self, texts: Iterable[bytes]) -> np.ndarray:
        """For each place in a byte, how the cost of the texts falls with the weights and, below, how fast that ends at most.

        The second part belongs to the parabola that touches the cost at the first weights and is nowhere below it.
        """
        sums = (np.arange(-128 * PREDICTORS, 128 * PREDICTORS + 1) + 1e-6) * (FIRST_WEIGHT / _RATIO_STEPS)
        tables = [np.rint(4096 * t) for t in (1 / (1 + np.exp(sums)), np.tanh(sums / 2) / (2 * sums))]
        found = np.zeros((8, 1 + PREDICTORS, PREDICTORS))
        for data, places in pieces(texts):
            ratios = np.empty((2, PREDICTORS, len(data)), np.uint32)
            for half, number, slot in slots(data):
                self.others[number].take(slot, out=ratios[half, number], mode="clip")
            ratios[:, :, _context_only(data, places)] = 0
            each = ratios.view(np.int8).reshape(2, PREDICTORS, -1, 4)
            for place in range(8):
                own = each[place // 4, :, :, place % 4].astype(np.float64)
                at = (own.sum(axis=0) + 128 * PREDICTORS).astype(np.int64)
                found[place, 0] += own @ tables[0].take(at, mode="clip")
                found[place, 1:] += (own * tables[1].take(at, mode="clip")) @ own.T
        return found

    def set_ratios(self, tables: np.ndarray) -> None:
        self.ratios, self.without_zero, self.without_one = tables.reshape(3, PREDICTORS, -1)

    def set_weights(self, slopes: np.ndarray) -> None:
        """Takes the weights at which the parabola is least: no others are as sure to cost less than the first ones."""
        # A few bits' worth of trust in the first weights decides where there are no texts.
        bends = slopes[:, 1:] / _RATIO_STEPS + 4096 * _RATIO_STEPS * np.eye(PREDICTORS)
        self.weights = FIRST_WEIGHT + np.linalg.solve(bends, slopes[:, 0, :, None])[:, :, 0]

    def learn(self, texts: Iterable[bytes]) -> None:
        texts = list(texts)
        self.set_ratios(log_ratios(count_values(texts)))
        self.set_weights(self.slopes(texts))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The bits that each text and its end cost. Long texts are scored part by part."""
        totals = np.zeros(len(texts))
        for data, places in pieces(texts):
            cost = np.cumsum(self.bits(data), dtype=np.float64)
            for i, begin, end in places:
                totals[i] += cost[end - 1] - cost[begin - 1]
        return totals


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for text in batch.column(0):
            yield (text.as_py() or "").encode("utf-8", "surrogatepass").translate(grams.LOWER)


def learn_texts(rows: DataFrame) -> TextModel:
    """A model of the column ``text`` of all ``rows``."""
    context = rows.sparkSession.sparkContext
    texts = rows.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in enumerate(count_values(_texts(batches)).reshape(-1, 1 << _SLICE_BITS)):
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([part.tobytes()])], names=["part", "counts"])

    def add_up(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SLICE_BITS, np.int64)
        for batch in tables:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("part")[:1], pa.array([log_ratios(total).tobytes()])], names=["part", "ratios"])

    # Tables are as large as the model, so there are only as many as keep all cores busy.
    counted = texts.coalesce(TABLES_PER_CORE * context.defaultParallelism).mapInArrow(count, "part long, counts binary")
    ratios = {row.part: row.ratios for row in counted.groupBy("part").applyInArrow(add_up, "part long, ratios binary").collect()}
    model = TextModel()
    if not ratios:
        return model
    model.set_ratios(np.concatenate([np.frombuffer(ratios[n], np.int8).reshape(3, -1) for n in sorted(ratios)], axis=1))
    shared = context.broadcast(model)

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([shared.value.slopes(_texts(batches)).tobytes()])], names=["slopes"])

    parts = texts.mapInArrow(slopes, "slopes binary").collect()
    model.set_weights(sum(np.frombuffer(row.slopes).reshape(8, 1 + PREDICTORS, PREDICTORS) for row in parts))
    return model


def model_scores(rows: DataFrame, model: TextModel) -> DataFrame:
    """``doc_id``, ``bits``, ``bytes`` and the number of ``rows`` of each document, ends included."""
    shared = rows.sparkSession.sparkContext.broadcast((model.ratios, model.weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = TextModel()
        own.ratios, own.weights = shared.value
        for batch in batches:
            waiting, held, begin = [], 0, 0
            for i, content in enumerate(batch.column(1)):
                waiting.append((content.as_py() or "").encode("utf-8", "surrogatepass").translate(grams.LOWER))
                held += len(waiting[-1])
                if held >= 64 * SCORED_BYTES or i + 1 == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[begin:i + 1], pa.array(own.score(waiting)), pa.array([len(t) + 1 for t in waiting])],
                        names=["doc_id", "bits", "bytes"])
                    waiting, held, begin = [], 0, i + 1

    return rows.select("doc_id", "text").mapInArrow(score, "doc_id long, bits double, bytes long").groupBy("doc_id").agg(
        F.sum("bits").alias("bits"), F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))


def word_counts(text: str) -> tuple[np.ndarray, np.ndarray, None]:
    """Hashes of a text's distinct lower-case words and how often each occurs."""
    counts = Counter(text.encode("utf-8", "surrogatepass").translate(grams.LOWER).split())
    return (np.fromiter(map(grams.xxh3_64_intdigest, counts), np.uint64, len(counts)),
            np.fromiter(counts.values(), np.int64, len(counts)), None)


def bucket_sums(dealt: pd.DataFrame) -> np.ndarray:
    """What the words of a bucket add to the sums of each of its documents.

    Words are counted share by share, so that memory holds little more than the bucket itself.
    """
    hashes, owners, times = grams.opened(dealt)
    ids = np.unique(owners)
    docs = np.empty(len(owners), np.int32)
    for begin in range(0, len(owners), _SHARE):
        docs[begin:begin + _SHARE] = np.searchsorted(ids, owners[begin:begin + _SHARE])
    del owners
    training = np.array([zlib.crc32(str(i).encode()) % FOLDS != HELD_OUT for i in ids.tolist()])
    sums = np.zeros(len(ids), _SUMS)
    sums["doc_id"] = ids
    shares = 1 + len(hashes) // _SHARE
    share_of = (hashes % np.uint64(shares)).astype(np.int32)
    for share in range(shares):
        own = np.flatnonzero(share_of == share)
        _, word = np.unique(hashes[own], return_inverse=True)
        doc, often = docs[own], times[own]
        count = np.bincount(word, often * training[doc])
        sums["tokens"] += np.bincount(doc, often, len(ids)).astype(np.int64)
        sums["known"] += np.bincount(doc, often * (count[word] > 0), len(ids)).astype(np.int64)
        sums["log_counts"] += np.bincount(doc, often * np.log10(count + 1)[word], len(ids))
        sums["types"][0] += (count > 0).sum()
    return sums


def word_sums(rows: DataFrame) -> DataFrame:
    """Of each document with a word: ``tokens``, ``known`` ones and the sum of ``log_counts`` over them.

    ``types`` adds up to the number of distinct training words.
    """
    buckets = grams.bucket_count(rows, "text", WORDS_PER_BUCKET)

    def count_bucket(dealt: pd.DataFrame) -> pd.DataFrame:
        sums = bucket_sums(dealt)
        ids = sums["doc_id"]
        # What a bucket knows of many documents travels together, to the group of each document.
        home = grams.home_of(ids, buckets)
        order = np.argsort(home, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(home[order])) + 1)
        return pd.DataFrame({"home": [int(home[p[0]]) for p in parts], "sums": [sums[p].tobytes() for p in parts]})

    def add_up(sent: pd.DataFrame) -> pd.DataFrame:
        sums = np.frombuffer(b"".join(sent["sums"]), _SUMS)
        ids, doc = np.unique(sums["doc_id"], return_inverse=True)
        return pd.DataFrame({"doc_id": ids} | {
            c: np.bincount(doc, sums[c]).astype(_SUMS[c]) for c in ("tokens", "known", "log_counts", "types")})

    return (grams.deal(rows, "doc_id", "text", buckets, word_counts)
            .groupBy("bucket").applyInPandas(count_bucket, "home long, sums binary")
            .groupBy("home").applyInPandas(add_up, "doc_id long, tokens long, known long, log_counts double, types long"))


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts, the plain word-frequency score and the model's score of every document.

    Scores are log10 probabilities; ``bits_per_byte`` is the model's for each byte. A null
    or empty text is just its end. Rows with the same id are parts of one document; rows
    without an id are left out.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    scored = model_scores(rows, learn_texts(rows.where(~is_held_out(F.col("doc_id")))))
    sums = scored.join(word_sums(rows), "doc_id", "left").checkpoint()
    # Every row ends once. Ends count as a word that all training rows hold.
    training = ~is_held_out(F.col("doc_id"))
    tokens = F.coalesce("tokens", F.lit(0)) + F.col("rows")
    total, ends, types = sums.agg(F.sum(F.when(training, tokens)), F.sum(F.when(training, F.col("rows"))), F.sum("types")).first()
    total, ends, types = total or 0, ends or 0, (types or 0) + bool(ends)
    log_counts = F.coalesce("log_counts", F.lit(0.0)) + F.col("rows") * float(np.log10(ends + 1))
    return sums.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), tokens.alias("n_tokens"),
        (F.coalesce("known", F.lit(0)) + F.when(F.lit(ends > 0), F.col("rows")).otherwise(0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_counts - tokens * float(np.log10(total + types + 1))).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"), (F.col("bits") / F.col("bytes")).alias("bits_per_byte"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its scores; about one document in seven is held out of training."""
    return score_texts(read_table(spark, folder, "documents"))
