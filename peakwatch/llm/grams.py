"""Compares the n-grams of all documents without holding a document's text twice.

Every task hashes the n-grams of its documents and deals them into buckets by hash,
packed into arrays: equal n-grams meet in one bucket. What a bucket finds about a
document is sent to the document's own group. The number of buckets and groups
follows the size of the input, so both stay small enough for one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Mean number of n-grams in a bucket.
GRAMS_PER_BUCKET = 2_000_000
# N-grams that a task gathers before it sends them.
GRAMS_PER_MESSAGE = 1_000_000
# Bytes of a hash that travel; the bucket stands for the others.
_SENT_BYTES = 6

MESSAGE = "bucket long, grams binary, owners binary, extra binary"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def gram_hashes(words: list[bytes], length: int) -> np.ndarray:
    """64-bit hashes of all runs of ``length`` words, in order."""
    single = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(0, len(words) - length + 1)
    mixed = np.zeros(count, np.uint64)
    for i in range(length if count else 0):
        mixed ^= single[i:i + count]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def bucket_count(docs: DataFrame, text: str, grams_per_bucket: int = GRAMS_PER_BUCKET) -> int:
    """Buckets for the n-grams of ``docs``, taking six bytes of text for a word."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + size // (6 * grams_per_bucket)


def _pack(grams: np.ndarray) -> bytes:
    return np.ascontiguousarray(grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_SENT_BYTES]).tobytes()


def _unpack(sent: bytes) -> np.ndarray:
    whole = np.zeros((len(sent) // _SENT_BYTES, 8), np.uint8)
    whole[:, :_SENT_BYTES] = np.frombuffer(sent, np.uint8).reshape(-1, _SENT_BYTES)
    return whole.view("<u8").ravel()


def _to_planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their first bytes together, then their second ones and so on,
    so that unused upper bytes compress to nothing."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(sent: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(sent, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def messages(keys: np.ndarray, grams: np.ndarray, owners: np.ndarray, extra: np.ndarray) -> list[tuple]:
    """One packed message for each distinct key."""
    if not len(keys):
        return []
    order = np.argsort(keys, kind="stable")
    keys, grams, owners, extra = keys[order], grams[order], owners[order], extra[order]
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return [(int(k[0]), _pack(g), o.tobytes(), _to_planes(e)) for k, g, o, e in zip(
        np.split(keys, cuts), np.split(grams, cuts), np.split(owners, cuts), np.split(extra, cuts), strict=True)]


def opened(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams, owners and extra values of all messages of a group."""
    return (_unpack(b"".join(rows["grams"])), np.frombuffer(b"".join(rows["owners"]), np.int64),
            np.concatenate([_from_planes(sent) for sent in rows["extra"]]))


def home_of(owners: np.ndarray, groups: int) -> np.ndarray:
    """The group of each document."""
    spread = owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((spread >> np.uint64(33)) % np.uint64(groups)).astype(np.int64)


def deal(docs: DataFrame, key: str, text: str, buckets: int,
         grams_of: Callable[[str], tuple[np.ndarray, np.ndarray, int | None]],
         settle: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] | None = None) -> DataFrame:
    """Messages with the n-grams of each document, by bucket.

    ``grams_of`` gives a text's hashes, a number for each and one number for the whole
    text. The latter, unless None, goes to the document's group g in a message for bucket -1 - g.

    ``settle`` takes the hashes and owners of a message before it is sent and gives the
    places of those that go to their buckets and of those that the task can answer
    itself. The latter go straight to the documents' groups, which keeps an n-gram that
    very many documents hold from filling its bucket.
    """
    def deal_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            counts = [len(g) for g in grams]
            ids, every = np.array(owners, np.int64), np.concatenate(grams)
            holders, numbers = np.repeat(ids, counts), np.concatenate(extra).astype(np.uint32)
            rows = []
            if settle:
                asked, known = settle(every, holders)
                rows = messages(-1 - home_of(holders[known], buckets), every[known], holders[known], numbers[known])
                every, holders, numbers = every[asked], holders[asked], numbers[asked]
            rows += messages((every >> np.uint64(40)).astype(np.int64) % buckets, every, holders, numbers)
            if None not in totals:
                rows += messages(-1 - home_of(ids, buckets), np.zeros(len(ids), np.uint64), ids, np.array(totals, np.uint32))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] + 3 * [pa.binary()], strict=True)],
                names=["bucket", "grams", "owners", "extra"])

        owners, grams, extra, totals, held = [], [], [], [], 0
        for batch in batches:
            for doc_id, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                hashes, numbers, total = grams_of(content.as_py() or "")
                owners.append(doc_id)
                grams.append(hashes)
                extra.append(numbers)
                totals.append(total)
                held += len(hashes)
                if held >= GRAMS_PER_MESSAGE:
                    yield flush()
                    owners, grams, extra, totals, held = [], [], [], [], 0
        if owners:
            yield flush()

    return (docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text)
            .mapInArrow(deal_task, MESSAGE))
