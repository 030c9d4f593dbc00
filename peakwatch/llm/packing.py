"""Packs tokenised documents into training sequences of a fixed length.

Each task keeps a fixed number of open sequences and puts every document into the
one that it fills best. When none has room, the fullest is closed. What is left
open at the end of the tasks is merged once more.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm.tables import read_table
from peakwatch.session import checkpoint_root

# Tokens per sequence.
CAPACITY = 2_048
# Sequences that a task keeps open.
OPEN_SEQUENCES = 64
# Tasks whose open sequences are merged together.
TASKS_PER_MERGE = 64
# Token that closes every document.
END_ID = 1
# Words whose token ids a Python worker remembers.
CACHED_WORDS = 400_000

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, open boolean, task long")

_PLAIN_WORD = re.compile(rb"([A-Za-z]+)([.,]?)")
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts by a vocabulary that never joins two words.

    Texts are split at ASCII white space and the ids of each word are remembered as
    little-endian 32-bit numbers. Plain ASCII words need neither normalising nor
    byte mapping and go straight to the merges.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def _encode(self, word: bytes) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain:
            ids = [token.id for part in plain.groups() if part for token in self.model.tokenize(part.lower().decode())]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def __call__(self, text: str) -> bytes:
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        words = text.encode().split()  # at ASCII white space only
        for word in set(words).difference(known):
            known[word] = self._encode(word)
        return b"".join(map(known.__getitem__, words))


def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder for a vocabulary file, kept for later tasks of the same worker."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = WordEncoder(vocabulary)
    return _encoders[vocabulary]


class OpenSequences:
    """A bounded set of part-filled sequences, sorted by free room."""

    def __init__(self, limit: int, capacity: int, new_id: Callable[[], int], close: Callable[[int], None]):
        self.limit, self.capacity, self.new_id, self.close = limit, capacity, new_id, close
        self.room: list[tuple[int, int]] = []

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for ``length`` tokens: best fit, else a new sequence."""
        i = bisect_left(self.room, (length, -1))
        if i == len(self.room):
            if len(self.room) == self.limit:
                self.close(self.room.pop(0)[1])
            free, sequence = self.capacity, self.new_id()
        else:
            free, sequence = self.room.pop(i)
        if free > length:
            insort(self.room, (free - length, sequence))
        else:
            self.close(sequence)
        return sequence, self.capacity - free


def pack(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id", keep_ids: bool = True,
         capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES,
         tasks_per_merge: int = TASKS_PER_MERGE) -> DataFrame:
    """Pieces of documents with their sequence and offset; with ``keep_ids`` also the token ids.

    A document is cut only where it exceeds ``capacity``; an end token follows its
    last word. A null text is an empty document of one token. Repeated rows and null
    keys are documents like any other.
    """
    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(vocabulary)
        task = TaskContext.get().partitionId()
        made = iter(range(task << 36, (task + 1) << 36))
        closed: set[int] = set()
        windows = OpenSequences(open_sequences, capacity, made.__next__, closed.add)
        waiting: dict[int, list[tuple]] = {}
        ready: list[tuple] = []

        def batch(rows: list[tuple], is_open: bool) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 8
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
            arrays += [pa.array([is_open] * len(rows), pa.bool_()), pa.array([task] * len(rows), pa.int64())]
            names = [field.split()[0] for field in PIECES.split(", ")]
            if keep_ids:
                arrays.append(pa.array(columns[7], pa.binary()))
                names.append("ids")
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for rows in batches:
            for doc_id, content in zip(rows.column(0), rows.column(1), strict=True):
                ids = encode(content.as_py() or "") + END_ID.to_bytes(4, "little")
                tokens = len(ids) // 4
                for start in range(0, tokens, capacity):
                    part = ids[4 * start:4 * (start + capacity)]
                    sequence, offset = windows.place(len(part) // 4)
                    waiting.setdefault(sequence, []).append(
                        (doc_id.as_py(), start, len(part) // 4, zlib.crc32(part), tokens, sequence, offset,
                         part if keep_ids else None))
                for sequence in closed:
                    ready += waiting.pop(sequence)
                closed.clear()
                if len(ready) >= 1_000:
                    yield batch(ready, False)
                    ready = []
        yield batch(ready, False)
        yield batch([row for pieces in waiting.values() for row in pieces], True)

    def merge_open(pieces: pd.DataFrame) -> pd.DataFrame:
        """Fills sequences with whole part-filled ones, the longest first."""
        filled = pieces.groupby("sequence_id")["length"].sum().sort_values(ascending=False, kind="stable")
        names = iter(filled.index)
        windows = OpenSequences(len(filled), capacity, names.__next__, lambda sequence: None)
        moved = {old: windows.place(int(length)) for old, length in filled.items()}
        pieces["offset"] += pieces["sequence_id"].map(lambda s: moved[s][1])
        pieces["sequence_id"] = pieces["sequence_id"].map(lambda s: moved[s][0])
        return pieces

    spark = docs.sparkSession
    checkpoint_root(spark)
    schema = PIECES + (", ids binary" if keep_ids else "")
    pieces = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        pack_task, schema).checkpoint()
    merged = pieces.where("open").groupBy(F.floor(F.col("task") / tasks_per_merge)).applyInPandas(merge_open, schema)
    return pieces.where("not open").unionByName(merged).drop("open", "task")


def packed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents"), vocabulary, keep_ids=False)
