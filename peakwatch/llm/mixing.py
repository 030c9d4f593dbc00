"""Orders documents so that sources are mixed to target weights throughout.

Each source is a stream of equally large blocks. Block k of a source with share w
of the slots may not run before slot floor(k / w) and must run before slot
ceil((k + 1) / w). Serving the released block with the earliest deadline in every
slot keeps each source within one block of its target at any point of the output.

The order repeats after ``PERIOD`` slots, so only one period is worked out; every
document then finds its own slot with arithmetic and no task sees all blocks.

There may be any number of sources. Those with a small share are scheduled together with
others of nearly the same weight, as one source whose blocks they take in turns.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakwatch.llm.tables import read_table

# Slots after which the order repeats; shares are whole multiples of 1 / PERIOD.
PERIOD = 10_000
# Share of all weight from which a source is scheduled by itself.
LEAST_SHARE = 1 / 1_000
# Weights of sources that take turns differ by this factor at most, down to FAINTEST of all weight.
ALIKE, FAINTEST = 1.1, 1e-9
# Size of a block, in characters for documents.
BLOCK_SIZE = 100_000
# Target weight of a source: its size to this power. Below 1, small sources weigh more.
FLATTEN = 0.7
# Mean number of rows of a source that one task puts in order.
ROWS_PER_CHUNK = 10_000


def slot_quotas(weights: Mapping[str | None, float], period: int = PERIOD) -> dict[str | None, int]:
    """Slots per period for each source: proportional, at least one, ``period`` in all."""
    if len(weights) > period:
        raise ValueError(f"{len(weights)} sources need a period of as many slots at least, not {period}")
    if not weights:
        return {}
    if min(weights.values()) < 0 or not 0 < sum(weights.values()) < float("inf"):
        raise ValueError("weights must be finite, not negative and not all zero")
    total = sum(weights.values())
    free = period - len(weights)
    exact = {source: free * weight / total for source, weight in weights.items()}
    quotas = {source: 1 + int(share) for source, share in exact.items()}
    by_remainder = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s is None, s or ""))
    for source in by_remainder[:period - sum(quotas.values())]:
        quotas[source] += 1
    return quotas


def schedule(quotas: Mapping[str | None, int]) -> list[tuple[str | None, int, int]]:
    """One period as (source, block, slot): earliest deadline first among released blocks."""
    period = sum(quotas.values())
    names = sorted(quotas, key=lambda s: (s is None, s or ""))
    released: list[list[int]] = [[] for _ in range(period)]
    for i, name in enumerate(names):
        for block in range(quotas[name]):
            released[block * period // quotas[name]].append(i)
    served = [0] * len(names)
    waiting: list[tuple[int, int]] = []
    order = []
    upcoming = [0] * len(names)
    for slot in range(period):
        for i in released[slot]:
            upcoming[i] += 1
            heapq.heappush(waiting, (-(-upcoming[i] * period // quotas[names[i]]), i))
        _, i = heapq.heappop(waiting)
        order.append((names[i], served[i], slot))
        served[i] += 1
    return order


def source_turns(weighted: DataFrame) -> DataFrame:
    """``_source`` with its ``_group``, its ``_turn`` in it and the number of ``_turns``; adds up ``_weight`` by group.

    A source with a large share is a group of its own.
    """
    total = weighted.agg(F.sum("_weight")).first()[0]
    share = F.col("_weight") / F.lit(total or 1.0)
    alone = F.when(F.col("_source").isNull(), "none").otherwise(F.concat(F.lit("source "), F.col("_source").cast("string")))
    alike = F.floor(F.log(F.greatest(share, F.lit(FAINTEST))) / math.log(ALIKE)).cast("string")
    group = Window.partitionBy("_group")
    return (weighted.withColumn("_group", F.when(share >= LEAST_SHARE, alone).otherwise(F.concat(F.lit("alike "), alike)))
            .withColumn("_turn", F.row_number().over(group.orderBy("_source")) - 1)
            .withColumn("_turns", F.count("*").over(group)))


def mix(docs: DataFrame, size: str, source: str = "source", key: str = "doc_id",
        weights: Mapping[str | None, float] | None = None, flatten: float = FLATTEN,
        block_size: int = BLOCK_SIZE, period: int = PERIOD, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """``docs`` with ``slot``, ``block`` and ``place``; in their order the sources are mixed.

    Without ``weights``, a source weighs its total size to the power ``flatten``.
    Sources without a given weight get the smallest share. Every row appears once:
    when a source is used up, the others go on in their own proportions. Null is a
    source of its own; a null or negative size counts as 0. Equal rows are kept
    apart by nothing and may swap places. ``place`` is the row's start in its source.
    Columns of ``docs`` that have one of the three names are replaced.

    A large source is ordered in chunks dealt by a hash of ``key``, so that no task
    has to hold it.
    """
    spark = docs.sparkSession
    amount = F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0))
    chunks = max(1, -(-docs.count() // rows_per_chunk))
    dealt = docs.withColumns({"_size": amount, "_chunk": F.pmod(F.xxhash64(F.col(key)), F.lit(chunks))})
    per_chunk = dealt.groupBy(F.col(source).alias("_source"), F.col("_chunk").alias("_of")).agg(
        F.sum("_size").alias("_total"))
    weighted = per_chunk.groupBy("_source").agg(F.pow(F.greatest(F.sum("_total"), F.lit(1)), F.lit(flatten)).alias("_weight"))
    if weights is not None:
        given = spark.createDataFrame([(name, float(weight)) for name, weight in weights.items()], "_name string, _given double")
        weighted = weighted.join(given, F.col("_source").eqNullSafe(F.col("_name")), "left").select(
            "_source", F.coalesce("_given", F.lit(0.0)).alias("_weight"))
    turns = source_turns(weighted)
    # At most 1 / LEAST_SHARE sources stand alone, and the steps down to FAINTEST are about 150.
    quotas = slot_quotas(dict(turns.groupBy("_group").agg(F.sum("_weight")).collect()), period)
    slots = spark.createDataFrame(
        [(name, block, slot, quotas[name]) for name, block, slot in schedule(quotas)] if quotas else [],
        "_name string, _block long, _slot long, _quota long")
    shares = turns.join(F.broadcast(slots.select(F.col("_name").alias("_group"), "_quota").distinct()), "_group")

    before = Window.partitionBy("_source").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(F.col("_source").alias("_from"), "_of", F.coalesce(F.sum("_total").over(
        before), F.lit(0)).alias("_offset")).join(shares, F.col("_from").eqNullSafe(F.col("_source"))).drop("_from")
    in_chunk = (Window.partitionBy(source, "_chunk").orderBy(F.xxhash64(F.col(key), F.lit(1)), key, "_size")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (dealt.withColumn("_end", F.sum("_size").over(in_chunk))
              .join(offsets, dealt[source].eqNullSafe(F.col("_source")) & (F.col("_chunk") == F.col("_of")))
              .withColumn("_place", F.col("_offset") + F.col("_end") - F.col("_size"))
              .withColumn("_own_block", F.floor(F.col("_place") / block_size))
              .withColumn("_group_block", F.col("_own_block") * F.col("_turns") + F.col("_turn")))
    mixed = placed.join(F.broadcast(slots.drop("_quota")), (F.col("_group") == F.col("_name"))
                        & (F.col("_group_block") % F.col("_quota") == F.col("_block")))
    return mixed.select(*[docs[c] for c in docs.columns if c not in ("slot", "block", "place")],
                        (F.floor(F.col("_group_block") / F.col("_quota")) * period + F.col("_slot")).alias("slot"),
                        F.col("_own_block").alias("block"), F.col("_place").alias("place"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place in an order that mixes the sources by weight."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", F.length("text").cast("long").alias("size"))
    return mix(docs, "size")
