"""Streaming landing of server-list responses.

Responses are read from a landing folder as they arrive. The first delivery
of each poll is kept; later deliveries and stored-twice rows add nothing,
and nothing is dropped for lateness. Each batch writes observations and
rejects (partitioned by poll day) and the polls table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakwatch.operators import polls as P
from peakwatch.sources import snapshots as S
from peakwatch.sources.tables import SNAPSHOTS_SCHEMA
from peakwatch.streaming import common as C

POLLS_SCHEMA = T.StructType([
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("top_name", T.StringType()),
    T.StructField("top_players", T.LongType()),
])

OBSERVATIONS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("players", T.LongType()),
])

REJECTS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def keep_new(rows: DataFrame, path: str, batch_id: int, days: list[dt.date] | None = None) -> DataFrame:
    """Store the first row of each poll that no earlier batch holds, and return these rows read back.

    ``rows`` have the poll's key, ``received_at`` and ``snapshot_id``. The stored table is both
    the record of arrived polls and a cut in the lineage. It is laid out by poll day and
    batch, and only folders of days that the batch holds are looked at. A caller that knows
    these ``days`` saves a pass over ``rows``.
    """
    spark = rows.sparkSession
    first = S.first_landed(rows).withColumn("day", F.to_date("polled_at"))
    schema = T.StructType([*first.schema.fields, T.StructField(C.BATCH, T.LongType())])
    if days is None:
        days = [r.day for r in rows.select(F.to_date("polled_at").alias("day")).distinct().collect()]
    folders = [f"day={day}" for day in days]
    seen = C.read_folders(spark, path, schema, folders).where(F.col(C.BATCH) < batch_id)
    C.write_batch(first.join(seen.select(*S.POLL_KEY), on=S.POLL_KEY, how="left_anti"), path, batch_id, ["day"])
    return C.read_folders(spark, path, schema, [f"{folder}/{C.BATCH}={batch_id}" for folder in folders]).drop(C.BATCH)


def new_polls(batch: DataFrame, path: str, batch_id: int, cap: int | None = P.DEFAULT_CAP) -> DataFrame:
    """Valid polls that arrive with this batch. Their payloads are not stored (see :func:`keep_new`)."""
    kept = keep_new(P.summarize_deliveries(batch, cap), path, batch_id)
    return kept.where(F.col("reason").isNull()).select(*P.POLL_COLUMNS)


class SnapshotStream:
    """Checkpointed landing stream writing observations, rejects and polls."""

    def __init__(self, out_dir: str, cap: int | None = P.DEFAULT_CAP):
        self.out_dir = out_dir
        self.cap = cap

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Stored once decoded, so that the three tables below share the work.
        checked = keep_new(S.decoded_deliveries(batch), self.path("deliveries"), batch_id)
        observations = S.explode_servers(checked).withColumn("day", F.to_date("polled_at"))
        C.write_batch(observations, self.path("observations"), batch_id, ["day"])
        rejects = S.rejects_of(checked).withColumn("day", F.to_date("polled_at"))
        C.write_batch(rejects, self.path("rejects"), batch_id, ["day"])
        polls = P.with_list_summary(checked, "servers", self.cap).where(F.col("reason").isNull())
        C.replace_batch(polls.select(*P.POLL_COLUMNS), self.path("polls"), batch_id)

    def start(self, spark: SparkSession, landing: str):
        stream = C.file_stream(spark, landing, SNAPSHOTS_SCHEMA)
        return (stream.writeStream.foreachBatch(self.process)
                      .option("checkpointLocation", self.path("_checkpoint"))
                      .trigger(availableNow=True)
                      .start())

    def observations(self, spark: SparkSession) -> DataFrame:
        return C.read_all(spark, self.path("observations"), OBSERVATIONS_SCHEMA).select(*S.OBSERVATION_COLUMNS)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return C.read_all(spark, self.path("rejects"), REJECTS_SCHEMA).select(*S.REJECT_COLUMNS)

    def polls(self, spark: SparkSession) -> DataFrame:
        return C.read_all(spark, self.path("polls"), POLLS_SCHEMA).select(*P.POLL_COLUMNS)
