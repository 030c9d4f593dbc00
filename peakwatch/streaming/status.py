"""A live board that tells for every feed whether anyone is playing.

The board has one row per feed, with its latest poll and the time of its latest active
one. Every micro-batch makes a new version of it from the last one and its own polls, so
readers find one row per feed at any time. Both values are maxima over a feed's polls:
a poll that lands late changes nothing but what it is the latest of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peakwatch.operators import polls as P
from peakwatch.sinks.versions import VersionedTable
from peakwatch.sources.tables import SNAPSHOTS_SCHEMA
from peakwatch.streaming import common as C
from peakwatch.streaming.snapshots import new_polls

BOARD_SCHEMA = T.StructType([
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("top_name", T.StringType()),
    T.StructField("top_players", T.LongType()),
    T.StructField("last_active_at", T.TimestampNTZType()),
])


def latest(rows: DataFrame) -> DataFrame:
    """One row per feed from board rows: its latest poll, and the latest time that anyone played."""
    poll = F.struct("active", "top_name", "top_players")
    return (rows.groupBy("appid", "map")
            .agg(F.max("polled_at").alias("polled_at"), F.max_by(poll, "polled_at").alias("poll"),
                 F.max("last_active_at").alias("last_active_at"))
            .select("appid", "map", "polled_at", "poll.*", "last_active_at"))


class FeedStatus:
    """Checkpointed job that keeps the board under ``out_dir`` current."""

    def __init__(self, out_dir: str, cap: int | None = P.DEFAULT_CAP):
        self.out_dir = out_dir
        self.cap = cap
        self.table = VersionedTable(f"{out_dir}/board", BOARD_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Adds a micro-batch; one that is repeated after a stop makes the same version again."""
        polls = new_polls(batch, f"{self.out_dir}/polls", batch_id, self.cap)
        rows = polls.withColumn("last_active_at", F.when(F.col("active"), F.col("polled_at"))).select(BOARD_SCHEMA.names)
        board = self.table.read(batch.sparkSession, before=batch_id)
        self.table.write(latest(rows if board is None else rows.unionByName(board)), batch_id)

    def start(self, spark: SparkSession, landing: str, every: str | None = None) -> StreamingQuery:
        """Handles all that has landed and ends, or goes on at each ``every``, such as ``"1 minute"``."""
        writer = (C.file_stream(spark, landing, SNAPSHOTS_SCHEMA).writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", f"{self.out_dir}/_checkpoint"))
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()

    def board(self, spark: SparkSession) -> DataFrame:
        found = self.table.read(spark)
        return spark.createDataFrame([], BOARD_SCHEMA) if found is None else found
