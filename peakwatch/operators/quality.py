"""Data-quality views: reject counts and the render/parse round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.functions import logparse as lp
from peakwatch.functions.texts import Messages, fill, log_line

SOURCE_SNAPSHOTS = "snapshots"
SOURCE_LOG_LINES = "log_lines"


def reject_counts(snapshot_rejects: DataFrame, log_rejects: DataFrame) -> DataFrame:
    """Rejected deliveries and log lines per source and reason."""
    snaps = snapshot_rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    logs = log_rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return (snaps.select(F.lit(SOURCE_SNAPSHOTS).alias("source"), "reason", "rows")
            .unionByName(logs.select(F.lit(SOURCE_LOG_LINES).alias("source"), "reason", "rows")))


def decision_log_roundtrip(decided: DataFrame, messages: Messages = Messages()) -> DataFrame:
    """Parse each active poll's leader line back and compare with the leader.

    The line is rendered and parsed on the same row, so no join is needed.
    """
    line = log_line(F.col("polled_at"),
                    fill(messages.leader, name=F.col("top_name"), players=F.col("top_players")))
    parsed = (decided.where(F.col("active"))
                     .withColumn("_line", line)
                     .withColumn("parsed_players", lp.log_players(F.col("_line")))
                     .withColumn("parsed_name", lp.log_server_name(F.col("_line"), F.col("parsed_players"))))
    matches = F.coalesce((F.col("parsed_name") == F.col("top_name"))
                         & (F.col("parsed_players") == F.col("top_players")), F.lit(False))
    return parsed.select("appid", "map", "polled_at", "top_name", "top_players",
                         "parsed_name", "parsed_players", matches.alias("matches"))
