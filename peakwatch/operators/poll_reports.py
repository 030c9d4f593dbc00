"""Peak reports per feed computed straight from the polls table.

These skip the log text: the busiest server of every poll is already a
column, so they group the polls directly, many feeds at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.functions import logparse as lp
from peakwatch.operators.reports import TOP_K

FEED_KEY = ["appid", "map"]


def _peak() -> F.Column:
    return F.max(F.coalesce(F.col("top_players"), F.lit(0))).cast("bigint")


def poll_heatmap(polls: DataFrame) -> DataFrame:
    """Per feed, hour label and weekday of its polls: the greatest leader count."""
    hour = lp.hour_label(F.hour("polled_at"))
    return (polls.groupBy(*FEED_KEY, hour.alias("hour"), lp.day_of_week(F.col("polled_at")).alias("day_of_week"))
                 .agg(_peak().alias("online_players")))


def poll_monthly_peak(polls: DataFrame) -> DataFrame:
    """Per feed and month name (years pooled): the greatest leader count."""
    agg = (polls.groupBy(*FEED_KEY, lp.month_name(F.col("polled_at")).alias("month"))
                .agg(_peak().alias("online_players")))
    w = Window.partitionBy(*FEED_KEY).orderBy("month")
    return agg.withColumn("display_pos", F.row_number().over(w).cast("bigint"))


def leader_peaks(polls: DataFrame) -> DataFrame:
    """Per feed and leading server: peak count and number of polls led."""
    return (polls.where(F.col("active"))
                 .groupBy(*FEED_KEY, "top_name")
                 .agg(F.max("top_players").alias("peak_players"),
                      F.count(F.lit(1)).alias("polls_led")))


def poll_top_servers(peaks: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per feed, the ``k`` servers with the highest leading counts."""
    w = Window.partitionBy(*FEED_KEY).orderBy(F.col("peak_players").desc(), F.col("top_name").asc())
    ranked = peaks.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    n = F.count(F.lit(1)).over(Window.partitionBy(*FEED_KEY))
    return ranked.select(*FEED_KEY, "top_name", "peak_players",
                         (n + 1 - F.col("_rank")).cast("bigint").alias("display_pos"))
