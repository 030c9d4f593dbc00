"""How busy a feed will be at a given time, learned from its past polls.

A forecast is the median of the feed's polls at like times. What counts as alike is
learned for each feed: all times, the same hour of the day, the same hour on working
days or on weekends, or the same hour of the same weekday. The last fifth of the polls
that may be learned from shows which of these would have been closest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.functions.times import clock_hour
from peakwatch.operators.sequences import with_running_sum

FEED_KEY = ["appid", "map"]
# One poll of this many is held out, or used to choose between kinds of like times.
FOLD = 5
# Hours for which a forecast is written: a week.
HOURS_AHEAD = 168


def _like_times(at: str) -> list[Column]:
    """Names of the groups that a time belongs to, the widest first."""
    hour, weekday = F.hour(at).cast("string"), F.weekday(F.col(at))
    kind = F.when(weekday >= 5, F.lit("weekend")).otherwise(F.lit("working day"))
    return [F.lit("any"), hour, F.concat_ws(" ", kind, hour), F.concat_ws(" ", weekday.cast("string"), hour)]


def _medians(polls: DataFrame) -> DataFrame:
    """A map from group to median players for each feed: 241 groups at most."""
    grouped = polls.select(*FEED_KEY, "players", F.explode(F.array(*_like_times("polled_at"))).alias("like"))
    return (grouped.groupBy(*FEED_KEY, "like").agg(F.median("players").alias("median"))
            .groupBy(*FEED_KEY).agg(F.map_from_entries(F.collect_list(F.struct("like", "median"))).alias("medians")))


def _forecasts(at: str) -> list[Column]:
    """The forecast by each kind of like times; one without past polls leaves it to the next wider one."""
    found = [F.try_element_at("medians", like) for like in _like_times(at)]
    return [F.coalesce(*found[i::-1]) for i in range(len(found))]


def numbered_polls(polls: DataFrame) -> DataFrame:
    """Polls with their ``players``, ``place`` in the feed from 1 and the feed's number of ``polls``."""
    players = polls.select(*FEED_KEY, "polled_at", F.coalesce("top_players", F.lit(0)).cast("bigint").alias("players"))
    totals = players.groupBy(*FEED_KEY).agg(F.count("*").alias("polls"))
    return with_running_sum(players, FEED_KEY, "polled_at", F.lit(1), "place").join(totals, FEED_KEY)


def learn(numbered: DataFrame) -> DataFrame:
    """For each feed its ``medians`` and the ``kind`` of like times to use, from polls numbered from 1 to ``polls``."""
    is_check = F.col("place") > F.col("polls") - F.floor(F.col("polls") / FOLD)
    errors = [F.avg(F.abs(forecast - F.col("players"))) for forecast in _forecasts("polled_at")]
    kinds = (numbered.where(is_check).join(_medians(numbered.where(~is_check)), FEED_KEY).groupBy(*FEED_KEY)
             .agg(F.array_min(F.array(*[F.struct(e.alias("error"), F.lit(i).alias("kind")) for i, e in enumerate(errors)]))
                  .alias("best")))
    return _medians(numbered).join(kinds, FEED_KEY, "left").select(
        *FEED_KEY, "medians", F.coalesce("best.kind", F.lit(0)).alias("kind"))


def _chosen(at: str) -> Column:
    return F.element_at(F.array(*_forecasts(at)), F.col("kind") + 1)


def held_out_forecasts(numbered: DataFrame) -> DataFrame:
    """Forecasts for the last fifth of each feed's polls, learned from the others."""
    held_out = F.floor(F.col("polls") / FOLD)
    is_held_out = F.col("place") > F.col("polls") - held_out
    learned = learn(numbered.where(~is_held_out).withColumn("polls", F.col("polls") - held_out))
    return numbered.where(is_held_out).join(learned, FEED_KEY).select(
        *FEED_KEY, "polled_at", "players", _chosen("polled_at").alias("forecast"))


def coming_week(numbered: DataFrame) -> DataFrame:
    """Each feed's forecast for every hour of the week after its last poll."""
    last = numbered.groupBy(*FEED_KEY).agg(F.max("polled_at").alias("last"))
    hours = last.withColumn("begun", clock_hour("last")).select(
        *FEED_KEY, "begun", F.explode(F.sequence(F.lit(1), F.lit(HOURS_AHEAD))).alias("ahead"))
    timed = hours.withColumn("at", F.expr("timestampadd(HOUR, ahead, begun)"))
    return timed.join(learn(numbered), FEED_KEY).select(*FEED_KEY, "at", _chosen("at").alias("forecast"))
