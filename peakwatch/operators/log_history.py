"""Polls and alert mails read back from the poller's text logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.functions import logparse as lp
from peakwatch.functions.texts import SENDING_MESSAGE
from peakwatch.operators.render import log_name_of
from peakwatch.operators.reports import activity_table

# Characters of the time stamp, and what follows it in lines that are no errors.
STAMP_CHARS, INFO = 19, " - INFO - "
FOUND, NO_ONE = "Found people playing", "No one playing"
FAILURE = " - ERROR - Error sending email:"

# A line is stamped when it is written: up to this far from a landed poll, it is of the same poll.
SAME_POLL_SECONDS = 150

# A server's name up to the last " : ", then its players.
_LEADER = r"(?s)\A(.*) : ([0-9]+)\z"


def _trimmed(line: Column) -> Column:
    return F.rtrim(line, F.lit(lp.BLANK_CHARS))


def _after_stamp(text: Column) -> Column:
    return F.substring(text, STAMP_CHARS + 1, 1 << 30)


def polls_from_logs(lines: DataFrame) -> DataFrame:
    """One row for each log and time with a poll: its leader, and whether an alert was sent.

    Of several leaders the busiest counts, then the first by name. Lines of other forms,
    without a real date and time, or with a count beyond 64 bits give no poll.
    """
    text = _trimmed(F.col("line"))
    stamp = F.substring(text, 1, STAMP_CHARS)
    shaped = stamp.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    read = (lines.select("log_name", F.when(shaped, stamp).try_cast("timestamp_ntz").alias("polled_at"),
                         _after_stamp(text).alias("rest"))
            .where(F.col("polled_at").isNotNull() & F.col("rest").startswith(INFO))
            .withColumn("message", F.substring("rest", len(INFO) + 1, 1 << 30)))
    message = F.col("message")
    players = F.nullif(F.regexp_extract(message, _LEADER, 2), F.lit("")).try_cast("bigint")
    told = read.withColumn("players", players).select(
        "log_name", "polled_at",
        F.when(F.col("players").isNotNull(), F.struct(
            (-F.col("players")).alias("less"), F.regexp_extract(message, _LEADER, 1).alias("name"))).alias("leader"),
        message.startswith(FOUND).alias("found"), message.startswith(NO_ONE).alias("no_one"),
        (message == SENDING_MESSAGE).alias("alerted"))
    polls = (told.where("leader is not null or found or no_one or alerted").groupBy("log_name", "polled_at")
             .agg(F.min("leader").alias("leader"), F.max("found").alias("found"), F.max("no_one").alias("no_one"),
                  F.max("alerted").alias("alerted")))
    return polls.where("leader is not null or found or no_one").select(
        "log_name", "polled_at", (F.col("leader").isNotNull() | F.col("found")).alias("active"),
        F.col("leader.name").alias("top_name"), (-F.col("leader.less")).alias("top_players"), "alerted")


def mail_report(scanned: DataFrame) -> DataFrame:
    """Mails tried and failed for each log and date, with the causes; a line written twice counts once."""
    rest = _after_stamp(_trimmed(F.col("line")))
    mails = scanned.where((rest == INFO + SENDING_MESSAGE) | rest.startswith(FAILURE))
    once = mails.withColumn("line", _trimmed(F.col("line"))).dropDuplicates(["log_name", "line"])
    dated = activity_table(once.withColumn("line_id", F.col("line"))).select("log_name", "date", _after_stamp(F.col("line_id")).alias("rest"))
    failed = F.col("rest").startswith(FAILURE)
    cause = F.ltrim(F.substring("rest", len(FAILURE) + 1, 1 << 30))
    return dated.groupBy("log_name", "date").agg(
        F.count_if(~failed).alias("attempts"), F.count_if(failed).alias("failures"),
        F.sort_array(F.collect_set(F.when(failed, cause))).alias("causes"))


def with_feed(log_polls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Log polls with the ``appid`` and ``map`` of the feed that the log is named after, NULL without one."""
    owners = (feeds.groupBy("map").agg(F.min_by("appid", "feed_id").alias("appid"))
              .withColumn("log_name", log_name_of(F.col("map"))))
    return log_polls.join(owners, "log_name", "left")


def merged_history(polls: DataFrame, log_polls: DataFrame) -> DataFrame:
    """All landed polls, and those log polls that no landed one of the feed is close to.

    Polls meet by spans of ``SAME_POLL_SECONDS``: a close one is in the same span or a
    neighbouring one.
    """
    def span(at: str) -> Column:
        return F.floor(F.expr(f"timestampdiff(SECOND, timestamp_ntz'1970-01-01 00:00:00', {at})") / SAME_POLL_SECONDS)

    landed = polls.select("appid", "map", F.col("polled_at").alias("landed_poll"),
                          F.explode(F.sequence(span("polled_at") - 1, span("polled_at") + 1)).alias("span"))
    known = log_polls.withColumn("span", span("polled_at")).alias("log")
    apart = F.abs(F.expr("timestampdiff(MICROSECOND, log.polled_at, landed.landed_poll)"))
    same = [F.col(f"log.{c}") == F.col(f"landed.{c}") for c in ("appid", "map", "span")]
    alone = known.join(landed.alias("landed"), [*same, apart <= SAME_POLL_SECONDS * 1_000_000], "left_anti")
    columns = ["appid", "map", "polled_at", "active", "top_name", "top_players"]
    return (polls.select(*columns, F.lit("snapshot").alias("source"))
            .unionByName(alone.select(*columns, F.lit("log").alias("source"))))
