"""Threshold alerts under a daily quota, the outbox, ledger and counters.

A poll of a configured feed is a candidate when its busiest server has
strictly more players than the feed's threshold. The first ``daily_limit``
candidates of a feed and calendar day alert; the count restarts at midnight.
The quota is a running count over a window partitioned by feed and day, so
each window partition holds one feed-day of polls, however skewed the feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.functions.texts import SUBJECT, alert_subject

FEED_KEY = ["appid", "map"]
FEED_SETTINGS = ["feed_id", "label", "threshold", "daily_limit", "recipients"]

OUTCOME_IDLE = "idle"
OUTCOME_BELOW = "below_threshold"
OUTCOME_SENT = "sent"
OUTCOME_EXHAUSTED = "quota_exhausted"

DECISION_COLUMNS = ["appid", "map", "polled_at", "active", "top_name", "top_players",
                    "sent_before", "outcome"]
OUTBOX_COLUMNS = ["appid", "map", "polled_at", "day", "recipient_pos", "recipient", "subject"]
LEDGER_COLUMNS = ["appid", "map", "day", "sent"]
COUNTER_COLUMNS = ["feed_id", "sent", "last_date"]

# Format of the stored counter's day.
COUNTER_DATE_FORMAT = "yyyy-MM-dd"


def configured_polls(polls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Polls of feeds that have settings, with those settings attached."""
    settings = feeds.select(*FEED_KEY, *FEED_SETTINGS)
    return polls.join(settings, on=FEED_KEY, how="inner")


def _is_candidate() -> F.Column:
    return F.col("active") & (F.col("top_players") > F.col("threshold"))


def alert_candidates(polls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Polls whose leader is strictly above the feed's threshold."""
    return (configured_polls(polls, feeds).where(F.coalesce(_is_candidate(), F.lit(False)))
            .select("appid", "map", "polled_at", "top_name", "top_players"))


def with_stored_start(configured: DataFrame, counters: DataFrame | None) -> DataFrame:
    """Add ``start``: alerts already spent on the poll's day by a previous run.

    A stored counter applies only to the day its ``last_date`` names exactly
    as ``yyyy-MM-dd``; every other day starts at 0.
    """
    with_day = configured.withColumn("day", F.to_date("polled_at"))
    if counters is None:
        return with_day.withColumn("start", F.lit(0).cast("bigint"))
    stored = counters.select("feed_id", F.col("sent").alias("_stored_sent"),
                             F.col("last_date").alias("_stored_date"))
    joined = with_day.join(stored, on="feed_id", how="left")
    same_day = F.date_format("day", COUNTER_DATE_FORMAT) == F.col("_stored_date")
    start = F.when(F.coalesce(same_day, F.lit(False)),
                   F.coalesce(F.col("_stored_sent"), F.lit(0))).otherwise(F.lit(0))
    return joined.withColumn("start", start.cast("bigint")).drop("_stored_sent", "_stored_date")


def with_daily_quota(started: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Add ``candidate`` and ``sent_before`` over each feed-day in poll order.

    ``sent_before`` is ``start`` plus the alerts sent earlier that day, which
    is the number of earlier candidates capped by what the quota had left.
    ``order`` defaults to ``polled_at``; a stream orders by arrival first.
    """
    w = (Window.partitionBy(*FEED_KEY, "day").orderBy(*(order or ["polled_at"]))
               .rowsBetween(Window.unboundedPreceding, -1))
    candidate = F.coalesce(_is_candidate(), F.lit(False))
    earlier = F.coalesce(F.sum(F.col("candidate").cast("bigint")).over(w), F.lit(0))
    room = F.greatest(F.col("daily_limit") - F.col("start"), F.lit(0))
    return (started.withColumn("candidate", candidate)
                   .withColumn("sent_before", (F.col("start") + F.least(room, earlier)).cast("bigint")))


def with_outcome(quota: DataFrame) -> DataFrame:
    """Add ``outcome``: idle, below_threshold, sent or quota_exhausted."""
    outcome = (F.when(~F.col("active"), F.lit(OUTCOME_IDLE))
                .when(F.col("top_players") <= F.col("threshold"), F.lit(OUTCOME_BELOW))
                .when(F.col("sent_before") < F.col("daily_limit"), F.lit(OUTCOME_SENT))
                .otherwise(F.lit(OUTCOME_EXHAUSTED)))
    return quota.withColumn("outcome", outcome)


def decide(polls: DataFrame, feeds: DataFrame, counters: DataFrame | None = None) -> DataFrame:
    """Decisions with the feed settings, ``day`` and ``start`` still attached."""
    return with_outcome(with_daily_quota(with_stored_start(configured_polls(polls, feeds), counters)))


def daily_quota(decided: DataFrame) -> DataFrame:
    return decided.select("appid", "map", "polled_at", "day", "sent_before")


def alert_decisions(decided: DataFrame) -> DataFrame:
    return decided.select(*DECISION_COLUMNS)


def quota_ledger(decided: DataFrame, include_stored: bool = False) -> DataFrame:
    """Alerts per feed and day; with ``include_stored`` the stored start is added."""
    sent = F.count_if(F.col("outcome") == OUTCOME_SENT)
    if include_stored:
        sent = F.max("start") + sent
    return (decided.groupBy(*FEED_KEY, "day").agg(sent.cast("bigint").alias("sent"))
                   .select(*LEDGER_COLUMNS))


def counter_update(decided: DataFrame, counters: DataFrame) -> DataFrame:
    """Counter rows to store: each decided feed's count on its last polled day.

    Feeds without decisions keep their stored row unchanged.
    """
    per_day = (decided.groupBy("feed_id", "day")
                      .agg((F.max("start") + F.count_if(F.col("outcome") == OUTCOME_SENT)).alias("sent")))
    last = (per_day.groupBy("feed_id")
                   .agg(F.max_by("sent", "day").cast("bigint").alias("sent"),
                        F.date_format(F.max("day"), COUNTER_DATE_FORMAT).alias("last_date")))
    kept = counters.select(*COUNTER_COLUMNS).join(last.select("feed_id"), on="feed_id", how="left_anti")
    return last.select(*COUNTER_COLUMNS).unionByName(kept)


def alert_subjects(decided: DataFrame, template: str = SUBJECT) -> DataFrame:
    """Subject line of every poll that sends an alert."""
    return (decided.where(F.col("outcome") == OUTCOME_SENT)
                   .select("appid", "map", "polled_at",
                           alert_subject(F.col("label"), F.col("top_name"), F.col("top_players"),
                                         template).alias("subject")))


def alert_outbox(decided: DataFrame, template: str = SUBJECT) -> DataFrame:
    """One row per sent alert and comma-separated recipient entry, kept exactly."""
    sent = decided.where(F.col("outcome") == OUTCOME_SENT)
    return (sent.select("appid", "map", "polled_at", F.to_date("polled_at").alias("day"),
                        alert_subject(F.col("label"), F.col("top_name"), F.col("top_players"),
                                      template).alias("subject"),
                        F.posexplode(F.split(F.col("recipients"), ",", -1))
                         .alias("recipient_pos", "recipient"))
                .select("appid", "map", "polled_at", "day",
                        F.col("recipient_pos").cast("int").alias("recipient_pos"),
                        "recipient", "subject"))


def outcome_counts(decided: DataFrame) -> DataFrame:
    """Number of polls per feed and outcome."""
    return decided.groupBy(*FEED_KEY, "outcome").agg(F.count(F.lit(1)).alias("polls"))


def feed_daily_summary(decided: DataFrame) -> DataFrame:
    """Per feed and day: polls, active polls, peak leader and alert spending."""
    return (decided.groupBy(*FEED_KEY, "day")
                   .agg(F.count(F.lit(1)).alias("polls"),
                        F.count_if(F.col("active")).alias("active_polls"),
                        F.max(F.when(F.col("active"), F.col("top_players"))).alias("peak_players"),
                        F.count_if(F.col("outcome").isin(OUTCOME_SENT, OUTCOME_EXHAUSTED)).alias("candidates"),
                        F.count_if(F.col("outcome") == OUTCOME_SENT).alias("sent"),
                        F.count_if(F.col("outcome") == OUTCOME_EXHAUSTED).alias("exhausted")))


def addresses(feeds: DataFrame) -> DataFrame:
    """Each feed's distinct addresses, without surrounding blanks and with A to Z in lower case."""
    entry = F.translate(F.btrim("entry", F.lit(" \t")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (feeds.select("feed_id", *FEED_KEY, "label", F.explode(F.split("recipients", ",")).alias("entry"))
            .select("feed_id", *FEED_KEY, "label", entry.alias("recipient")).where("recipient != ''").distinct())


def daily_digest(polls: DataFrame, feeds: DataFrame, template: str = SUBJECT) -> DataFrame:
    """One mail per address and day with the busiest poll of each of its feeds, the busiest feed first."""
    best = (polls.where("active").groupBy(*FEED_KEY, F.to_date("polled_at").alias("day"))
            .agg(F.min(F.struct((-F.col("top_players")).alias("less"), "polled_at", "top_name", "top_players")).alias("best"))
            .select(*FEED_KEY, "day", "best.*"))
    line = F.concat(F.substring(F.col("polled_at").cast("string"), 1, 19), F.lit(" - "),
                    alert_subject(F.col("label"), F.col("top_name"), F.col("top_players"), template))
    entries = F.sort_array(F.collect_list(F.struct("less", "polled_at", "feed_id", line.alias("line"))))
    return (best.join(addresses(feeds), FEED_KEY).groupBy("recipient", "day")
            .agg(F.transform(entries, lambda e: e["line"]).alias("lines")))
