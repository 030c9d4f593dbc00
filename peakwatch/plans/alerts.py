"""Alert jobs over a folder of tables: decisions, outbox, ledger, logs, counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakwatch.operators import alerts as A
from peakwatch.operators import polls as P
from peakwatch.operators import quality as Q
from peakwatch.operators import render as R
from peakwatch.operators import reports as RP
from peakwatch.session import new_run_dir
from peakwatch.sinks.versions import VersionedTable
from peakwatch.sinks.writers import (append_logs, read_back, read_logs, replace_days,
                                     replace_partitions, replace_table)
from peakwatch.sources import snapshots as S
from peakwatch.sources import tables

# Landing time that splits the first and second run of the incremental jobs.
BACKFILL_CUTOFF = dt.datetime(2024, 7, 1, 0, 0, 0)

# Times at which the scheduled runs of the resumed job are cut. Two fall on one evening.
RUN_CUTS = (dt.datetime(2024, 10, 12, 18), dt.datetime(2024, 10, 12, 21), dt.datetime(2025, 2, 7, 20))
RUN = T.StructField("run", T.IntegerType())

OUTBOX_SCHEMA = T.StructType([
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("recipient_pos", T.IntegerType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("day", T.DateType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("sent", T.LongType()),
    T.StructField("day", T.DateType()),
])

DECISIONS_SCHEMA = T.StructType([
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("top_name", T.StringType()),
    T.StructField("top_players", T.LongType()),
    T.StructField("sent_before", T.LongType()),
    T.StructField("outcome", T.StringType()),
])

COUNTERS_SCHEMA = tables.ALERT_COUNTERS_SCHEMA


def decided_polls(snapshots: DataFrame, feeds: DataFrame,
                  counters: DataFrame | None = None) -> DataFrame:
    """Decisions of every configured feed's polls, settings attached."""
    return A.decide(P.polls_from_snapshots(snapshots), feeds, counters)


def _decided(spark: SparkSession, tables_dir: str, with_counters: bool = False) -> DataFrame:
    counters = tables.alert_counters(spark, tables_dir) if with_counters else None
    return decided_polls(tables.snapshots(spark, tables_dir), tables.feeds(spark, tables_dir), counters)


# ---------------------------------------------------------------- plain queries


def alert_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls of configured feeds whose leader is strictly above the threshold."""
    polls = P.polls_from_snapshots(tables.snapshots(spark, tables_dir))
    return A.alert_candidates(polls, tables.feeds(spark, tables_dir))


def daily_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts already spent earlier the same day, for each configured poll."""
    return A.daily_quota(_decided(spark, tables_dir))


def alert_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every configured poll: idle, below threshold, sent or exhausted."""
    return A.alert_decisions(_decided(spark, tables_dir))


def quota_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts spent per feed and day."""
    return A.quota_ledger(_decided(spark, tables_dir))


def alert_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject line of every alert that is sent."""
    return A.alert_subjects(_decided(spark, tables_dir))


def alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outbox row per sent alert and recipient entry."""
    return A.alert_outbox(_decided(spark, tables_dir))


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls per feed and outcome."""
    return A.outcome_counts(_decided(spark, tables_dir))


def feed_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day: polls, activity, peak and alert spending."""
    return A.feed_daily_summary(_decided(spark, tables_dir))


def log_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The poller's log lines for every decided poll."""
    return R.log_render(_decided(spark, tables_dir))


def decision_log_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leader lines parsed back and compared with each active poll's leader."""
    return Q.decision_log_roundtrip(_decided(spark, tables_dir))


def snapshot_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide polls, render their log, parse it back and build the reports."""
    lines = R.as_log_lines(R.log_render(_decided(spark, tables_dir)))
    activity = RP.activity_table(RP.log_scan(lines))
    return RP.refresh_reports(activity)


# ---------------------------------------------------------------- writing jobs


def write_outbox(outbox: DataFrame, path: str) -> DataFrame:
    """Store outbox rows by day, replacing the days present; returns the table."""
    replace_partitions(outbox, path, ["day"])
    return read_back(outbox.sparkSession, path, OUTBOX_SCHEMA, A.OUTBOX_COLUMNS)


def outbox_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the outbox into a fresh folder and read it back."""
    path = new_run_dir(spark, "outbox_write") + "/outbox"
    return write_outbox(A.alert_outbox(_decided(spark, tables_dir)), path)


def write_logs(rendered: DataFrame, path: str) -> DataFrame:
    """Append rendered lines to one ``<map>.log`` per feed; returns what was written."""
    named = rendered.withColumn("log_name", R.log_name_of(F.col("map")))
    append_logs(named, path, ["polled_at", "seq"])
    return read_logs(rendered.sparkSession, path)


def log_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the rendered log into an empty folder and read it back."""
    path = new_run_dir(spark, "log_write") + "/logs"
    return write_logs(R.log_render(_decided(spark, tables_dir)), path)


def stored_counters(out_dir: str) -> VersionedTable:
    """The counters that the alert job keeps under ``out_dir``."""
    return VersionedTable(f"{out_dir}/counters", COUNTERS_SCHEMA)


def run_alerts(snapshots: DataFrame, feeds: DataFrame, counters: DataFrame, out_dir: str) -> DataFrame:
    """The whole alert job, resuming each feed's quota from its stored counter.

    Writes decisions, rejects, the outbox (days replaced), the ledger with
    stored counts (days replaced), appends the rendered logs, and stores the
    new counters as the next version of :func:`stored_counters`. Returns the
    decisions read back.
    """
    spark = snapshots.sparkSession
    # Payloads are decoded once: polls and rejects both come from the written table.
    replace_table(P.landed_polls(snapshots), f"{out_dir}/_landed")
    landed = spark.read.parquet(f"{out_dir}/_landed").withColumn("day", F.to_date("polled_at"))
    replace_table(A.decide(landed.where("reason is null").select(*P.POLL_COLUMNS), feeds, counters), f"{out_dir}/_decided")
    stored = spark.read.parquet(f"{out_dir}/_decided")
    replace_table(A.alert_decisions(stored), f"{out_dir}/decisions")
    rejects = S.rejects_of(landed).withColumn("day", F.to_date("polled_at"))
    replace_days(rejects, f"{out_dir}/rejects", landed)
    replace_days(A.alert_outbox(stored), f"{out_dir}/outbox", stored)
    replace_partitions(A.quota_ledger(stored, include_stored=True), f"{out_dir}/ledger", ["day"])
    append_logs(R.log_render(stored).withColumn("log_name", R.log_name_of(F.col("map"))),
                f"{out_dir}/logs", ["polled_at", "seq"])
    kept = stored_counters(out_dir)
    kept.write(A.counter_update(stored, counters), max(kept.versions(spark), default=0) + 1)
    return read_back(spark, f"{out_dir}/decisions", DECISIONS_SCHEMA, A.DECISION_COLUMNS)


def alert_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole alert job into a fresh folder; returns the decisions."""
    out_dir = new_run_dir(spark, "alert_run")
    return run_alerts(tables.snapshots(spark, tables_dir), tables.feeds(spark, tables_dir),
                      tables.alert_counters(spark, tables_dir), out_dir)


def counter_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters stored by the alert job, so the next run resumes the quota."""
    out_dir = new_run_dir(spark, "counter_update")
    run_alerts(tables.snapshots(spark, tables_dir), tables.feeds(spark, tables_dir),
               tables.alert_counters(spark, tables_dir), out_dir)
    return stored_counters(out_dir).read(spark)


# ---------------------------------------------------------------- scheduled runs


def run_scheduled(polls: DataFrame, feeds: DataFrame, counters: DataFrame, out_dir: str, run: int) -> None:
    """Decide the polls that are new since run ``run - 1`` and add their alerts to the outbox.

    Each feed goes on with the daily count that the runs before left, or that ``counters``
    holds before any. Decisions and outbox are kept by run, so a run that is repeated
    replaces its own rows, also on a day that it shares with another one. The new
    counters come last: a run that failed before has no effect on the next attempt.
    """
    spark = polls.sparkSession
    kept = stored_counters(out_dir)
    resumed = kept.read(spark, before=run)
    resumed = counters if resumed is None else resumed
    decided = f"{out_dir}/decided/run={run}"
    replace_table(A.decide(polls, feeds, resumed), decided)
    stored = spark.read.parquet(decided)
    (A.alert_outbox(stored).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("day").parquet(f"{out_dir}/outbox/run={run}"))
    kept.write(A.counter_update(stored, resumed), run)


def run_outbox(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts of all scheduled runs."""
    return read_back(spark, f"{out_dir}/outbox", T.StructType([*OUTBOX_SCHEMA.fields, RUN]), [*A.OUTBOX_COLUMNS, "run"])


def run_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The decisions of all scheduled runs."""
    return read_back(spark, f"{out_dir}/decided", T.StructType([*DECISIONS_SCHEMA.fields, RUN]), [*A.DECISION_COLUMNS, "run"])


def alert_run_resumed(spark: SparkSession, tables_dir: str, cuts: tuple[dt.datetime, ...] = RUN_CUTS) -> DataFrame:
    """Decisions of successive runs, each over the polls made since the one before."""
    out_dir = new_run_dir(spark, "alert_run_resumed")
    replace_table(P.polls_from_snapshots(tables.snapshots(spark, tables_dir)), f"{out_dir}/polls")
    polls, at = spark.read.parquet(f"{out_dir}/polls"), F.col("polled_at")
    for run, (start, end) in enumerate(zip((None, *cuts), (*cuts, None), strict=True), 1):
        due = polls if start is None else polls.where(at >= F.lit(str(start)).cast("timestamp_ntz"))
        due = due if end is None else due.where(at < F.lit(str(end)).cast("timestamp_ntz"))
        run_scheduled(due, tables.feeds(spark, tables_dir), tables.alert_counters(spark, tables_dir), out_dir, run)
    return run_decisions(spark, out_dir)


# ---------------------------------------------------------------- incremental jobs


def _touched(snapshots: DataFrame, cutoff: dt.datetime, keys: list[str]) -> DataFrame:
    late = snapshots.where(F.col("received_at") >= F.lit(cutoff))
    return late.select(*[F.to_date("polled_at").alias("day") if k == "day" else F.col(k) for k in keys]).distinct()


def backfill_outbox(snapshots: DataFrame, feeds: DataFrame, cutoff: dt.datetime, path: str,
                    repeat_second_run: bool = True) -> DataFrame:
    """Write the outbox from early landings, then replace only the days that
    later landings touched, recomputed from every snapshot of those days."""
    early = snapshots.where(F.col("received_at") < F.lit(cutoff))
    write_outbox(A.alert_outbox(decided_polls(early, feeds)), path)
    days = _touched(snapshots, cutoff, ["day"])
    of_days = snapshots.join(days, F.to_date(snapshots["polled_at"]) == days["day"], "left_semi")
    second = A.alert_outbox(decided_polls(of_days, feeds))
    runs = 2 if repeat_second_run else 1
    for _ in range(runs):
        write_outbox(second, path)
    return read_back(snapshots.sparkSession, path, OUTBOX_SCHEMA, A.OUTBOX_COLUMNS)


def outbox_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox after a first run and a backfill of later landings."""
    path = new_run_dir(spark, "outbox_backfill") + "/outbox"
    return backfill_outbox(tables.snapshots(spark, tables_dir), tables.feeds(spark, tables_dir),
                           BACKFILL_CUTOFF, path)


def upsert_ledger(snapshots: DataFrame, feeds: DataFrame, cutoff: dt.datetime, path: str,
                  repeat_second_run: bool = True) -> DataFrame:
    """Build the ledger from early landings, then upsert the feed-days that
    later landings touched, recomputed from every snapshot of those days.

    The ledger is partitioned by day; a touched day is recomputed for all
    feeds and its partition replaced, which upserts its feed-day rows.
    """
    early = snapshots.where(F.col("received_at") < F.lit(cutoff))
    replace_partitions(A.quota_ledger(decided_polls(early, feeds)), path, ["day"])
    days = _touched(snapshots, cutoff, ["day"])
    of_days = snapshots.join(days, F.to_date(snapshots["polled_at"]) == days["day"], "left_semi")
    second = A.quota_ledger(decided_polls(of_days, feeds))
    for _ in range(2 if repeat_second_run else 1):
        replace_partitions(second, path, ["day"])
    return read_back(snapshots.sparkSession, path, LEDGER_SCHEMA, A.LEDGER_COLUMNS)


def ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger after a first run and an upsert of later landings."""
    path = new_run_dir(spark, "ledger_upsert") + "/ledger"
    return upsert_ledger(tables.snapshots(spark, tables_dir), tables.feeds(spark, tables_dir),
                         BACKFILL_CUTOFF, path)
