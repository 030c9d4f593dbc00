"""Streaming jobs replayed over a table of landed rows.

A replay lands the table into a folder in several rounds, in landing order,
and restarts the streaming query from its checkpoint for each round, so
every result below has come through at least one stop and restart. Round
boundaries fall on whole clock hours of landing time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.session import new_run_dir
from peakwatch.sources import tables
from peakwatch.streaming import common as C
from peakwatch.streaming.alerts import AlertStream
from peakwatch.streaming.arrivals import ArrivalAlerts
from peakwatch.streaming.reports import ReportStream
from peakwatch.streaming.snapshots import SnapshotStream
from peakwatch.streaming.status import FeedStatus

# Number of landing rounds, hence of restarts minus one, in a replay.
DEFAULT_ROUNDS = 3

# Delays, in seconds, for which the kept late deliveries are counted.
LONGER_DELAYS = {"within_6h": 21_600, "within_1d": 86_400, "within_3d": 259_200}


def hour_bounds(df: DataFrame, col: str, rounds: int) -> list[dt.datetime | None]:
    """Split points of ``col`` into ``rounds`` spans, each on a whole hour."""
    lo, hi = df.agg(F.min(col), F.max(col)).collect()[0]
    if lo is None:
        return [None, None]
    step = (hi - lo) / rounds
    inner = sorted({(lo + step * i).replace(minute=0, second=0, microsecond=0) for i in range(1, rounds)})
    return [None, *inner, None]


def _span(col: str, start: dt.datetime | None, end: dt.datetime | None) -> F.Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    return cond


def replay(df: DataFrame, time_col: str, landing: str, start_query, rounds: int = DEFAULT_ROUNDS) -> None:
    """Land ``df`` round by round and drain the stream after each round.

    ``start_query(spark, landing)`` starts the job from its checkpoint and
    returns one query or a list of them.
    """
    spark = df.sparkSession
    bounds = hour_bounds(df, time_col, rounds)
    for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        C.land(df.where(_span(time_col, start, end)), landing, f"round-{i:04d}")
        started = start_query(spark, landing)
        for q in started if isinstance(started, list) else [started]:
            C.run_available(q)


def _run_alert_stream(spark: SparkSession, tables_dir: str) -> tuple[AlertStream, str]:
    out_dir = new_run_dir(spark, "stream_alert_run")
    job = AlertStream(out_dir, tables.feeds(spark, tables_dir))
    replay(tables.snapshots(spark, tables_dir), "received_at", f"{out_dir}/landing", job.start)
    return job, out_dir


def stream_alert_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decision the streaming alert job emits."""
    job, _ = _run_alert_stream(spark, tables_dir)
    return job.decisions(spark)


def late_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries the streaming alert job left out for arriving too late."""
    job, _ = _run_alert_stream(spark, tables_dir)
    return job.late(spark)


def stream_log_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines the streaming alert job appended."""
    job, _ = _run_alert_stream(spark, tables_dir)
    return job.log_table(spark)


def stream_quota_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger the streaming alert job keeps current."""
    job, _ = _run_alert_stream(spark, tables_dir)
    return job.ledger(spark)


def stream_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox rows the streaming alert job wrote."""
    job, _ = _run_alert_stream(spark, tables_dir)
    return job.outbox(spark)


def stream_alert_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decision of the job that alerts as soon as a poll lands."""
    out_dir = new_run_dir(spark, "stream_alert_on_arrival")
    job = ArrivalAlerts(out_dir, tables.feeds(spark, tables_dir))
    replay(tables.snapshots(spark, tables_dir), "received_at", f"{out_dir}/landing", job.start)
    return job.decisions(spark)


def _run_snapshot_stream(spark: SparkSession, tables_dir: str, name: str) -> SnapshotStream:
    out_dir = new_run_dir(spark, name)
    job = SnapshotStream(out_dir)
    replay(tables.snapshots(spark, tables_dir), "received_at", f"{out_dir}/landing", job.start)
    return job


def stream_snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observations table built by the landing stream."""
    return _run_snapshot_stream(spark, tables_dir, "stream_snapshot_ingest").observations(spark)


def stream_poll_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The polls table built by the landing stream."""
    return _run_snapshot_stream(spark, tables_dir, "stream_poll_summary").polls(spark)


def stream_feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live board after all responses have landed."""
    out_dir = new_run_dir(spark, "stream_feed_status")
    job = FeedStatus(out_dir)
    replay(tables.snapshots(spark, tables_dir), "received_at", f"{out_dir}/landing", job.start)
    return job.board(spark)


def late_polls_by_feed(late: DataFrame) -> DataFrame:
    """Late deliveries per feed and day, and how many a longer delay would have kept."""
    return late.groupBy("appid", "map", F.to_date("polled_at").alias("day")).agg(
        F.count("*").alias("late"), F.max("behind").alias("max_behind"),
        *[F.count_if(F.col("behind") <= seconds).alias(name) for name, seconds in LONGER_DELAYS.items()])


def stream_late_polls_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the deliveries that the streaming alert job left out."""
    return late_polls_by_feed(late_polls(spark, tables_dir))


def stream_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports kept current by the report stream, in long form."""
    out_dir = new_run_dir(spark, "stream_report_refresh")
    job = ReportStream(out_dir)
    lines = tables.log_lines(spark, tables_dir)
    landing = f"{out_dir}/landing"
    lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).collect()[0]
    step = max(1, (hi - lo + DEFAULT_ROUNDS) // DEFAULT_ROUNDS) if lo is not None else 1
    for i in range(DEFAULT_ROUNDS):
        if lo is None:
            break
        part = lines.where((F.col("line_id") >= lo + i * step) & (F.col("line_id") < lo + (i + 1) * step))
        C.land(part.orderBy("line_id"), landing, f"round-{i:04d}")
        for q in job.start(spark, landing):
            C.run_available(q)
    return job.long_form(spark)
