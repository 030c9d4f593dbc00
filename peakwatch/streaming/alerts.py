"""The alert job as a stream over landed responses.

Deliveries arrive in landing order. Within a micro-batch, rows are taken
clock hour by clock hour of ``received_at``, so the outcome is the same as if
every landed hour were its own micro-batch, however the files were grouped:

* the first delivery of a poll is used; later ones are ignored;
* with ``M`` the greatest ``polled_at`` of all earlier hours, a delivery
  polled before ``M - delay`` is late: it is kept in a side table and
  decides nothing;
* each feed's daily count carries across batches and restarts; a poll's
  ``sent_before`` adds the feed-day's sends from earlier hours to the
  candidates of its own hour polled before it, capped by the limit;
* state of a day is dropped once ``M - delay`` has passed that day's end.

Every batch appends decisions, late polls, rejects, outbox rows and log
lines under its batch id, and replaces the ledger rows of the days it
touched. Micro-batches must hold whole clock hours of landings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakwatch.functions.times import clock_hour
from peakwatch.operators import alerts as A
from peakwatch.operators import polls as P
from peakwatch.operators import render as R
from peakwatch.sinks.versions import VersionedTable
from peakwatch.sinks.writers import replace_partitions
from peakwatch.sources import snapshots as S
from peakwatch.sources.tables import SNAPSHOTS_SCHEMA
from peakwatch.streaming import common as C
from peakwatch.streaming.snapshots import REJECTS_SCHEMA, keep_new

# How far behind the newest poll a delivery may be before it is late.
DEFAULT_DELAY = dt.timedelta(minutes=10)

WATERMARK_SCHEMA = T.StructType([
    T.StructField("last_hour", T.TimestampNTZType()),
    T.StructField("max_closed", T.TimestampNTZType()),
    T.StructField("max_last", T.TimestampNTZType()),
])

QUOTA_SCHEMA = T.StructType([
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("sent", T.LongType()),
])

DECISIONS_SCHEMA = T.StructType([
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("top_name", T.StringType()),
    T.StructField("top_players", T.LongType()),
    T.StructField("sent_before", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("daily_limit", T.LongType()),
    T.StructField("recipients", T.StringType()),
])

LATE_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("behind", T.LongType()),
])

LOG_TABLE_SCHEMA = T.StructType([
    T.StructField("log_name", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

OUTBOX_SCHEMA = T.StructType([
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("day", T.DateType()),
    T.StructField("recipient_pos", T.IntegerType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("subject", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("sent", T.LongType()),
    T.StructField("day", T.DateType()),
])


def _ts(value: dt.datetime | None) -> F.Column:
    """A wall-clock literal, exact whatever the session or process time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _latest(*times: dt.datetime | None) -> dt.datetime | None:
    return max((t for t in times if t is not None), default=None)


def _hours_and_days(batch: DataFrame) -> tuple[list[tuple], list[dt.date]]:
    """Each landed hour with its newest poll, and the days of all polls, from one pass over the batch.

    One row per hour and one per day are collected, so they are bounded by the batch's
    time span, not by its data.
    """
    times = batch.select(clock_hour("received_at").alias("_hour"), F.to_date("polled_at").alias("_day"), "polled_at")
    found = (times.groupingSets([["_hour"], ["_day"]], "_hour", "_day")
                  .agg(F.max("polled_at").alias("newest")).collect())
    return ([(r["_hour"], r["newest"]) for r in found if r["_hour"] is not None],
            [r["_day"] for r in found if r["_day"] is not None])


class AlertStream:
    """Checkpointed streaming alert job writing into ``out_dir``."""

    def __init__(self, out_dir: str, feeds: DataFrame, delay: dt.timedelta = DEFAULT_DELAY,
                 cap: int | None = P.DEFAULT_CAP):
        self.out_dir = out_dir
        self.feeds = feeds
        self.delay = delay
        self.cap = cap
        self.watermark = VersionedTable(self.path("state/watermark"), WATERMARK_SCHEMA)
        self.quota = VersionedTable(self.path("state/quota"), QUOTA_SCHEMA)

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    # ------------------------------------------------------------ watermark

    def _hour_marks(self, batch: DataFrame, batch_id: int,
                    hours: list[tuple] | None = None) -> tuple[DataFrame, dict]:
        """Per landed hour, the greatest poll time of all earlier hours (M).

        Also returns the watermark state to store after this batch. ``hours`` holds each
        landed hour with its newest poll, and is read from the batch if not given.
        """
        spark = batch.sparkSession
        if hours is None:
            hours, _ = _hours_and_days(batch)
        stored = self.watermark.read(spark, before=batch_id)
        p = None if stored is None else stored.first()
        last_hour = p["last_hour"] if p else None
        max_closed = p["max_closed"] if p else None
        max_last = p["max_last"] if p else None
        marks, earlier = [], None
        for hour, newest in sorted(hours):
            before = max_last if last_hour is not None and last_hour < hour else None
            closed = _latest(max_closed, before, earlier)
            marks.append((hour, closed))
            last, earlier = newest, _latest(earlier, newest)
        state = {
            "last_hour": hour,
            "max_closed": closed,
            "max_last": _latest(last, max_last if last_hour == hour else None),
        }
        return spark.createDataFrame(marks, "_hour timestamp_ntz, _m timestamp_ntz"), state

    # ------------------------------------------------------------ batch

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hours, days = _hours_and_days(batch)
        if not hours:
            return
        delay_s = int(self.delay.total_seconds())
        marks, wm_state = self._hour_marks(batch, batch_id, hours)
        # Stored once summarised: everything below reads a few short columns.
        fresh = keep_new(P.delivered_polls(batch, self.cap), self.path("deliveries"), batch_id, days)
        fresh = fresh.withColumn("_hour", clock_hour("received_at")).join(F.broadcast(marks), on="_hour", how="left")
        behind = F.expr("timestampdiff(SECOND, polled_at, _m)")
        is_late = F.coalesce(F.col("polled_at") < F.col("_m") - F.expr(f"INTERVAL {delay_s} SECONDS"), F.lit(False))
        late = fresh.where(is_late).select("snapshot_id", "appid", "map", "polled_at", "received_at",
                                           behind.cast("bigint").alias("behind"))
        C.replace_batch(late, self.path("late"), batch_id)

        arrived = fresh.where(~is_late)
        C.replace_batch(S.rejects_of(arrived), self.path("rejects"), batch_id)
        polls = arrived.where(F.col("reason").isNull())
        configured = A.configured_polls(polls.select(*P.POLL_COLUMNS, "_hour"), self.feeds)
        quota = self.quota.read(spark, before=batch_id)
        quota = spark.createDataFrame([], QUOTA_SCHEMA) if quota is None else quota
        started = (configured.withColumn("day", F.to_date("polled_at"))
                             .join(quota, on=["appid", "map", "day"], how="left")
                             .withColumn("start", F.coalesce(F.col("sent"), F.lit(0)).cast("bigint"))
                             .drop("sent"))
        decided = A.with_outcome(A.with_daily_quota(started, ["_hour", "polled_at"]))
        C.replace_batch(decided.select(*DECISIONS_SCHEMA.names), self.path("decisions"), batch_id)
        stored = C.read_batch(spark, self.path("decisions"), DECISIONS_SCHEMA, batch_id)

        C.replace_batch(A.alert_outbox(stored), self.path("outbox"), batch_id)
        rendered = R.log_render(stored).withColumn("log_name", R.log_name_of(F.col("map")))
        C.replace_batch(rendered.select("log_name", "polled_at", "seq", "line"), self.path("log_table"), batch_id)
        self._write_logs(stored, batch_id)

        self._update_state(spark, stored, quota, wm_state, batch_id)

    def _write_logs(self, decided: DataFrame, batch_id: int) -> None:
        """Text logs, one folder per log, one sub-folder per batch.

        Decisions are laid out in log order before their lines are rendered, over as many
        tasks as their size asks for, so that a short log is one file.
        """
        laid_out = decided.repartitionByRange(R.log_name_of(F.col("map")), "polled_at")
        lines = (R.log_render(laid_out).withColumn("log_name", R.log_name_of(F.col("map")))
                  .sortWithinPartitions("log_name", "polled_at", "seq")
                  .select("log_name", F.lit(batch_id).cast("long").alias(C.BATCH), "line"))
        (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("log_name", C.BATCH).text(self.path("logs")))

    def _update_state(self, spark: SparkSession, stored: DataFrame, quota: DataFrame,
                      wm_state: dict, batch_id: int) -> None:
        """Add this batch to the counts of open days, and replace the ledger of the days it touched.

        A poll that is not late belongs to a day that is still open, so the counts hold all
        that the ledger needs.
        """
        spent = (stored.groupBy("appid", "map", "day")
                       .agg(F.count_if(F.col("outcome") == A.OUTCOME_SENT).alias("_new")))
        merged = (quota.join(spent, on=["appid", "map", "day"], how="full")
                       .select("appid", "map", "day",
                               (F.coalesce(F.col("sent"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0)))
                               .cast("bigint").alias("sent")))
        touched = merged.join(stored.select("day").distinct(), "day", "left_semi")
        replace_partitions(touched.select(*LEDGER_SCHEMA.names), self.path("ledger"), ["day"])
        newest = max(v for v in (wm_state["max_closed"], wm_state["max_last"]) if v is not None)
        watermark = newest - self.delay
        open_days = merged.where(F.date_add(F.col("day"), 1).cast("timestamp_ntz") > _ts(watermark))
        self.quota.write(open_days, batch_id)
        wm = spark.createDataFrame([(wm_state["last_hour"], wm_state["max_closed"], wm_state["max_last"])],
                                   WATERMARK_SCHEMA)
        self.watermark.write(wm, batch_id)

    # ------------------------------------------------------------ running

    def start(self, spark: SparkSession, landing: str):
        stream = C.file_stream(spark, landing, SNAPSHOTS_SCHEMA)
        return (stream.writeStream.foreachBatch(self.process)
                      .option("checkpointLocation", self.path("_checkpoint"))
                      .trigger(availableNow=True)
                      .start())

    def decisions(self, spark: SparkSession) -> DataFrame:
        return C.read_all(spark, self.path("decisions"), DECISIONS_SCHEMA).select(*A.DECISION_COLUMNS)

    def late(self, spark: SparkSession) -> DataFrame:
        return C.read_all(spark, self.path("late"), LATE_SCHEMA).select(*[f.name for f in LATE_SCHEMA.fields])

    def rejects(self, spark: SparkSession) -> DataFrame:
        return C.read_all(spark, self.path("rejects"), REJECTS_SCHEMA).select(*S.REJECT_COLUMNS)

    def outbox(self, spark: SparkSession) -> DataFrame:
        return C.read_all(spark, self.path("outbox"), OUTBOX_SCHEMA).select(*A.OUTBOX_COLUMNS)

    def log_table(self, spark: SparkSession) -> DataFrame:
        return C.read_all(spark, self.path("log_table"), LOG_TABLE_SCHEMA).select("log_name", "polled_at", "seq", "line")

    def ledger(self, spark: SparkSession) -> DataFrame:
        return C.read_all(spark, self.path("ledger"), LEDGER_SCHEMA).select(*A.LEDGER_COLUMNS)
