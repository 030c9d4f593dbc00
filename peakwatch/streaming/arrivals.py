"""Alerts within minutes of a poll's landing, decided one poll after another.

Each feed and calendar day has a state of its own in Spark's state store: the polls
that have landed and the alerts sent. A poll is decided when it lands and never again,
so it makes no difference how the stream is cut into micro-batches. The work of a batch
follows its own rows and not the history.

A day closes some minutes after its midnight. Deliveries that land later decide nothing
and go to a side table, and the day's state is dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from peakwatch.operators import alerts as A
from peakwatch.operators import polls as P
from peakwatch.sources import snapshots as S
from peakwatch.sources.tables import SNAPSHOTS_SCHEMA
from peakwatch.streaming import common as C

# How long after midnight polls of the day before are still decided.
CLOSING = dt.timedelta(minutes=10)
# How far landing times may run backwards between micro-batches. A day's state is kept this
# much longer; rows further behind are ignored.
DISORDER = dt.timedelta(hours=1)
# Time between micro-batches of the continuous job.
EVERY = "5 minutes"

OUTCOME_LATE = "late"

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"

# One row for each delivery that is the first of its poll. ``outcome`` is NULL for a poll
# that cannot be decided: its payload is broken or its feed has no settings.
ARRIVALS_SCHEMA = T.StructType([
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("top_name", T.StringType()),
    T.StructField("top_players", T.LongType()),
    T.StructField("sent_before", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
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

# Alerts sent, and the poll times that have landed, in microseconds.
_STATE = "sent long, landed array<long>"


def _micros(column: str) -> str:
    return f"timestampdiff(MICROSECOND, {_EPOCH}, {column})"


def decide_arrivals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Decides the deliveries of one feed and day in landing order."""
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(batches).sort_values(["received_at", "snapshot_id"])
    sent, landed = state.get if state.exists else (0, [])
    landed, seen, before = list(landed), set(landed), len(landed)
    decided: list[tuple[Any, Any]] = []
    kept = []
    for row in rows[["micros", "is_late", "decidable", "active", "candidate", "daily_limit"]].itertuples():
        if row.micros in seen:
            kept.append(False)
            continue
        kept.append(True)
        if row.is_late:
            decided.append((None, OUTCOME_LATE))
            continue
        seen.add(row.micros)
        landed.append(row.micros)
        if not row.decidable:
            decided.append((None, None))
            continue
        outcome = A.OUTCOME_IDLE if not row.active else A.OUTCOME_BELOW if not row.candidate else (
            A.OUTCOME_SENT if sent < row.daily_limit else A.OUTCOME_EXHAUSTED)
        decided.append((sent, outcome))
        sent += outcome == A.OUTCOME_SENT
    if len(landed) > before:  # a closed day gets no new time to end at
        state.update((sent, landed))
        state.setTimeoutTimestamp(int(rows["closes"].iat[0]) // 1000)
    out = rows[kept]
    yield pd.DataFrame({
        "appid": out["appid"], "map": out["map"], "polled_at": out["polled_at"], "active": out["active"],
        "top_name": out["top_name"], "top_players": out["top_players"],
        "sent_before": pd.array([s for s, _ in decided], "Int64"), "outcome": pd.array([o for _, o in decided], object),
        "snapshot_id": out["snapshot_id"], "received_at": out["received_at"]})


class ArrivalAlerts:
    """Checkpointed job that writes arrivals and the outbox of its alerts under ``out_dir``."""

    def __init__(self, out_dir: str, feeds: DataFrame, cap: int | None = P.DEFAULT_CAP):
        self.out_dir = out_dir
        self.feeds = feeds
        self.cap = cap

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def arrivals(self, deliveries: DataFrame) -> DataFrame:
        """What becomes of each poll, from a stream of deliveries in landing order."""
        settings = self.feeds.select(*A.FEED_KEY, "threshold", "daily_limit")
        checked = P.with_list_summary(S.with_payload_checks(deliveries), "servers", self.cap)
        known = checked.drop("payload", "servers").join(settings, A.FEED_KEY, "left")
        closes = F.expr(f"{_micros('cast(date_add(day, 1) AS timestamp_ntz)')} + {int(CLOSING.total_seconds())} * 1000000L")
        rows = (known.withColumn("day", F.to_date("polled_at")).withColumn("closes", closes)
                .withColumn("micros", F.expr(_micros("polled_at")))
                # The same clock in every session time zone, as the watermark needs an instant.
                .withColumn("landed", F.timestamp_micros(F.expr(_micros("received_at"))))
                .withColumn("is_late", F.expr(_micros("received_at")) >= F.col("closes"))
                .withColumn("decidable", F.col("reason").isNull() & F.col("daily_limit").isNotNull())
                .withColumn("candidate", F.coalesce(F.col("top_players") > F.col("threshold"), F.lit(False)))
                .drop("reason", "threshold"))
        return (rows.withWatermark("landed", f"{int(DISORDER.total_seconds())} seconds")
                .groupBy(*A.FEED_KEY, "day")
                .applyInPandasWithState(decide_arrivals, ARRIVALS_SCHEMA, _STATE, "append", GroupStateTimeout.EventTimeTimeout))

    def write(self, arrivals: DataFrame, batch_id: int) -> None:
        """Stores a micro-batch; one that is repeated after a stop replaces its own rows."""
        spark = arrivals.sparkSession
        C.replace_batch(arrivals, self.path("arrivals"), batch_id)
        stored = C.read_batch(spark, self.path("arrivals"), ARRIVALS_SCHEMA, batch_id)
        sent = stored.where(F.col("outcome") == A.OUTCOME_SENT).join(
            self.feeds.select(*A.FEED_KEY, "label", "recipients"), A.FEED_KEY)
        C.replace_batch(A.alert_outbox(sent), self.path("outbox"), batch_id)

    def start(self, spark: SparkSession, landing: str, every: str | None = None,
              max_files: int | None = None) -> StreamingQuery:
        """Handles all that has landed and ends, or goes on at each ``every``, such as :data:`EVERY`."""
        stream = C.file_stream(spark, landing, SNAPSHOTS_SCHEMA, max_files)
        writer = (self.arrivals(stream).writeStream.foreachBatch(self.write).outputMode("append")
                  .option("checkpointLocation", self.path("_checkpoint")))
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()

    def decisions(self, spark: SparkSession) -> DataFrame:
        """Every decided poll."""
        rows = C.read_all(spark, self.path("arrivals"), ARRIVALS_SCHEMA)
        return rows.where(F.col("outcome") != OUTCOME_LATE).select(*A.DECISION_COLUMNS)

    def late(self, spark: SparkSession) -> DataFrame:
        """First deliveries of polls that landed after their day had closed."""
        rows = C.read_all(spark, self.path("arrivals"), ARRIVALS_SCHEMA)
        is_late = F.coalesce(F.col("outcome") == OUTCOME_LATE, F.lit(False))
        # A closed day has no state, so later deliveries of the same poll are told apart here.
        late = S.first_landed(rows.where(is_late).select("snapshot_id", *S.POLL_KEY, "received_at"))
        return late.join(rows.where(~is_late), S.POLL_KEY, "left_anti")

    def outbox(self, spark: SparkSession) -> DataFrame:
        return C.read_all(spark, self.path("outbox"), OUTBOX_SCHEMA).select(*A.OUTBOX_COLUMNS)
