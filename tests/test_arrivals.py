"""Alerts on arrival against a plain model that takes one delivery after another."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from peakwatch.sources import tables
from peakwatch.streaming import common as C
from peakwatch.streaming.arrivals import ArrivalAlerts
from tests.fixtures import feeds_df, payload, snapshots_df, ts
from tests.models import decoded, leader


def model(snaps, feeds):
    """Decisions and late deliveries of rows taken in landing order."""
    settings = {(f.appid, f.map): f for f in feeds}
    seen, sent, decisions, late = set(), {}, set(), set()
    for r in sorted(snaps, key=lambda r: (r.received_at, r.snapshot_id)):
        poll, day = (r.appid, r.map, r.polled_at), r.polled_at.date()
        if poll in seen:
            continue
        seen.add(poll)
        if r.received_at >= dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1, minutes=10):
            late.add(r.snapshot_id)
            continue
        servers, feed = decoded(r.payload), settings.get((r.appid, r.map))
        if servers is None or feed is None:
            continue
        active, name, players = leader(servers)
        before = sent.get((feed.feed_id, day), 0)
        outcome = ("idle" if not active else "below_threshold" if players <= feed.threshold
                   else "sent" if before < feed.daily_limit else "quota_exhausted")
        sent[feed.feed_id, day] = before + (outcome == "sent")
        decisions.add((*poll, active, name, players, before, outcome))
    return decisions, late


@pytest.mark.parametrize("cuts", [1, 7, 50])
def test_any_cut_gives_the_decisions_of_the_model(spark, data_dir, tmp_path, cuts):
    folder = os.path.join(data_dir, "sf0.001")
    rows = sorted(tables.snapshots(spark, folder).collect(), key=lambda r: (r.received_at, r.snapshot_id))
    feeds = tables.feeds(spark, folder)
    landing, job = str(tmp_path / "landing"), ArrivalAlerts(str(tmp_path / "out"), feeds)
    size = -(-len(rows) // cuts)
    for i in range(0, len(rows), size):
        C.land(snapshots_df(spark, rows[i:i + size]).coalesce(1), landing, f"part-{i:06d}")
        if i // size == cuts // 2:  # stop here and go on from the checkpoint
            C.run_available(job.start(spark, landing, max_files=1))
    C.run_available(job.start(spark, landing, max_files=1))
    batches = spark.read.parquet(job.path("arrivals")).select("batch_id").distinct().count()
    assert batches == -(-len(rows) // size) > 0.8 * cuts
    decisions, late = model(rows, feeds.collect())
    found = [tuple(r) for r in job.decisions(spark).collect()]
    assert len(found) == len(decisions) and set(found) == decisions
    late_rows = [r.snapshot_id for r in job.late(spark).collect()]
    assert len(late_rows) == len(late) and set(late_rows) == late
    sent = job.decisions(spark).where("outcome = 'sent'").join(feeds, ["appid", "map"])
    addresses = sent.agg(F.sum(F.size(F.split("recipients", ","))).alias("n")).first().n
    assert job.outbox(spark).count() == addresses > 0


def test_late_repeated_and_broken_deliveries(spark, tmp_path):
    def delivery(number, polled, landed, body):
        return (number, 440, "demo", ts(polled), ts(landed), body)

    busy, idle = payload(("A", 50)), payload()
    rows = [
        delivery(1, "2024-01-01 23:58:00", "2024-01-01 23:58:02", "<html>"),
        delivery(2, "2024-01-01 23:59:00", "2024-01-02 00:09:59", busy),
        # Another delivery of the first poll: the broken one came first and counts.
        delivery(3, "2024-01-01 23:58:00", "2024-01-02 00:09:59", busy),
        delivery(4, "2024-01-01 23:57:00", "2024-01-02 00:10:00", busy),
        delivery(5, "2024-01-02 00:10:00", "2024-01-02 00:10:01", idle),
        # Late copies of polls that are late or decided are no polls of their own.
        delivery(6, "2024-01-01 23:57:00", "2024-01-04 09:00:00", busy),
        delivery(7, "2024-01-01 23:59:00", "2024-01-04 09:00:00", busy),
    ]
    landing, job = str(tmp_path / "landing"), ArrivalAlerts(str(tmp_path / "out"), feeds_df(spark))
    for i, part in enumerate([rows[:1], rows[1:4], rows[4:5], rows[5:]]):
        C.land(snapshots_df(spark, part).coalesce(1), landing, f"part-{i}")
        C.run_available(job.start(spark, landing))
    assert {(r.polled_at, r.outcome) for r in job.decisions(spark).collect()} == {
        (ts("2024-01-01 23:59:00"), "sent"), (ts("2024-01-02 00:10:00"), "idle")}
    assert [r.snapshot_id for r in job.late(spark).collect()] == [4]
    assert job.outbox(spark).count() == 2
