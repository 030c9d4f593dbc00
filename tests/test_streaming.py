import datetime as dt
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from peakwatch.plans import reports as PR
from peakwatch.plans import snapshots as PS
from peakwatch.sources import tables
from peakwatch.streaming import common as C
from peakwatch.streaming import jobs as SJ
from peakwatch.streaming.alerts import AlertStream
from peakwatch.streaming.snapshots import SnapshotStream
from tests.fixtures import POLLS, feeds_df, payload, snapshots_df, ts
from tests.models import decoded, leader


def _drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        C.run_available(q)


def test_alert_stream_across_restart_and_late_row(spark):
    out = tempfile.mkdtemp(prefix="alert-stream-")
    landing = f"{out}/landing"
    first = [(100 + i, 440, "demo", ts(t), ts(t) + dt.timedelta(seconds=3), payload(*s))
             for i, (t, s, *_r) in enumerate(POLLS[:6])]
    # Polls 7-11 land together, listed in reverse, an hour after the last of them.
    landed = ts("2024-01-02 00:30:00")
    second = [(100 + i, 440, "demo", ts(t), landed, payload(*s))
              for i, (t, s, *_r) in reversed(list(enumerate(POLLS)))][:5]
    late = [(300, 440, "demo", ts("2024-01-01 08:00:00"), ts("2024-01-02 02:00:00"), payload(("A", 50)))]
    job = AlertStream(out, feeds_df(spark))
    for i, rows in enumerate([first, second, late]):
        C.land(snapshots_df(spark, rows), landing, f"round-{i}")
        _drain(job.start(spark, landing))
    got = {r["polled_at"]: (r["sent_before"], r["outcome"]) for r in job.decisions(spark).collect()}
    assert got == {ts(t): (sb, outcome) for t, _s, _l, sb, outcome in POLLS}
    late_rows = job.late(spark).collect()
    assert [(r["snapshot_id"], r["behind"]) for r in late_rows] == [(300, 16 * 3600)]
    ledger = {str(r["day"]): r["sent"] for r in job.ledger(spark).collect()}
    assert ledger == {"2024-01-01": 4, "2024-01-02": 1}
    assert job.outbox(spark).count() == 10
    assert job.log_table(spark).count() == 29


def test_alert_stream_replays_a_batch_without_duplicates(spark):
    out = tempfile.mkdtemp(prefix="alert-replay-")
    rows = [(100 + i, 440, "demo", ts(t), ts(t) + dt.timedelta(seconds=3), payload(*s))
            for i, (t, s, *_r) in enumerate(POLLS)]
    job = AlertStream(out, feeds_df(spark))
    batch = snapshots_df(spark, rows)
    job.process(batch, 0)
    job.process(batch, 0)
    assert job.decisions(spark).count() == len(POLLS)
    assert job.outbox(spark).count() == 10
    job.process(batch, 1)
    assert job.decisions(spark).count() == len(POLLS)


def brute_force_stream(snaps: pd.DataFrame, feeds: pd.DataFrame):
    """A direct sequential reading of the streaming alert rules."""
    settings = {(r.appid, r.map): r for r in feeds.itertuples()}
    snaps = snaps.sort_values(["received_at", "snapshot_id"]).assign(hour=lambda d: d.received_at.dt.floor("h"))
    seen, mark, spent, decisions, late = set(), None, {}, [], []
    for _hour, group in snaps.groupby("hour", sort=True):
        polls = []
        for r in group.itertuples():
            key = (r.appid, r.map, r.polled_at)
            if key in seen:
                continue
            seen.add(key)
            if mark is not None and r.polled_at < mark - dt.timedelta(minutes=10):
                late.append(r.snapshot_id)
                continue
            servers = decoded(r.payload)
            if servers is not None and (r.appid, r.map) in settings:
                polls.append((r.appid, r.map, r.polled_at, *leader(servers)))
        earlier = {}
        made = []
        for a, m, t, active, name, players in sorted(polls, key=lambda x: x[2]):
            f = settings[(a, m)]
            k = (a, m, t.date())
            before = min(f.daily_limit, spent.get(k, 0) + earlier.get(k, 0))
            if active and players > f.threshold:
                earlier[k] = earlier.get(k, 0) + 1
            outcome = ("idle" if not active else "below_threshold" if players <= f.threshold
                       else "sent" if before < f.daily_limit else "quota_exhausted")
            made.append((a, m, t, before, outcome))
        for a, m, t, _b, outcome in made:
            if outcome == "sent":
                spent[(a, m, t.date())] = spent.get((a, m, t.date()), 0) + 1
        decisions += made
        newest = group.polled_at.max()
        mark = newest if mark is None else max(mark, newest)
    return decisions, late


def test_alert_stream_equals_sequential_model(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    got = SJ.stream_alert_run(spark, tables_dir).collect()
    snaps = pd.read_parquet(tables.table_path(tables_dir, "snapshots"))
    feeds = pd.read_parquet(tables.table_path(tables_dir, "feeds"))
    expected, late = brute_force_stream(snaps, feeds)
    assert sorted((r["appid"], r["map"], r["polled_at"], r["sent_before"], r["outcome"]) for r in got) == \
        sorted((a, m, t.to_pydatetime(), b, o) for a, m, t, b, o in expected)
    assert sorted(r["snapshot_id"] for r in SJ.late_polls(spark, tables_dir).collect()) == sorted(late)


def test_landing_stream_equals_batch(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="landing-stream-")
    job = SnapshotStream(out)
    SJ.replay(tables.snapshots(spark, tables_dir), "received_at", f"{out}/landing", job.start, rounds=4)
    assert sorted(job.polls(spark).collect()) == sorted(PS.poll_summary(spark, tables_dir).collect())
    assert sorted(job.observations(spark).collect()) == sorted(PS.snapshot_decode(spark, tables_dir).collect())
    assert sorted(job.rejects(spark).collect()) == sorted(PS.snapshot_rejects(spark, tables_dir).collect())


def test_report_stream_equals_batch(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    streamed = SJ.stream_report_refresh(spark, tables_dir).collect()
    assert sorted(streamed, key=str) == sorted(PR.report_refresh(spark, tables_dir).collect(), key=str)


def test_stream_outputs_partition_the_arrivals(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    decided = SJ.stream_alert_run(spark, tables_dir).select("appid", "map", "polled_at")
    late = SJ.late_polls(spark, tables_dir).select("appid", "map", "polled_at")
    assert decided.join(late, ["appid", "map", "polled_at"]).count() == 0
    ledger = SJ.stream_quota_ledger(spark, tables_dir)
    feeds = tables.feeds(spark, tables_dir)
    over = ledger.join(feeds, ["appid", "map"]).where(F.col("sent") > F.col("daily_limit"))
    assert over.count() == 0


def test_streams_decode_each_payload_once(spark):
    rows = [(1, 440, "demo", ts("2024-01-01 08:00:00"), ts("2024-01-01 08:00:03"), payload(("A", 5))),
            (2, 440, "demo", ts("2024-01-01 08:05:00"), ts("2024-01-01 08:05:03"), "{broken")]
    for job in (AlertStream(tempfile.mkdtemp(prefix="alert-once-"), feeds_df(spark)),
                SnapshotStream(tempfile.mkdtemp(prefix="landing-once-"))):
        job.process(snapshots_df(spark, rows), 0)
        # All outputs come from this table, which holds no text that would have to be decoded again.
        stored = spark.read.parquet(job.path("deliveries")).select("snapshot_id", "reason", "payload").collect()
        assert sorted(map(tuple, stored)) == [(1, None, None), (2, "not_json", "{broken")]
        assert [(r.snapshot_id, r.raw) for r in job.rejects(spark).collect()] == [(2, "{broken")]


def test_landed_files_are_small_enough_to_share_out(spark, monkeypatch):
    monkeypatch.setattr(C, "ROWS_PER_FILE", 10)
    landing = f"{tempfile.mkdtemp(prefix='land-')}/landing"
    C.land(spark.range(95).coalesce(1), landing, "all")
    landed = spark.read.parquet(landing)
    assert landed.count() == 95 and len(landed.inputFiles()) == 10


def test_hours_of_a_batch_are_read_once(spark):
    rows = [(i, 440, "demo", ts(f"2024-01-01 0{i}:10:00"), ts(f"2024-01-01 0{i}:20:00"), payload()) for i in (2, 1, 4)]
    batch = snapshots_df(spark, rows).persist()
    batch.count()
    spark.sparkContext.setJobGroup("hour-marks", "")
    try:
        marks, state = AlertStream(tempfile.mkdtemp(prefix="hour-marks-"), feeds_df(spark))._hour_marks(batch, 0)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("hour-marks")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        batch.unpersist()
    assert len(jobs) <= 2  # the shuffle, and its result
    assert sorted(tuple(r) for r in marks.collect()) == [
        (ts("2024-01-01 01:00:00"), None), (ts("2024-01-01 02:00:00"), ts("2024-01-01 01:10:00")),
        (ts("2024-01-01 04:00:00"), ts("2024-01-01 02:10:00"))]
    assert state == {"last_hour": ts("2024-01-01 04:00:00"), "max_closed": ts("2024-01-01 02:10:00"),
                     "max_last": ts("2024-01-01 04:10:00")}


def test_short_log_of_a_batch_is_one_ordered_file(spark):
    rows = [(100 + i, 440, "demo", ts(t), ts(t) + dt.timedelta(seconds=3), payload(*s))
            for i, (t, s, *_r) in enumerate(POLLS)]
    job = AlertStream(tempfile.mkdtemp(prefix="alert-logs-"), feeds_df(spark))
    job.process(snapshots_df(spark, rows), 0)
    written = spark.read.text(job.path("logs"))
    assert len(written.inputFiles()) == 1
    assert [r["value"] for r in written.collect()] == \
        [r["line"] for r in job.log_table(spark).orderBy("polled_at", "seq").collect()]


def test_alert_stream_reads_a_batch_twice(spark):
    rows = [(i, 440, "demo", ts(f"2024-01-0{i} 08:00:00"), ts(f"2024-01-0{i} 08:00:03"), payload(("A", 5)))
            for i in (1, 2, 3)]
    reads = spark.sparkContext.accumulator(0)

    def count(_):
        reads.add(1)
        return True

    batch = snapshots_df(spark, rows).where(F.udf(count, "boolean").asNondeterministic()("snapshot_id"))
    job = AlertStream(tempfile.mkdtemp(prefix="alert-reads-"), feeds_df(spark))
    job.process(batch, 0)
    assert reads.value == 2 * len(rows)  # once for its times, once to decode it
    assert job.decisions(spark).count() == len(rows)
