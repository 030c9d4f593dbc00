"""The live board after every micro-batch, and the late polls that are counted."""

import os

from peakwatch.sources import tables
from peakwatch.streaming import common as C
from peakwatch.streaming import jobs as SJ
from peakwatch.streaming.status import FeedStatus
from tests import models
from tests.fixtures import payload, snapshots_df, ts


def board_of(snapshots) -> set[tuple]:
    out = set()
    for key, polls in models.polls(snapshots).items():
        active = [at for at, is_active, *_ in polls if is_active]
        out.add((*key, *polls[-1], max(active, default=None)))
    return out


def test_board_equals_a_batch_computation_after_every_part(spark, data_dir, tmp_path):
    rows = tables.snapshots(spark, os.path.join(data_dir, "sf0.001")).collect()
    rows.sort(key=lambda r: (r.received_at, r.snapshot_id))
    landing, job = str(tmp_path / "landing"), FeedStatus(str(tmp_path / "out"))
    assert job.board(spark).count() == 0
    size = -(-len(rows) // 6)
    for start in range(0, len(rows), size):
        C.land(snapshots_df(spark, rows[start:start + size]), landing, f"part-{start:06d}")
        C.run_available(job.start(spark, landing))  # a new start from the checkpoint
        found = [tuple(r) for r in job.board(spark).collect()]
        expected = board_of(rows[:start + size])
        assert len(found) == len(expected) > 0 and set(found) == expected


def test_late_broken_and_repeated_deliveries_do_not_replace_newer_ones(spark, tmp_path):
    job = FeedStatus(str(tmp_path))

    def batch(number, *deliveries):
        return job.process(snapshots_df(spark, [
            (number * 10 + i, 1, "m", ts(f"2024-01-0{day} 10:00:00"), ts(f"2024-01-09 {number:02d}:00:0{i}"), body)
            for i, (day, body) in enumerate(deliveries)]), number)

    batch(0, (3, payload()), (1, "<html>"))
    assert [tuple(r)[3:] for r in job.board(spark).collect()] == [(False, None, None, None)]
    batch(1, (1, payload(("A", 9))), (2, payload(("B", 2))))  # the first poll was broken when it landed first
    for _ in range(2):  # the second time after a stop
        batch(2, (3, payload(("C", 1))), (4, "<html>"))
    assert [tuple(r) for r in job.board(spark).collect()] == [
        (1, "m", ts("2024-01-03 10:00:00"), False, None, None, ts("2024-01-02 10:00:00"))]


def test_late_polls_by_feed(spark):
    rows = [(1, "a", ts("2024-01-01 10:00:00"), behind) for behind in (700, 21_600, 21_601, 300_000)]
    rows += [(1, "a", ts("2024-01-02 10:00:00"), 86_400), (2, "a", ts("2024-01-02 10:00:00"), 259_200)]
    late = spark.createDataFrame(rows, "appid int, map string, polled_at timestamp_ntz, behind long")
    assert sorted((r.appid, r.day.day, *r[3:]) for r in SJ.late_polls_by_feed(late).collect()) == [
        (1, 1, 4, 300_000, 2, 3, 3), (1, 2, 1, 86_400, 0, 1, 1), (2, 2, 1, 259_200, 0, 0, 1)]


def test_an_empty_log_gives_empty_reports(spark, tmp_path):
    tables.log_lines(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001").limit(0).write.parquet(f"{tmp_path}/log_lines.parquet")
    assert SJ.stream_report_refresh(spark, str(tmp_path)).count() == 0
