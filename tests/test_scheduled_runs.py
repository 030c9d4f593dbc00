"""Successive alert runs against a plain model of counters that are kept between them."""

import os

import pytest

from peakwatch.operators import alerts as A
from peakwatch.operators import polls as P
from peakwatch.plans import alerts as PA
from peakwatch.sources import tables
from tests import models


def model(snapshots, feeds, counters):
    """Decisions with their run, from the counters of the run before."""
    settings = {(f.appid, f.map): f for f in feeds}
    kept = {c.feed_id: (c.sent or 0, c.last_date) for c in counters}
    bounds = [None, *PA.RUN_CUTS, None]
    out = set()
    for run in range(1, len(bounds)):
        low, high = bounds[run - 1], bounds[run]
        for key, polls in models.polls(snapshots).items():
            feed, counts = settings.get(key), {}
            if feed is None:
                continue
            sent, day_of_sent = kept.get(feed.feed_id, (0, None))
            for at, active, name, players in polls:
                if (low and at < low) or (high and at >= high):
                    continue
                day = at.strftime("%Y-%m-%d")
                before = counts.setdefault(day, sent if day == day_of_sent else 0)
                outcome = ("idle" if not active else "below_threshold" if players <= feed.threshold
                           else "sent" if before < feed.daily_limit else "quota_exhausted")
                counts[day] += outcome == "sent"
                out.add((*key, at, active, name, players, before, outcome, run))
            if counts:
                kept[feed.feed_id] = (counts[max(counts)], max(counts))
    return out


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_each_run_goes_on_with_the_counters_of_the_last(spark, folder):
    rows = [tuple(r) for r in PA.alert_run_resumed(spark, folder).collect()]
    expected = model(*(t(spark, folder).collect() for t in (tables.snapshots, tables.feeds, tables.alert_counters)))
    assert len(rows) == len(expected) and set(rows) == expected


def test_a_run_that_broke_off_is_repeated_without_lost_or_doubled_alerts(spark, folder, tmp_path, monkeypatch):
    out, feeds, first = str(tmp_path), tables.feeds(spark, folder), tables.alert_counters(spark, folder)
    polls = P.polls_from_snapshots(tables.snapshots(spark, folder)).where("polled_at between '2024-10-12' and '2024-10-13'").cache()
    parts = [polls.where("hour(polled_at) < 18"), polls.where("hour(polled_at) >= 18")]
    PA.run_scheduled(parts[0], feeds, first, out, 1)
    before = sorted(PA.stored_counters(out).read(spark).collect())

    def broken(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(A, "counter_update", broken)
        with pytest.raises(RuntimeError):
            PA.run_scheduled(parts[1], feeds, first, out, 2)
    assert sorted(PA.stored_counters(out).read(spark).collect()) == before
    for _ in range(2):  # a run that was complete can be repeated as well
        PA.run_scheduled(parts[1], feeds, first, out, 2)
    whole = A.alert_outbox(A.decide(polls, feeds, first)).drop("day").collect()
    found = PA.run_outbox(spark, out)
    assert sorted(map(str, found.drop("day", "run").collect())) == sorted(map(str, whole))
    assert found.select("day", "run").distinct().groupBy("day").count().where("count > 1").count() > 0
    assert PA.stored_counters(out).versions(spark) == [1, 2]
