"""Reports over whole tables against plain loops over the same polls."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from peakwatch.operators import alerts as A
from peakwatch.plans import alerts as PA
from peakwatch.plans import reports as PR
from peakwatch.plans import snapshots as PS
from peakwatch.sources import tables
from tests import models
from tests.fixtures import feeds_df, snapshots_df


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def snapshots(spark, folder):
    return tables.snapshots(spark, folder).collect()


@pytest.fixture(scope="module")
def polls(snapshots):
    return models.polls(snapshots)


@pytest.fixture(scope="module")
def feeds(spark, folder):
    return {(f.appid, f.map): f for f in tables.feeds(spark, folder).collect()}


def same(rows, expected) -> bool:
    def plain(row):
        return tuple(tuple(v) if isinstance(v, list) else round(v, 9) if isinstance(v, float) else v for v in row)

    found, expected = Counter(map(plain, rows.collect())), Counter(map(plain, expected))
    assert not found - expected and not expected - found
    return bool(expected)


def hour(at) -> str:
    return at.strftime("%I %p").lstrip("0")


def test_candidates_are_strictly_above_the_threshold(spark, folder, polls, feeds):
    assert same(PA.alert_candidates(spark, folder), [
        (*k, at, name, n) for k, v in polls.items() if k in feeds for at, _, name, n in v if n and n > feeds[k].threshold])
    at_threshold = snapshots_df(spark).sparkSession.createDataFrame(
        [(440, "demo", dt.datetime(2024, 1, 1, i), True, "A", n) for i, n in enumerate((9, 10, 11))]
        + [(440, m, dt.datetime(2024, 1, 2), True, "A", 99) for m in ("Demo", "demo ", "demo2")],
        "appid int, map string, polled_at timestamp_ntz, active boolean, top_name string, top_players long")
    assert [r.top_players for r in A.alert_candidates(at_threshold, feeds_df(spark)).collect()] == [11]


def test_feed_filter_takes_the_map_exactly(spark, folder, snapshots):
    wanted = (PS.EXAMPLE_APPID, PS.EXAMPLE_MAP)
    expected = []
    for r in models.kept_deliveries(snapshots):
        servers = models.decoded(r.payload)
        if (r.appid, r.map) == wanted and servers is not None:
            expected += [(r.snapshot_id, *wanted, r.polled_at, i, *s) for i, s in enumerate(servers)]
            expected += [] if servers else [(r.snapshot_id, *wanted, r.polled_at, None, None, None)]
    assert same(PS.feed_filter(spark, folder), expected)
    maps = spark.createDataFrame([(1, m) for m in ("race", "Race", "race ", "race2", "rac")], "appid int, map string")
    assert [r.map for r in PS.P.feed_filter(maps, 1, "race").collect()] == ["race"]


def test_peaks_per_feed(spark, folder, polls):
    slots, months, led = defaultdict(int), defaultdict(int), defaultdict(list)
    for k, v in polls.items():
        for at, active, name, n in v:
            slots[*k, hour(at), at.strftime("%A")] = max(slots[*k, hour(at), at.strftime("%A")], n or 0)
            months[*k, at.strftime("%B")] = max(months[*k, at.strftime("%B")], n or 0)
            if active:
                led[*k, name].append(n)
    assert same(PR.poll_heatmap(spark, folder), [(*k, n) for k, n in slots.items()])
    assert same(PR.leader_peaks(spark, folder), [(*k, max(n), len(n)) for k, n in led.items()])
    assert same(PR.poll_monthly_peak(spark, folder).select("appid", "map", "month", "online_players"),
                [(*k, n) for k, n in months.items()])
    top = []
    for k in polls:
        best = sorted(((-max(n), name) for (a, m, name), n in led.items() if (a, m) == k), key=lambda x: (x[0], x[1].encode()))[:10]
        top += [(*k, name, -less, len(best) - i) for i, (less, name) in enumerate(best)]
    assert same(PR.poll_top_servers(spark, folder), top)


def test_outcomes_per_feed_and_day(spark, folder, polls, feeds):
    counts, days = Counter(), defaultdict(lambda: [0, 0, None, 0, 0, 0])
    for k, v in polls.items():
        for at, active, _, n in v if k in feeds else []:
            day = days[*k, at.date()]
            busy = bool(active) and n > feeds[k].threshold
            sent = busy and day[4] < feeds[k].daily_limit
            counts[*k, "idle" if not active else "below_threshold" if not busy else "sent" if sent else "quota_exhausted"] += 1
            day[:] = [day[0] + 1, day[1] + active, max(day[2] or 0, n) if active else day[2], day[3] + busy, day[4] + sent,
                      day[5] + busy - sent]
    assert same(PA.outcome_counts(spark, folder), [(*k, n) for k, n in counts.items()])
    assert same(PA.feed_daily_summary(spark, folder), [(*k, *v) for k, v in days.items()])
