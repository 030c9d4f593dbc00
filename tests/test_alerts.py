from pyspark.sql import functions as F

from peakwatch.operators import alerts as A
from peakwatch.operators import polls as P
from peakwatch.operators import quality as Q
from peakwatch.sources import snapshots as S
from peakwatch.sources.tables import ALERT_COUNTERS_SCHEMA
from tests.fixtures import BROKEN, POLLS, feeds_df, snapshots_df, ts


def _decided(spark, counters=None, rows=None):
    return A.decide(P.polls_from_snapshots(snapshots_df(spark, rows)), feeds_df(spark), counters)


def test_leaders_outcomes_and_quota(spark):
    got = {r["polled_at"]: r for r in A.alert_decisions(_decided(spark)).collect()}
    assert len(got) == len(POLLS)
    for t, _servers, leader, sent_before, outcome in POLLS:
        r = got[ts(t)]
        assert (r["top_name"], r["top_players"]) == (leader or (None, None))
        assert (r["sent_before"], r["outcome"]) == (sent_before, outcome)


def test_list_form_equals_relational_form(spark):
    snaps = snapshots_df(spark)
    obs = S.snapshot_decode(snaps)
    relational = P.poll_summary(P.dedupe_last_wins(P.poll_cap(obs)))
    assert sorted(relational.collect()) == sorted(P.polls_from_snapshots(snaps).collect())
    checked = S.with_payload_checks(S.snapshot_dedupe(snaps))
    assert sorted(P.dedupe_rows_from_lists(checked).collect()) == \
        sorted(P.dedupe_last_wins(P.poll_cap(obs)).collect())


def test_cap_cuts_before_dedupe_and_keeps_empty_polls(spark):
    obs = S.snapshot_decode(snapshots_df(spark))
    polls = {r["polled_at"]: r for r in P.poll_summary(P.dedupe_last_wins(P.poll_cap(obs, 2))).collect()}
    assert (polls[ts("2024-01-01 12:10:00")]["top_name"], polls[ts("2024-01-01 12:10:00")]["top_players"]) == ("A", 30)
    assert ts("2024-01-01 00:05:00") in polls
    assert P.polls_from_snapshots(snapshots_df(spark), cap=2).where(
        F.col("polled_at") == F.lit(ts("2024-01-01 12:10:00"))).first()["top_players"] == 30


def test_rejects_and_decode(spark):
    snaps = snapshots_df(spark)
    rejects = {r["polled_at"]: r["reason"] for r in S.snapshot_rejects(snaps).collect()}
    assert rejects == {ts(t): reason for t, _raw, reason in BROKEN}
    decoded = S.snapshot_decode(snaps)
    empty = decoded.where(F.col("polled_at") == F.lit(ts("2024-01-01 00:05:00"))).collect()
    assert len(empty) == 1 and empty[0]["pos"] is None and empty[0]["name"] is None
    assert decoded.select("polled_at").distinct().count() == len(POLLS)


def test_dedupe_keeps_earliest_landing(spark):
    rows = [(5, 440, "demo", ts("2024-01-01 12:00:00"), ts("2024-01-01 12:00:09"), '{"response":{"servers":[]}}'),
            (5, 440, "demo", ts("2024-01-01 12:00:00"), ts("2024-01-01 12:00:09"), '{"response":{"servers":[]}}'),
            (3, 440, "demo", ts("2024-01-01 12:00:00"), ts("2024-01-02 00:00:00"), '{"response":{"servers":[]}}'),
            (9, 440, "demo", ts("2024-01-01 12:00:00"), ts("2024-01-01 12:00:09"), "<html>")]
    kept = S.snapshot_dedupe(snapshots_df(spark, rows)).collect()
    assert [r["snapshot_id"] for r in kept] == [5]


def test_recipient_entries_kept_exactly(spark):
    feeds = feeds_df(spark, recipients="x@a.org, ,X@A.ORG,")
    decided = A.decide(P.polls_from_snapshots(snapshots_df(spark)), feeds)
    per_alert = A.alert_outbox(decided).where(F.col("polled_at") == F.lit(ts("2024-01-01 12:05:00")))
    assert [r["recipient"] for r in per_alert.orderBy("recipient_pos").collect()] == ["x@a.org", " ", "X@A.ORG", ""]
    none = A.decide(P.polls_from_snapshots(snapshots_df(spark)), feeds_df(spark, recipients=None))
    assert A.alert_outbox(none).count() == 0


def test_stored_counter_resumes_quota(spark):
    counters = spark.createDataFrame([(1, 3, "2024-01-01")], ALERT_COUNTERS_SCHEMA)
    got = {r["polled_at"]: r for r in _decided(spark, counters).collect()}
    assert got[ts("2024-01-01 12:05:00")]["outcome"] == "sent"
    assert got[ts("2024-01-01 12:10:00")]["outcome"] == "quota_exhausted"
    assert got[ts("2024-01-01 12:10:00")]["sent_before"] == 4
    assert got[ts("2024-01-02 00:00:00")]["sent_before"] == 0
    over = spark.createDataFrame([(1, 9, "2024-01-01")], ALERT_COUNTERS_SCHEMA)
    blocked = {r["polled_at"]: r["outcome"] for r in _decided(spark, over).collect()}
    assert blocked[ts("2024-01-01 12:05:00")] == "quota_exhausted"
    slashed = spark.createDataFrame([(1, 3, "2024/01/01"), (7, 2, "2024-05-05")], ALERT_COUNTERS_SCHEMA)
    decided = _decided(spark, slashed)
    assert {r["polled_at"]: r["outcome"] for r in decided.collect()}[ts("2024-01-01 13:05:00")] == "sent"
    counters_out = {r["feed_id"]: (r["sent"], r["last_date"]) for r in A.counter_update(decided, slashed).collect()}
    assert counters_out == {1: (1, "2024-01-02"), 7: (2, "2024-05-05")}


def test_roundtrip_matches_plain_names(spark):
    rt = Q.decision_log_roundtrip(_decided(spark)).collect()
    assert rt and all(r["matches"] for r in rt)


def test_quota_matches_sequential_model(spark):
    """At most ``limit`` sends per day, and they are the day's first candidates."""
    import random
    rng = random.Random(7)
    rows = []
    for i in range(300):
        t = ts("2024-03-01 00:00:00").replace(hour=rng.randrange(24), minute=rng.randrange(60), day=1 + rng.randrange(3))
        rows.append((i, 440, "demo", t, t, '{"response":{"servers":[{"name":"A","players":%d}]}}' % rng.randrange(25)))
    decided = A.decide(P.polls_from_snapshots(snapshots_df(spark, rows)), feeds_df(spark)).collect()
    spent = {}
    for r in sorted(decided, key=lambda r: r["polled_at"]):
        day = r["polled_at"].date()
        cand = r["active"] and r["top_players"] > 10
        expected = "idle" if not r["active"] else "below_threshold" if not cand else \
            "sent" if spent.get(day, 0) < 4 else "quota_exhausted"
        assert r["outcome"] == expected
        assert r["sent_before"] == spent.get(day, 0)
        if expected == "sent":
            spent[day] = spent.get(day, 0) + 1
