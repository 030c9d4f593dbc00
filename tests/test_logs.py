from pyspark.sql import functions as F

from peakwatch.operators import reports as RP
from tests.fixtures import LOG, ODD_LOG, log_df


def test_activity_rows_match_hand_values(spark):
    scanned = RP.log_scan(log_df(spark))
    rows = {r["line_id"]: r for r in RP.activity_table(scanned).collect()}
    assert len(rows) == len(LOG)
    for i, (_line, dow, hour, month, players, server) in enumerate(LOG):
        r = rows[i]
        assert (r["day_of_week"], r["hour"], r["month"], r["online_players"], r["server_name"]) == \
            (dow, hour, month, players, server)


def test_blank_lines_skipped_and_odd_lines_rejected(spark):
    scanned = RP.log_scan(log_df(spark))
    assert scanned.count() == len(LOG) + sum(1 for _l, reason in ODD_LOG if reason)
    rejects = {r["raw"]: r["reason"] for r in RP.log_rejects(scanned).collect()}
    assert rejects == {line: reason for line, reason in ODD_LOG if reason}
    assert RP.activity_table(scanned).count() + len(rejects) == scanned.count()


def test_players_edge_cases(spark):
    from peakwatch.functions.logparse import log_players
    cases = [("x : 7", 7), ("x : 7 ", 0), ("x : 7\r", 0), ("x : 99999999999999999999", 0),
             ("x :007", 7), ("x : -3", 0), ("a:12:34", 34), ("x : ٣", 0)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "line string")
    got = [r[0] for r in df.select(log_players(F.col("line"))).collect()]
    assert got == [v for _, v in cases]


def test_heatmap_in_display_order(spark):
    activity = RP.activity_table(RP.log_scan(log_df(spark)))
    pivot = RP.heatmap_pivot(activity).orderBy("display_pos").collect()
    assert [(r["hour"], r["Monday"], r["Tuesday"]) for r in pivot] == [
        ("9 AM", 1, 0), ("12 PM", 14, 0), ("12 AM", 0, 0), ("10 PM", 0, 587), ("1 PM", 0, 9)]
    for r in pivot:
        assert r["Friday"] == r["Saturday"] == r["Sunday"] == r["Thursday"] == r["Wednesday"] == 0
    cells = RP.heatmap_cells(RP.heatmap_pivot(activity)).collect()
    assert len(cells) == 35
    assert sum(r["masked"] for r in cells) == 1
    assert sorted(r["annotation"] for r in cells if r["annotation"]) == ["14", "587", "9"]


def test_top_servers_and_months(spark):
    activity = RP.activity_table(RP.log_scan(log_df(spark)))
    top = RP.top_servers(RP.server_peak(RP.active_rows(activity))).orderBy("display_pos").collect()
    assert [(r["server_name"], r["online_players"]) for r in top] == [
        ("Red, Blue", 6), ("EU", 7), ("Alpha", 11), ("Beta", 14), ("0", 587)]
    months = RP.monthly_peak(activity).orderBy("display_pos").collect()
    assert [(r["month"], r["online_players"]) for r in months] == [
        ("April", 587), ("February", 9), ("January", 14)]


def test_one_pass_refresh_equals_separate_reports(spark):
    activity = RP.activity_table(RP.log_scan(log_df(spark)))
    pivot = RP.heatmap_pivot(activity)
    separate = RP.long_form(RP.heatmap_cells(pivot),
                            RP.top_servers(RP.server_peak(RP.active_rows(activity))),
                            RP.monthly_peak(activity))
    combined = RP.refresh_reports(activity)
    assert sorted(separate.collect()) == sorted(combined.collect())


def test_top_servers_tie_at_cut_goes_to_smaller_name(spark):
    rows = [(f"S{i:02d}", 5) for i in range(12)] + [("Z", 9)]
    peaks = spark.createDataFrame(rows, "server_name string, online_players long")
    top = RP.top_servers(peaks).orderBy("display_pos").collect()
    assert [r["server_name"] for r in top] == [f"S{i:02d}" for i in range(8, -1, -1)] + ["Z"]
    assert [r["display_pos"] for r in top] == list(range(1, 11))


def test_per_log_reports_agree_with_pooled(spark):
    other = log_df(spark, with_odd=False).withColumn("log_name", F.lit("other.log"))
    lines = log_df(spark).unionByName(other.withColumn("line_id", F.col("line_id") + 1000))
    activity = RP.activity_table(RP.log_scan(lines))
    by_log = RP.heatmap_by_log(activity)
    pooled = RP.heatmap_cells(RP.heatmap_pivot(activity))
    best = by_log.groupBy("hour", "day_of_week").agg(F.max("online_players").alias("v"))
    joined = pooled.join(best, ["hour", "day_of_week"])
    assert joined.where(F.col("v") != F.col("online_players")).count() == 0
    slots = RP.peak_slot_by_log(by_log).collect()
    assert {r["log_name"]: (r["hour"], r["day_of_week"], r["online_players"]) for r in slots} == {
        "demo.log": ("10 PM", "Tuesday", 587), "other.log": ("10 PM", "Tuesday", 587)}
