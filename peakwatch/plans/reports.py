"""Log parsing and report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.functions import logparse as lp
from peakwatch.operators import poll_reports as PR
from peakwatch.operators import polls as P
from peakwatch.operators import quality as Q
from peakwatch.operators import reports as RP
from peakwatch.session import new_run_dir
from peakwatch.sinks.writers import replace_table
from peakwatch.sources import snapshots as S
from peakwatch.sources import tables


def _scanned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.log_scan(tables.log_lines(spark, tables_dir))


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.activity_table(_scanned(spark, tables_dir))


def log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines that are not blank."""
    return _scanned(spark, tables_dir)


def log_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, weekday and month of each line."""
    date = lp.log_date(F.col("line"))
    return _scanned(spark, tables_dir).select(
        "line_id", date.alias("date"), lp.day_of_week(date).alias("day_of_week"),
        lp.month_name(date).alias("month"))


def log_hour_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-hour label of each line's hour."""
    return _scanned(spark, tables_dir).select(
        "line_id", lp.hour_label(lp.hour_of_line(F.col("line"))).alias("hour"))


def log_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player count each line reports."""
    return _scanned(spark, tables_dir).select("line_id", lp.log_players(F.col("line")).alias("online_players"))


def log_server_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server name each line with players reports."""
    players = lp.log_players(F.col("line"))
    return _scanned(spark, tables_dir).select(
        "line_id", lp.log_server_name(F.col("line"), players).alias("server_name"))


def activity_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed activity table."""
    return _activity(spark, tables_dir)


def log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines whose date or hour cannot be read."""
    return RP.log_rejects(_scanned(spark, tables_dir))


def active_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows with at least one player."""
    return RP.active_rows(_activity(spark, tables_dir))


def heatmap_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak players by hour label and weekday."""
    return RP.heatmap_pivot(_activity(spark, tables_dir))


def heatmap_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heatmap as cells with mask and annotation."""
    return RP.heatmap_cells(RP.heatmap_pivot(_activity(spark, tables_dir)))


def server_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak players per server name."""
    return RP.server_peak(RP.active_rows(_activity(spark, tables_dir)))


def top_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest server peaks in chart order."""
    return RP.top_servers(RP.server_peak(RP.active_rows(_activity(spark, tables_dir))))


def monthly_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak players per month name, years pooled."""
    return RP.monthly_peak(_activity(spark, tables_dir))


def heatmap_by_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatmap cells for each log separately."""
    return RP.heatmap_by_log(_activity(spark, tables_dir))


def top_servers_by_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten servers within each log."""
    return RP.top_servers_by_log(RP.active_rows(_activity(spark, tables_dir)))


def monthly_peak_by_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly peaks within each log."""
    return RP.monthly_peak_by_log(_activity(spark, tables_dir))


def peak_slot_by_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest hour and weekday of each log."""
    return RP.peak_slot_by_log(RP.heatmap_by_log(_activity(spark, tables_dir)))


def refresh(lines: DataFrame, out_dir: str) -> DataFrame:
    """The daily report job over a whole log.

    Skips blank lines, quarantines unreadable ones, and replaces the
    heatmap, heatmap cells, top servers and monthly peak tables. The reports
    come from one pre-aggregate, written once. The log is read twice: for that
    and for the unreadable lines. Returns the reports in long form.
    """
    spark = lines.sparkSession
    scanned = RP.log_scan(lines)
    replace_table(RP.log_rejects(scanned), f"{out_dir}/rejects")
    replace_table(RP.report_facts(RP.activity_table(scanned)), f"{out_dir}/_facts")
    facts = spark.read.parquet(f"{out_dir}/_facts")
    pivot, top, monthly = RP.reports_from_facts(facts)
    cells = RP.heatmap_cells(pivot)
    replace_table(pivot, f"{out_dir}/heatmap")
    replace_table(cells, f"{out_dir}/heatmap_cells")
    replace_table(top, f"{out_dir}/top_servers")
    replace_table(monthly, f"{out_dir}/monthly_peak")
    return RP.long_form(spark.read.parquet(f"{out_dir}/heatmap_cells"),
                        spark.read.parquet(f"{out_dir}/top_servers"),
                        spark.read.parquet(f"{out_dir}/monthly_peak"))


def report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the report job into a fresh folder; returns the long form."""
    return refresh(tables.log_lines(spark, tables_dir), new_run_dir(spark, "report_refresh"))


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected deliveries and log lines by reason."""
    return Q.reject_counts(S.snapshot_rejects(tables.snapshots(spark, tables_dir)),
                           RP.log_rejects(_scanned(spark, tables_dir)))


# ---------------------------------------------------------------- from polls


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.polls_from_snapshots(tables.snapshots(spark, tables_dir))


def poll_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy hours per feed straight from the polls."""
    return PR.poll_heatmap(_polls(spark, tables_dir))


def leader_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and leading server: peak and number of polls led."""
    return PR.leader_peaks(_polls(spark, tables_dir))


def poll_top_servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the ten servers with the highest leading counts."""
    return PR.poll_top_servers(PR.leader_peaks(_polls(spark, tables_dir)))


def poll_monthly_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, peak leading count per month name."""
    return PR.poll_monthly_peak(_polls(spark, tables_dir))
