"""Parse poller logs into the activity table and build peak reports.

Every report takes a maximum, and maxima combine, so all three reports of a
refresh are derived from one small pre-aggregate (:func:`report_facts`) that
a single scan of the log produces. Display order is data: each report row
carries a 1-based ``display_pos``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.functions import logparse as lp

# Weekday columns of the heatmap, in the order their names sort.
DAYS = ["Friday", "Monday", "Saturday", "Sunday", "Thursday", "Tuesday", "Wednesday"]

# Number of servers in a top-servers report.
TOP_K = 10

REPORT_HEATMAP = "heatmap"
REPORT_TOP_SERVERS = "top_servers"
REPORT_MONTHLY = "monthly_peak"

ACTIVITY_COLUMNS = ["line_id", "log_name", "date", "day_of_week", "hour", "month",
                    "online_players", "server_name"]
REJECT_COLUMNS = ["line_id", "log_name", "raw", "reason"]
LONG_FORM_COLUMNS = ["report", "label", "day_of_week", "online_players", "display_pos"]

REASON_BAD_DATE = "bad_date"
REASON_BAD_HOUR = "bad_hour"


# ---------------------------------------------------------------- parsing


def log_scan(lines: DataFrame) -> DataFrame:
    """Rows whose line is not blank, unchanged."""
    return lines.where(~lp.is_blank(F.col("line")))


def parse_lines(scanned: DataFrame) -> DataFrame:
    """Add every derived column of a line, valid or not."""
    line = F.col("line")
    return (scanned.withColumn("date", lp.log_date(line))
                   .withColumn("hour", lp.hour_label(lp.hour_of_line(line)))
                   .withColumn("day_of_week", lp.day_of_week(F.col("date")))
                   .withColumn("month", lp.month_name(F.col("date")))
                   .withColumn("online_players", lp.log_players(line))
                   .withColumn("server_name", lp.log_server_name(line, F.col("online_players"))))


def _is_valid() -> Column:
    return F.col("date").isNotNull() & F.col("hour").isNotNull()


def activity_table(scanned: DataFrame) -> DataFrame:
    """One row per readable line: calendar, hour label, players and server."""
    return parse_lines(scanned).where(_is_valid()).select(*ACTIVITY_COLUMNS)


def log_rejects(scanned: DataFrame) -> DataFrame:
    """Non-blank lines whose date or hour cannot be read, with the reason."""
    line = F.col("line")
    date = lp.log_date(line)
    hour = lp.hour_of_line(line)
    reason = F.when(date.isNull(), F.lit(REASON_BAD_DATE)).when(hour.isNull(), F.lit(REASON_BAD_HOUR))
    return (scanned.withColumn("reason", reason).where(F.col("reason").isNotNull())
                   .select("line_id", "log_name", F.col("line").alias("raw"), "reason"))


def active_rows(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("online_players") > 0)


# ---------------------------------------------------------------- heatmap


def _weekday_maxima(facts: DataFrame, keys: list[str], hour: str = "hour",
                    day: str = "day_of_week", value: str = "online_players") -> DataFrame:
    """One row per key and hour with a peak column per weekday (0 if none)."""
    cols = [F.coalesce(F.max(F.when(F.col(day) == F.lit(d), F.col(value))),
                       F.lit(0)).cast("bigint").alias(d) for d in DAYS]
    return facts.groupBy(*keys, F.col(hour).alias("hour")).agg(*cols)


def _hour_display_pos(keys: list[str]) -> Column:
    w = Window.partitionBy(*keys).orderBy(F.col("hour").desc()) if keys else \
        Window.orderBy(F.col("hour").desc())
    return F.row_number().over(w).cast("bigint")


def heatmap_pivot(activity: DataFrame) -> DataFrame:
    """Peak players by hour label and weekday; hours sorted descending as text."""
    wide = _weekday_maxima(activity, [])
    return wide.select("hour", *DAYS, _hour_display_pos([]).alias("display_pos"))


def _cells(wide: DataFrame, keys: list[str]) -> DataFrame:
    long = wide.unpivot([*keys, "hour", "display_pos"], DAYS, "day_of_week", "online_players")
    v = F.col("online_players")
    return long.select(*keys, "hour", "day_of_week", v.cast("bigint").alias("online_players"),
                       (v == 1).alias("masked"),
                       F.when(v.isin(0, 1), F.lit("")).otherwise(v.cast("string")).alias("annotation"),
                       "display_pos")


def heatmap_cells(pivot: DataFrame) -> DataFrame:
    """Seven cells per hour row, with the chart's mask (ones) and annotation."""
    return _cells(pivot, [])


def heatmap_by_log(activity: DataFrame) -> DataFrame:
    """Heatmap cells computed within each log."""
    wide = _weekday_maxima(activity, ["log_name"])
    wide = wide.withColumn("display_pos", _hour_display_pos(["log_name"]))
    return _cells(wide, ["log_name"])


def peak_slot_by_log(cells_by_log: DataFrame) -> DataFrame:
    """The busiest cell of each log; ties to the smaller display_pos, then weekday."""
    w = Window.partitionBy("log_name").orderBy(F.col("online_players").desc(),
                                               F.col("display_pos").asc(),
                                               F.col("day_of_week").asc())
    return (cells_by_log.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
                        .select("log_name", "hour", "day_of_week", "online_players"))


# ---------------------------------------------------------------- servers


def server_peak(active: DataFrame) -> DataFrame:
    """Greatest count per server name."""
    return active.groupBy("server_name").agg(F.max("online_players").alias("online_players"))


def _ranked_top(df: DataFrame, keys: list[str], name: str, value: str, k: int) -> DataFrame:
    order = [F.col(value).desc(), F.col(name).asc()]
    w_rank = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w_rank)).where(F.col("_rank") <= k)
    w_all = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return (ranked.withColumn("display_pos", (F.count(F.lit(1)).over(w_all) + 1 - F.col("_rank")).cast("bigint"))
                  .drop("_rank"))


def top_servers(peaks: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest peaks (ties by name), drawn in reverse rank order.

    The cut runs as a distributed top-k before any single-partition step.
    """
    cut = peaks.orderBy(F.col("online_players").desc(), F.col("server_name").asc()).limit(k)
    return _ranked_top(cut, [], "server_name", "online_players", k).select(
        "server_name", "online_players", "display_pos")


def top_servers_by_log(active: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest server peaks within each log."""
    peaks = active.groupBy("log_name", "server_name").agg(F.max("online_players").alias("online_players"))
    return _ranked_top(peaks, ["log_name"], "server_name", "online_players", k).select(
        "log_name", "server_name", "online_players", "display_pos")


# ---------------------------------------------------------------- months


def _month_display_pos(keys: list[str]) -> Column:
    w = Window.partitionBy(*keys).orderBy("month") if keys else Window.orderBy("month")
    return F.row_number().over(w).cast("bigint")


def monthly_peak(activity: DataFrame) -> DataFrame:
    """Greatest count per month name, years pooled, months alphabetical."""
    agg = activity.groupBy("month").agg(F.max("online_players").alias("online_players"))
    return agg.select("month", "online_players", _month_display_pos([]).alias("display_pos"))


def monthly_peak_by_log(activity: DataFrame) -> DataFrame:
    agg = activity.groupBy("log_name", "month").agg(F.max("online_players").alias("online_players"))
    return agg.select("log_name", "month", "online_players",
                      _month_display_pos(["log_name"]).alias("display_pos"))


# ---------------------------------------------------------------- one-pass refresh


def report_facts(activity: DataFrame) -> DataFrame:
    """Peaks keyed by ``(report, label, day_of_week)`` for all three reports.

    Each activity row contributes to the heatmap cell, its month and, when it
    has players, its server. One aggregation with map-side combining
    produces at most 168 + 12 + (number of servers) rows.
    """
    v = F.col("online_players")
    entries = F.array(
        F.struct(F.lit(REPORT_HEATMAP).alias("report"), F.col("hour").alias("label"),
                 F.col("day_of_week").alias("day_of_week"), v.alias("online_players")),
        F.struct(F.lit(REPORT_MONTHLY).alias("report"), F.col("month").alias("label"),
                 F.lit(None).cast("string").alias("day_of_week"), v.alias("online_players")),
        F.struct(F.lit(REPORT_TOP_SERVERS).alias("report"), F.col("server_name").alias("label"),
                 F.lit(None).cast("string").alias("day_of_week"), v.alias("online_players")),
    )
    exploded = (activity.select(F.inline(entries))
                        .where((F.col("report") != F.lit(REPORT_TOP_SERVERS)) | (F.col("online_players") > 0)))
    return (exploded.groupBy("report", "label", "day_of_week")
                    .agg(F.max("online_players").alias("online_players")))


def reports_from_facts(facts: DataFrame, k: int = TOP_K) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Heatmap pivot, top servers and monthly peak from :func:`report_facts`."""
    heat = facts.where(F.col("report") == REPORT_HEATMAP)
    wide = _weekday_maxima(heat, [], hour="label")
    pivot = wide.select("hour", *DAYS, _hour_display_pos([]).alias("display_pos"))
    servers = (facts.where(F.col("report") == REPORT_TOP_SERVERS)
                    .select(F.col("label").alias("server_name"), "online_players"))
    months = (facts.where(F.col("report") == REPORT_MONTHLY)
                   .select(F.col("label").alias("month"), "online_players"))
    monthly = months.select("month", "online_players", _month_display_pos([]).alias("display_pos"))
    return pivot, top_servers(servers, k), monthly


def long_form(cells: DataFrame, top: DataFrame, monthly: DataFrame) -> DataFrame:
    """The three reports as rows of ``report, label, day_of_week, online_players, display_pos``."""
    none = F.lit(None).cast("string")
    return (cells.select(F.lit(REPORT_HEATMAP).alias("report"), F.col("hour").alias("label"),
                         "day_of_week", "online_players", "display_pos")
            .unionByName(top.select(F.lit(REPORT_TOP_SERVERS).alias("report"),
                                    F.col("server_name").alias("label"), none.alias("day_of_week"),
                                    "online_players", "display_pos"))
            .unionByName(monthly.select(F.lit(REPORT_MONTHLY).alias("report"),
                                        F.col("month").alias("label"), none.alias("day_of_week"),
                                        "online_players", "display_pos")))


def refresh_reports(activity: DataFrame, k: int = TOP_K) -> DataFrame:
    """All three reports in long form from one pass over the activity rows."""
    pivot, top, monthly = reports_from_facts(report_facts(activity), k)
    return long_form(heatmap_cells(pivot), top, monthly)
