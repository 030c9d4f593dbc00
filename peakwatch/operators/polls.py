"""From observations to polls: request cap, name dedupe, busiest server.

Two equivalent forms are offered. The relational form works on observation
rows (one per listed server). The list form works on each delivery's server
array with higher-order functions, so summarising a landed response needs no
shuffle at all; only the narrow per-poll result is deduplicated by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.functions.payload import with_payload_checks
from peakwatch.sources.snapshots import POLL_KEY, decoded_deliveries, first_landed

# The service's request limit on listed servers.
DEFAULT_CAP = 50

POLL_COLUMNS = ["appid", "map", "polled_at", "active", "top_name", "top_players"]


# ---------------------------------------------------------------- relational


def feed_filter(observations: DataFrame, appid: int, map_name: str) -> DataFrame:
    """Rows of one feed; the map must match exactly."""
    return observations.where((F.col("appid") == F.lit(appid)) & (F.col("map") == F.lit(map_name)))


def poll_cap(observations: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """The first ``cap`` listed servers of each poll; empty polls keep their row."""
    return observations.where(F.col("pos").isNull() | (F.col("pos") < F.lit(cap)))


def dedupe_last_wins(observations: DataFrame) -> DataFrame:
    """One row per poll and name: last listed count at first listed position."""
    return (observations.groupBy(*POLL_KEY, "name")
                        .agg(F.max_by("players", "pos").alias("players"),
                             F.min("pos").alias("first_pos"))
                        .select(*POLL_KEY, "name", "players", "first_pos"))


def _active(players: Column) -> Column:
    return F.coalesce(F.bool_or(players > 0), F.lit(False))


def poll_any_active(deduped: DataFrame) -> DataFrame:
    """Whether any deduplicated server of a poll has players."""
    return deduped.groupBy(*POLL_KEY).agg(_active(F.col("players")).alias("active"))


def poll_summary(deduped: DataFrame) -> DataFrame:
    """Busiest server per poll; ties go to the smaller ``first_pos``."""
    rank_key = F.struct(F.col("players"), (-F.col("first_pos")).alias("neg_pos"))
    agg = (deduped.groupBy(*POLL_KEY)
                  .agg(_active(F.col("players")).alias("active"),
                       F.max_by("name", rank_key).alias("lead_name"),
                       F.max("players").alias("lead_players")))
    return agg.select(*POLL_KEY, "active",
                      F.when(F.col("active"), F.col("lead_name")).alias("top_name"),
                      F.when(F.col("active"), F.col("lead_players")).alias("top_players"))


# ---------------------------------------------------------------- list form


def with_deduped_list(df: DataFrame, servers: str = "servers", cap: int | None = DEFAULT_CAP,
                      out: str = "deduped") -> DataFrame:
    """Add ``out``: array of ``(name, players, first_pos)``, one per distinct name.

    ``players`` comes from the name's last occurrence and ``first_pos`` is the
    0-based place of its first. The capped list and its name arrays are
    columns of their own, so each is built once per row. Only lists that repeat
    a name need per-element lookups; these are linear scans, quadratic in the
    (capped) list length.
    """
    capped = F.slice(F.col(servers), 1, cap) if cap is not None else F.col(servers)
    staged = (df.withColumn("_s", capped)
                .withColumn("_names", F.transform(F.col("_s"), lambda e: e["name"]))
                .withColumn("_repeats", F.size(F.array_distinct("_names")) < F.size("_names"))
                .withColumn("_rnames", F.when(F.col("_repeats"), F.reverse(F.col("_names")))))
    s, names, rnames = F.col("_s"), F.col("_names"), F.col("_rnames")

    def entry(e: Column, i: Column) -> Column:
        last = (F.size(s) + 1 - F.array_position(rnames, e["name"])).cast("int")
        return F.struct(e["name"].alias("name"),
                        F.element_at(s, last)["players"].alias("players"),
                        i.alias("first_pos"),
                        (F.array_position(names, e["name"]) == i + 1).alias("keep"))

    kept = F.filter(F.transform(s, entry), lambda x: x["keep"])
    deduped = F.transform(kept, lambda x: F.struct(x["name"].alias("name"), x["players"].alias("players"),
                                                   x["first_pos"].alias("first_pos")))
    as_listed = F.transform(s, lambda e, i: F.struct(e["name"].alias("name"), e["players"].alias("players"),
                                                     i.alias("first_pos")))
    return (staged.withColumn(out, F.when(F.col("_repeats"), deduped).otherwise(as_listed))
                  .drop("_s", "_names", "_repeats", "_rnames"))


def with_list_summary(df: DataFrame, servers: str = "servers",
                      cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Add ``active``, ``top_name`` and ``top_players`` from a server list.

    Only lists that repeat a name are rebuilt without the repeats. Names and counts are
    then looked at as two plain arrays, whose order settles ties.
    """
    capped = F.slice(F.col(servers), 1, cap) if cap is not None else F.col(servers)
    repeats = F.size(F.array_distinct("_listed.name")) < F.size("_listed")
    staged = (df.withColumn("_listed", capped)
                .withColumn("_repeating", F.when(repeats, F.col("_listed"))))
    listed = (with_deduped_list(staged, "_repeating", None, "_dedup")
              .withColumn("_lead_names", F.coalesce("_dedup.name", "_listed.name"))
              .withColumn("_lead_players", F.coalesce("_dedup.players", "_listed.players"))
              .withColumn("_most", F.array_max("_lead_players")))
    place = F.array_position("_lead_players", F.col("_most")).cast("int")
    return (listed.withColumn("active", F.coalesce(F.col("_most") > 0, F.lit(False)))
                  .withColumn("top_name", F.when(F.col("active"), F.element_at("_lead_names", place)))
                  .withColumn("top_players", F.when(F.col("active"), F.col("_most")))
                  .drop("_listed", "_repeating", "_dedup", "_lead_names", "_lead_players", "_most"))


def dedupe_rows_from_lists(checked: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """:func:`dedupe_last_wins` rows straight from valid server lists."""
    listed = with_deduped_list(checked.where(F.col("reason").isNull()), "servers", cap, "_dedup")
    return (listed.select(*POLL_KEY, F.explode_outer("_dedup").alias("d"))
                   .select(*POLL_KEY, F.col("d.name").alias("name"),
                           F.col("d.players").alias("players"),
                           F.col("d.first_pos").alias("first_pos")))


def summarize_deliveries(snapshots: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Per delivery: poll key, landing order, validity and the poll summary.

    Parsing and summarising happen before any shuffle, so the payload never
    leaves the task that read it.
    """
    deliveries = snapshots.select(*POLL_KEY, "received_at", "snapshot_id", "payload")
    checked = with_payload_checks(deliveries)
    return with_list_summary(checked.drop("payload"), "servers", cap).drop("servers")


def delivered_polls(snapshots: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """Every delivery, valid or not: summary, ``reason`` and the payload if broken."""
    return with_list_summary(decoded_deliveries(snapshots), "servers", cap).drop("servers")


def landed_polls(snapshots: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """The kept delivery of every poll (see :func:`delivered_polls`)."""
    return first_landed(delivered_polls(snapshots, cap))


def polls_from_snapshots(snapshots: DataFrame, cap: int | None = DEFAULT_CAP) -> DataFrame:
    """The polls table: one row per valid kept poll with its busiest server."""
    summarized = summarize_deliveries(snapshots, cap)
    kept = first_landed(summarized)
    return kept.where(F.col("reason").isNull()).select(*POLL_COLUMNS)
