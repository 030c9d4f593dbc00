"""Snapshot landing jobs over a folder of tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame; jobs that write also take or make an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakwatch.operators import polls as P
from peakwatch.session import new_run_dir
from peakwatch.sinks.writers import read_back, replace_partitions
from peakwatch.sources import snapshots as S
from peakwatch.sources import tables

# Parameters of the single-feed filter example.
EXAMPLE_APPID = 2210
EXAMPLE_MAP = "race_skyline_v3"

OBSERVATIONS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("players", T.LongType()),
    T.StructField("day", T.DateType()),
])

REJECTS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("day", T.DateType()),
])


def snapshot_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One kept delivery per poll: earliest landed, then smallest id."""
    return S.snapshot_dedupe(tables.snapshots(spark, tables_dir))


def snapshot_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed servers of every valid kept delivery, list order kept."""
    return S.snapshot_decode(tables.snapshots(spark, tables_dir))


def snapshot_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept deliveries whose payload cannot be decoded, with the reason."""
    return S.snapshot_rejects(tables.snapshots(spark, tables_dir))


def feed_filter(spark: SparkSession, tables_dir: str, appid: int = EXAMPLE_APPID,
                map_name: str = EXAMPLE_MAP) -> DataFrame:
    """Observations of one feed only."""
    return P.feed_filter(snapshot_decode(spark, tables_dir), appid, map_name)


def poll_cap(spark: SparkSession, tables_dir: str, cap: int = P.DEFAULT_CAP) -> DataFrame:
    """Observations within the request cap; empty polls keep their row."""
    return P.poll_cap(snapshot_decode(spark, tables_dir), cap)


def dedupe_last_wins(spark: SparkSession, tables_dir: str, cap: int = P.DEFAULT_CAP) -> DataFrame:
    """One row per poll and server name, from each kept server list."""
    checked = S.checked_deliveries(tables.snapshots(spark, tables_dir))
    return P.dedupe_rows_from_lists(checked, cap)


def poll_any_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether anyone plays on any server of each valid kept poll."""
    return poll_summary(spark, tables_dir).select("appid", "map", "polled_at", "active")


def poll_summary(spark: SparkSession, tables_dir: str, cap: int = P.DEFAULT_CAP) -> DataFrame:
    """The polls table: busiest server of every valid kept poll, all feeds."""
    return P.polls_from_snapshots(tables.snapshots(spark, tables_dir), cap)


def ingest_snapshots(snapshots: DataFrame, out_dir: str) -> DataFrame:
    """Land responses as an observations table and a rejects table.

    Both are partitioned by poll day and written with dynamic partition
    overwrite, so a rerun over the same input leaves the same tables.
    Returns the observations table read back.
    """
    spark = snapshots.sparkSession
    checked = S.checked_deliveries(snapshots)
    observations = S.explode_servers(checked).withColumn("day", F.to_date("polled_at"))
    rejects = S.rejects_of(checked).withColumn("day", F.to_date("polled_at"))
    replace_partitions(observations, f"{out_dir}/observations", ["day"])
    replace_partitions(rejects, f"{out_dir}/rejects", ["day"])
    return read_back(spark, f"{out_dir}/observations", OBSERVATIONS_SCHEMA, S.OBSERVATION_COLUMNS)


def snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the landing job into a fresh folder and return the observations."""
    out_dir = new_run_dir(spark, "snapshot_ingest")
    return ingest_snapshots(tables.snapshots(spark, tables_dir), out_dir)
