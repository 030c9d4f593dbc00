"""Readers for the monitoring tables, with their column types fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from peakwatch.session import INPUT_PARTITIONS

# Landed server-list responses, one row per delivery.
SNAPSHOTS_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

# Alert settings, one row per feed.
FEEDS_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("appid", T.IntegerType()),
    T.StructField("map", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("threshold", T.LongType()),
    T.StructField("daily_limit", T.LongType()),
    T.StructField("recipients", T.StringType()),
])

# Raw poller log text, one row per line.
LOG_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("log_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Stored quota state from a previous run, one row per feed.
ALERT_COUNTERS_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("sent", T.LongType()),
    T.StructField("last_date", T.StringType()),
])

SCHEMAS = {
    "snapshots": SNAPSHOTS_SCHEMA,
    "feeds": FEEDS_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "alert_counters": ALERT_COUNTERS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; known tables get their schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def _dealt(table: DataFrame) -> DataFrame:
    """The table over as many partitions as :data:`INPUT_PARTITIONS` asks for, if set."""
    partitions = table.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return table.repartition(int(partitions)) if partitions else table


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dealt(read_table(spark, tables_dir, "snapshots"))


def feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feeds")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dealt(read_table(spark, tables_dir, "log_lines"))


def alert_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_counters")
