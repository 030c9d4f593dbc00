"""Writers for the job outputs.

* Day-partitioned tables (outbox, ledger, observations) use dynamic partition
  overwrite: a run replaces exactly the days that it covers and leaves
  other days alone, so rerunning never adds a second copy.
* Report and counter tables are replaced whole on each run.
* Poller logs are appended as plain text, one folder per log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only its partitions.

    Rows are gathered by partition first, small ones together and large ones split, so
    the number of files follows the data and not the number of tasks.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def replace_days(df: DataFrame, path: str, covered: DataFrame) -> None:
    """Write ``df`` by ``day``, replacing every day that ``covered`` holds.

    Covered days without rows are emptied, so what an earlier run wrote for them is gone.
    """
    spark = df.sparkSession
    replace_partitions(df, path, ["day"])
    written = spark.read.schema(df.schema).parquet(path).select("day").distinct()
    stale = written.join(covered.select("day"), "day", "left_semi").join(df.select("day"), "day", "left_anti")
    for row in stale.collect():  # a calendar's days at most
        df.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={row.day}")


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Read a written table with a fixed schema, columns in ``columns`` order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def append_logs(rendered: DataFrame, path: str, order: list[str]) -> None:
    """Append ``line`` texts to one text log per ``log_name``.

    Rows are range-partitioned on ``log_name`` and ``order`` and sorted within
    each task, so a log that spans several files is ordered file by file
    (files are numbered in range order) and a hot log is spread over tasks.
    """
    keys = ["log_name", *order]
    n = rendered.sparkSession.conf.get("spark.sql.shuffle.partitions")
    laid_out = (rendered.repartitionByRange(int(n), *keys)
                        .sortWithinPartitions(*keys)
                        .select("log_name", "line"))
    laid_out.write.mode("append").partitionBy("log_name").text(path)


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read appended logs back as ``log_name, line``."""
    df = spark.read.schema(T.StructType([T.StructField("value", T.StringType()),
                                         T.StructField("log_name", T.StringType())])).text(path)
    return df.select("log_name", F.col("value").alias("line"))
