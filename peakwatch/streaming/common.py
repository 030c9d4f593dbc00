"""Pieces shared by the streaming jobs.

Each job reads a landing folder with Spark's file source and handles every
micro-batch in ``foreachBatch``. Exactly-once output comes from two rules:

* every table a batch writes is partitioned by ``batch_id`` (with dynamic
  partition overwrite), so a batch replayed after a restart replaces what
  its interrupted attempt wrote instead of adding to it;
* state for batch ``N`` is the newest version that batches before ``N`` left.

Spark's own checkpoint records which files each batch covered.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peakwatch.sinks.writers import replace_partitions

BATCH = "batch_id"

# Rows in a landed file. Responses compress so well that one large file holds minutes of decoding,
# and the rows of one file are read by few tasks.
ROWS_PER_FILE = 25_000


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder has been written (local or Hadoop paths)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions: list[str] | None = None) -> None:
    """Write one batch's rows, replacing any earlier attempt of the same batch."""
    parts = [*(extra_partitions or []), BATCH]
    replace_partitions(df.withColumn(BATCH, F.lit(batch_id).cast("long")), path, parts)


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH}={batch_id}"


def replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows to a folder of its own, replacing all of an earlier attempt."""
    df.write.mode("overwrite").parquet(_batch_path(path, batch_id))


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows of one batch, found without listing those of others."""
    return spark.read.schema(schema).parquet(_batch_path(path, batch_id))


def read_folders(spark: SparkSession, path: str, schema: T.StructType, folders: list[str]) -> DataFrame:
    """Rows of some partition folders of a table, without listing the others; missing ones hold none."""
    found = [f"{path}/{folder}" for folder in folders if table_exists(spark, f"{path}/{folder}")]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found)


def read_all(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def file_stream(spark: SparkSession, landing: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """Read a landing folder of parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(landing)


def run_available(query: StreamingQuery) -> None:
    """Wait until a trigger-once / available-now query has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def land(df: DataFrame, landing: str, name: str) -> None:
    """Add the files of ``df``'s partitions to a landing folder, written aside and then renamed
    in, so the stream never sees a half-written file."""
    staging = f"{landing}/../_staging_{name}"
    df.write.mode("error").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(staging)
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src.getFileSystem(conf)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(landing)):
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
    for status in fs.listStatus(src):
        file_name = status.getPath().getName()
        if file_name.endswith(".parquet"):
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(f"{landing}/{name}-{file_name}"))
