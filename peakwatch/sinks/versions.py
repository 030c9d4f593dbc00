"""Small tables that are replaced as a whole, without a moment in which they are missing.

Every write makes a new version in a folder of its own. A version counts from the moment
it is complete; until then, and if its job fails, readers get the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark puts this file into a folder when all of its rows are written.
_COMPLETE = "_SUCCESS"


class VersionedTable:
    def __init__(self, path: str, schema: T.StructType):
        self.path = path
        self.schema = schema

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def versions(self, spark: SparkSession) -> list[int]:
        """Numbers of the complete versions, in order."""
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        numbers = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
        return sorted(n for n in numbers if self.is_complete(spark, n))

    def is_complete(self, spark: SparkSession, version: int) -> bool:
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder(version)}/{_COMPLETE}")
        return bool(mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark))

    def write(self, rows: DataFrame, version: int) -> None:
        """Add a version, or replace one that an interrupted or repeated job left under this number."""
        (rows.select(self.schema.fieldNames()).write.mode("overwrite")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(self._folder(version)))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest complete version, of those with a number below ``before`` if given."""
        if before and self.is_complete(spark, before - 1):  # the usual case needs no list of versions
            return self._read(spark, before - 1)
        known = [v for v in self.versions(spark) if before is None or v < before]
        return self._read(spark, known[-1]) if known else None

    def _read(self, spark: SparkSession, version: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self._folder(version))
