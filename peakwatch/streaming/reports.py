"""Keep the three reports current while the log grows.

The report pre-aggregate (peaks keyed by report, label and weekday) is a
native streaming aggregation, held in Spark's checkpointed state store.
Maxima never need retracting, so every line counts in full whenever it
arrives; no watermark drops anything. After each micro-batch the complete
aggregate (at most 180 rows plus one per server) rebuilds and replaces the
report tables. Unreadable lines stream into a rejects table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from peakwatch.operators import reports as RP
from peakwatch.sinks.writers import replace_table
from peakwatch.sources.tables import LOG_LINES_SCHEMA
from peakwatch.streaming import common as C

LONG_FORM_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("online_players", T.LongType()),
    T.StructField("display_pos", T.LongType()),
])


class ReportStream:
    """Checkpointed report refresh over a landing folder of log lines."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def write_reports(self, facts: DataFrame, batch_id: int) -> None:
        facts.persist()
        try:
            pivot, top, monthly = RP.reports_from_facts(facts)
            cells = RP.heatmap_cells(pivot)
            replace_table(pivot, self.path("heatmap"))
            replace_table(cells, self.path("heatmap_cells"))
            replace_table(top, self.path("top_servers"))
            replace_table(monthly, self.path("monthly_peak"))
        finally:
            facts.unpersist()

    def start(self, spark: SparkSession, landing: str):
        scanned = RP.log_scan(C.file_stream(spark, landing, LOG_LINES_SCHEMA))
        facts = RP.report_facts(RP.activity_table(scanned))
        reports = (facts.writeStream.outputMode("complete")
                        .foreachBatch(self.write_reports)
                        .option("checkpointLocation", self.path("_checkpoint_reports"))
                        .trigger(availableNow=True)
                        .start())
        rejects = (RP.log_rejects(scanned).writeStream.format("parquet")
                     .option("path", self.path("rejects"))
                     .option("checkpointLocation", self.path("_checkpoint_rejects"))
                     .trigger(availableNow=True)
                     .start())
        return [reports, rejects]

    def long_form(self, spark: SparkSession) -> DataFrame:
        """The reports as they stand; none before the first line has landed."""
        if not C.table_exists(spark, self.path("monthly_peak")):
            return spark.createDataFrame([], LONG_FORM_SCHEMA)
        return RP.long_form(spark.read.parquet(self.path("heatmap_cells")),
                            spark.read.parquet(self.path("top_servers")),
                            spark.read.parquet(self.path("monthly_peak")))
