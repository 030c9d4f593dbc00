"""What Spark is asked to do: no work while a query is built, one parse per payload."""

import pytest

from peakwatch.plans import alerts, reports, snapshots
from peakwatch.session import INPUT_PARTITIONS
from peakwatch.sources import tables


@pytest.mark.parametrize("query", [snapshots.poll_summary, snapshots.snapshot_decode, alerts.alert_outbox,
                                   alerts.snapshot_to_reports, reports.heatmap_pivot, reports.poll_top_servers])
def test_building_a_query_starts_no_job(spark, data_dir, query):
    folder = f"{data_dir}/sf0.001"
    query(spark, folder)  # reads what Spark remembers about the files
    group = f"build {query.__name__}"
    spark.sparkContext.setJobGroup(group, group)
    query(spark, folder)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)


@pytest.mark.parametrize("query", [snapshots.snapshot_decode, snapshots.snapshot_rejects])
def test_payloads_are_parsed_once_and_before_the_shuffle(spark, data_dir, query):
    plan = query(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert plan.index("Window") < plan.index("parseJson")  # the window lies above, after the parse


def test_readers_deal_rows_only_when_asked(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert "Repartition" not in tables.log_lines(spark, folder)._jdf.queryExecution().logical().toString()
    spark.conf.set(INPUT_PARTITIONS, "3")
    try:
        assert tables.log_lines(spark, folder).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(INPUT_PARTITIONS)
