"""Session settings and scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and shuffle sizes at runtime and splits skewed
# join partitions. Results depend on none of these settings.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Partitions over which the table readers deal landed responses and log lines. Unset,
# they keep the splits of the files, which is right for all but a few large row groups.
INPUT_PARTITIONS = "peakwatch.inputPartitions"


def build_session(master: str = "local[*]", app_name: str = "peakwatch",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None,
                  input_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``input_partitions`` sets :data:`INPUT_PARTITIONS`.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    if input_partitions is not None:
        conf[INPUT_PARTITIONS] = str(input_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when none is set and
    the session runs in local mode is a private folder made and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="peakwatch-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root}/runs/{name}-{uuid.uuid4().hex[:12]}"
