"""Session settings the jobs are written for.

Production clusters bring their own session; ``build_session`` is for local runs
and tests. The settings that matter for results are none: every job computes
UTC days and hours from epoch arithmetic and parses instants with explicit
offsets, so the session time zone does not change any answer.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed join
    # partitions, and turn a shuffle join into a broadcast only when the measured
    # size of one side is below the threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state lives in RocksDB so that large keyed state spills to disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "logtable",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written stages.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir).
    Jobs that cut lineage or keep streaming state write below it. Only a
    local-mode session without one gets a fresh scratch folder of its own; a
    cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; name a shared folder for "
                             "checkpoints and staged outputs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logtable-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")
