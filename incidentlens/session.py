"""Spark session helpers.

The library never creates a session behind the caller's back: studies take
DataFrames, jobs take a session.  ``build_session`` is a convenience for the
command-line job and for local runs; on a cluster, ``spark-submit`` settings win
over the defaults set here because ``getOrCreate`` keeps an existing session.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Defaults that suit descriptive aggregates over one wide fact table:
# adaptive execution coalesces shuffle outputs to the advisory size (not to
# the core count, which would leave thousands of tiny partitions after a
# partial aggregation) and splits skewed ones,
# the broadcast threshold bounds what the planner may broadcast by size,
# scans split files into 256 MB tasks, and streaming state lives in RocksDB
# so per-key state (one entry per changed eventid) need not fit in memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "incidentlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, creating one with the library defaults.

    Defaults never override what the launcher (``spark-submit --conf``,
    ``spark-defaults.conf``) already set.  A local session without
    ``spark.checkpoint.dir`` gets a private folder for it; cluster sessions
    must name a shared folder themselves.
    """
    from pyspark import SparkConf

    launched = SparkConf()  # what spark-submit and spark-defaults already set
    settings = {k: v for k, v in DEFAULT_CONF.items() if not launched.contains(k)}
    settings.update(conf or {})
    if (master and master.startswith("local") and "spark.checkpoint.dir" not in settings
            and not launched.contains("spark.checkpoint.dir")):
        import tempfile

        settings["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="incidentlens-ckpt-")
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged tables and stream state.

    It is the cluster's ``spark.checkpoint.dir``, read from the session, so
    that everything a job stages survives the loss of any executor.  Only a
    local session (one machine, nothing to share) without the setting gets a
    private folder, kept for the life of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder on shared storage")
            import tempfile

            sc.setCheckpointDir(tempfile.mkdtemp(prefix="incidentlens-ckpt-"))
        root = sc.getCheckpointDir()
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def stage(df, purpose: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts the lineage with one computation (a reliable ``checkpoint()``
    computes the plan twice) and the copy lives on shared storage, so later
    stages survive lost executors.  Returns ``(staged_df, path)``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path), path
