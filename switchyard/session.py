"""Spark session helpers and the shared work folder used by jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Spark lists many files or folders in a job with a task for each of up to 10,000 of them, and starting
#: a task takes longer than listing a folder. So these settings deal a listing out over fewer tasks.
LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}

DEFAULT_CONF = {
    **LISTING_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "switchyard",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution stays on: it coalesces small shuffle partitions, splits
    skewed join partitions and turns a join into a broadcast join only when the
    measured size of one side is under the broadcast threshold.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Taken from the session: the SparkContext checkpoint directory, else the
    ``spark.checkpoint.dir`` setting. When neither is set, a ``_checkpoints``
    folder under the session's table warehouse (``spark.sql.warehouse.dir``,
    the storage the cluster keeps tables in) becomes the checkpoint folder.
    Never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one job run under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def table_name(folder: str) -> str:
    """A catalog name for a table of its own, after the work folder that holds it."""
    return folder.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
