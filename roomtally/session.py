"""Session construction and the shared work folder.

Jobs that write (loads, rewrites, streams) put their output under the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``. The folder is
read from the session; a session without one uses a folder in its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "roomtally") -> SparkSession:
    """A session with the settings the jobs assume.

    AQE re-plans joins and coalesces shuffle partitions at run time; the
    session time zone is UTC so that timestamps print as stored. On a
    cluster, size ``shuffle_partitions`` to the data (about 128-256 MB of
    shuffle data per partition) and let AQE coalesce.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder. A
    session without one gets a folder under its warehouse, which executors share.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/roomtally-work")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared checkpoint folder."""
    run = run_id or uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/{job}/{run}"

