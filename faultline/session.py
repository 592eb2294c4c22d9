"""Spark session defaults and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def make_session(master: str | None = None, app: str = "faultline", shuffle_partitions: int | None = None,
                 extra: dict | None = None) -> SparkSession:
    """Build or reuse a session with the settings the jobs are planned for.

    AQE re-plans joins from measured stage sizes (broadcast only below the
    threshold, skew splitting above it); timestamps stay timezone-less (UTC).
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Written tables and checkpoints go below it. When a local session names
    none, a private folder is made once and set for it. On a cluster that is
    an error, as executors don't share the folders of one machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not path:
        current = sc.getCheckpointDir()
        if current:
            # Spark appends a per-application folder to the configured one.
            return os.path.dirname(current.rstrip("/")).replace("file:", "", 1)
        if not sc.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="faultline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return os.path.join(shared_dir(spark), "faultline", job, uuid.uuid4().hex)


def shuffle_partitions(spark: SparkSession) -> int:
    """Partition count for explicitly partitioned stages (the panel and windows)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def partitions_for(spark: SparkSession, rows: int, each: int = 300_000) -> int:
    """Partition count that keeps tasks at about ``each`` rows, however long the table; never below the session's own."""
    return max(shuffle_partitions(spark), -(-rows // each))


def materialize(df, job: str):
    """Write ``df`` once as Parquet in a fresh shared folder and return it read back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and computes the plan exactly once, unlike an RDD
    checkpoint, which evaluates it a second time to write it.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
