"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (runtime re-planning,
# partition coalescing, skewed-partition splitting), UTC wall clock, and
# Arrow for moving rows to and from Python.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "hemoflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with JOB_CONF plus `conf`."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def accept_repeated_keys(spark: SparkSession) -> None:
    """Read JSON objects that repeat a key as most parsers do, by its last value, instead of refusing them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir`. Only a local-mode session without the
    setting gets a fresh folder of its own; on a cluster the setting must name
    storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="hemoflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    import uuid

    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialize(df):
    """Reliably checkpoint `df` under the shared checkpoint folder and return it.

    Used where several outputs are derived from one expensive result: the
    lineage is cut at a copy that survives the loss of executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write `df` as a Parquet table under the shared checkpoint folder and return a scan of it.

    Like `materialize`, but for results that further rounds build on: the written table has its true size,
    while a checkpoint keeps the estimate of its plan, which grows with every round."""
    path = work_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
