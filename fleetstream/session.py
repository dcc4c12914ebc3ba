"""Session helpers: the settings every job here relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the operators assume: event time is UTC, and adaptive execution
#: re-plans joins and splits skewed shuffle partitions at runtime.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Inferring filters from constraints over the wide ingest projections
    # costs minutes of planning and adds no filter worth having.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "fleetstream",
                shuffle_partitions: int | None = None,
                extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for fleetstream jobs.

    ``master`` is only set when given, so on a cluster the submitter decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def long_rows(spark: SparkSession, per_batch: int = 200) -> SparkSession:
    """Let Python workers take in fewer rows at a time from now on; for tables of whole texts.

    Spark's default of 10,000 rows a batch can be tens of megabytes on either side of
    each worker when every row is a document. Results don't depend on it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(per_batch))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stream checkpoints and written tables go below it, so they survive the
    loss of any executor. On a cluster the setting must point at shared
    storage. Only a local-mode session without the setting gets a fresh
    local folder, which is then recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    root = tempfile.mkdtemp(prefix="fleetstream-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the checkpoint root."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), f"{name}-{uuid.uuid4().hex}")


def cut_lineage(df, name: str):
    """Write ``df`` as parquet below the checkpoint root and return a fresh read of it.

    Chained ordered scans refer to their input twice (rows and per-chunk
    summaries); without a cut the plan tree doubles at every step. The
    written table is on shared storage, so it also survives executor loss.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)
