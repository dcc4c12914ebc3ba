"""Topic dumps and stored tables.

A topic dump holds one row per delivered message: ``msg_offset``, ``msg_key``,
``msg_value`` (JSON text) and ``msg_ts`` (broker time), plus ``msg_topic``
where one dump holds several topics. A batch delivered twice repeats whole rows
with the same offset; ingest keeps one row per offset.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ["msg_offset", "msg_key", "msg_value", "msg_ts"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one stored table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load a topic dump as delivered, repeated deliveries included.

    Parsing bodies is the costly step of every job, so a dump that arrives in
    fewer splits than the cluster has cores is spread round-robin first. A
    large dump already has many splits and is read as it is.
    """
    df = read_table(spark, root, name)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def register_views(spark: SparkSession, root: str, names) -> None:
    """Expose stored tables as temporary views for ``spark.sql``."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def stage_topic_files(messages: DataFrame, path: str, steps: int, rows_per_file: int = 2_000_000,
                      order: str = "msg_offset") -> int:
    """Lay a topic dump out in ``steps`` consecutive offset ranges; return the files of each range.

    Ranges are written one after another, so file modification times follow offset order
    and a file-source stream that takes this many files per micro-batch delivers the topic in
    offset order. Each range is written in parallel, by as many tasks as it needs files.
    Several topics in one dump have no common offsets; ``order`` names a whole-number column to go by.
    """
    bounds = messages.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count("*").alias("n")).first()
    if bounds["lo"] is None:
        messages.limit(0).write.mode("error").parquet(path)
        return 1
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    step = -(-(hi - lo + 1) // steps)
    files = -(-bounds["n"] // (steps * rows_per_file))
    for start in range(lo, hi + 1, step):
        part = messages.filter((F.col(order) >= start) & (F.col(order) < start + step))
        part.repartitionByRange(files, order).sortWithinPartitions(order).write.mode("append").parquet(path)
    return files
