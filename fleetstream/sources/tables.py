"""Table sinks that stay correct when a batch is written again.

* Appended tables (segments, readings) have one folder per batch. Writing a batch again
  replaces all of its rows, also on dates that it no longer has.
* Current-value tables (hospitals, incidents) are cut into buckets by key. A batch writes new
  versions of the buckets that it has rows for, and leaves the others alone. The last version of a
  bucket is only left behind once the next is written, so a failure on the way loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetstream.session import cut_lineage
from fleetstream.sources.ingest import Ingested

#: Buckets of a current-value table.
BUCKETS = 16


def _listed(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, on any storage that Spark reaches; none if there is no such folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batches completely written to a table."""
    names = [n for n in _listed(spark, path) if n.startswith("batch_id=")]
    return sorted(int(n.split("=")[1]) for n in names if "_SUCCESS" in _listed(spark, f"{path}/{n}"))


def append_by_batch(df: DataFrame, path: str, batch_id: int, date_col: str | None = None) -> None:
    """Write the rows of one batch in place of those it had before.

    With ``date_col`` the rows are grouped by date first, so that a date gets few files; Spark
    splits dates that are large.
    """
    if date_col:
        df = df.withColumn("date", F.to_date(date_col)).hint("rebalance", "date")
    writer = df.write.mode("overwrite")
    (writer.partitionBy("date") if date_col else writer).parquet(f"{path}/batch_id={int(batch_id)}")


def keep_ingested(ingested: Ingested, path: str, batch_id: int = 0, date_col: str = "ts") -> DataFrame:
    """Write accepted rows by date and rejected messages with their reasons; return the accepted table."""
    once = ingested.parsed_once()
    append_by_batch(once.rejects, f"{path}/quarantine", batch_id)
    append_by_batch(once.accepted, f"{path}/accepted", batch_id, date_col)
    return read_batches(once.accepted.sparkSession, f"{path}/accepted", once.accepted.schema)


def read_batches(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All rows of an appended table, which may have none."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(empty.schema).parquet(path).select(empty.columns) if batch_ids(spark, path) else empty


def merge_by_batch(rows: DataFrame, path: str, batch_id: int, key: str, order: list[str]) -> None:
    """Merge a batch into a current-value table: per ``key`` the row that is last by ``order`` stays.

    The row wins as a whole, nulls included. Merging a batch again gives the same version.
    """
    spark, schema = rows.sparkSession, rows.schema
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS))
    before = _newest_parts(spark, path, batch_id)
    if before:
        rows = cut_lineage(rows, "merged-rows")
        touched = {f"bucket={r[0]}" for r in rows.select(bucket).distinct().collect()}  # at most BUCKETS
        old = [folder for name, folder in before.items() if name in touched]
        rows = spark.read.schema(schema).parquet(*old).unionByName(rows) if old else rows
    last = F.max_by(F.struct(*rows.columns), F.struct(*order))
    merged = rows.groupBy(key).agg(last.alias("_last")).select("_last.*").withColumn("bucket", bucket)
    merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/batch_id={int(batch_id)}")


def _newest_parts(spark: SparkSession, path: str, before: int | None) -> dict[str, str]:
    """Folders that make up a table as a batch earlier than ``before`` left it, by bucket."""
    parts: dict[str, str] = {}
    for batch in reversed([b for b in batch_ids(spark, path) if before is None or b < before]):
        folder = f"{path}/batch_id={batch}"
        names = _listed(spark, folder)
        parts = {n: f"{folder}/{n}" for n in names if n.startswith("bucket=")} | parts
        if any(n.endswith(".parquet") for n in names):  # a version written whole
            return parts or {"": folder}
        if len(parts) == BUCKETS:
            break
    return parts


def current_rows(spark: SparkSession, path: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """The rows of a current-value table, now or as a batch earlier than ``before`` left them.

    Also reads a table of which every batch is a whole version.
    """
    parts = _newest_parts(spark, path, before)
    return spark.read.schema(schema).parquet(*parts.values()) if parts else spark.createDataFrame([], schema)
